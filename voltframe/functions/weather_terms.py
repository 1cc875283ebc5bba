"""Temperature-derived terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def degree_days(tavg: Column, base: float = 18.0) -> tuple[Column, Column]:
    """Cooling and heating degree days; null temperature gives null, not zero."""
    cdd = F.when(tavg.isNotNull(), F.greatest(tavg - F.lit(base), F.lit(0.0)))
    hdd = F.when(tavg.isNotNull(), F.greatest(F.lit(base) - tavg, F.lit(0.0)))
    return cdd, hdd
