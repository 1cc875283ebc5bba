"""Display labels for coded columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the coded calendar columns.
SEASON_LABELS = {"spring": "Spring", "summer": "Summer", "autumn": "Autumn", "winter": "Winter"}
WEEKDAY_LABELS = {0: "Monday", 1: "Tuesday", 2: "Wednesday", 3: "Thursday", 4: "Friday", 5: "Saturday", 6: "Sunday"}
WEEKEND_LABELS = {0: "Weekday", 1: "Weekend"}
HOLIDAY_LABELS = {0: "Ordinary day", 1: "Holiday"}


def map_labels(col, mapping: Mapping) -> Column:
    """Replace codes by labels with a native CASE expression; unknown codes give null."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")
