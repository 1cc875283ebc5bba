"""Meter catalog cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_meters(meters: DataFrame, stations: DataFrame) -> DataFrame:
    """Normalised meter dimension: zone codes trimmed and upper-cased, customer
    classes without white space and lower-cased, whether the station exists and
    whether the meter is still in service.  Free-text notes are dropped."""
    known = stations.select("station_id").distinct().withColumn("_known", F.lit(1))
    zone = F.upper(F.regexp_replace("zone_code", r"^\s+|\s+$", ""))
    klass = F.lower(F.regexp_replace("customer_class", r"\s+", ""))
    return (meters.join(known, "station_id", "left")
            .select("meter_id", "meter_code", zone.alias("zone_code"), "station_id",
                    klass.alias("customer_class"), "interval_minutes", "tz_name",
                    "installed_on", "retired_on", "capacity_mw",
                    F.when(F.col("station_id").isNotNull() & F.col("_known").isNotNull(), 1)
                    .otherwise(0).alias("station_known"),
                    F.col("retired_on").isNull().cast("int").alias("is_active")))
