"""Building the daily modelling table: joins, gap filling, spines and column pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.calendar import CALENDAR_COLUMNS, calendar_columns
from voltframe.operators.readings import LOAD_COLUMNS
from voltframe.sources.schemas import WEATHER_COLUMNS

FILLED_WEATHER = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres"]
MERGED_COLUMNS = ["meter_id", "date", *LOAD_COLUMNS, *WEATHER_COLUMNS, *CALENDAR_COLUMNS]


def merge_sources(daily: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily load, then the weather of each meter's station, then the calendar.

    Load decides which days exist (left joins).  The calendar is a pure function
    of the date, so it is computed in place instead of joined.
    """
    station = meters.select("meter_id", "station_id")
    w = weather.select("station_id", "date", *WEATHER_COLUMNS)
    joined = (daily.select("meter_id", "date", *LOAD_COLUMNS)
              .join(station, "meter_id", "left")
              .join(w, ["station_id", "date"], "left"))
    return joined.select("meter_id", "date", *LOAD_COLUMNS, *WEATHER_COLUMNS, *calendar_columns("date"))


def fill_gaps(df: DataFrame, cols: Sequence[str] = FILLED_WEATHER, keys: Sequence[str] = ("meter_id",),
              order: str = "date") -> DataFrame:
    """Forward fill, then backward fill, each column within its series.

    After the forward fill only leading nulls remain, and those take the
    series' first non-null value, so both directions use frames Spark
    evaluates in one pass (running and whole-partition).
    """
    keys = list(keys)
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.last(c, True).over(running),
                                           F.first(c, True).over(whole)))
    return out


def column_fill_report(df: DataFrame, exclude: Sequence[str] = ("meter_id", "date"),
                       min_ratio: float = 0.5) -> DataFrame:
    """Per column: row count, non-null count, threshold int(rows*min_ratio), kept flag.

    One aggregate over the whole table, unpivoted into one row per column.
    """
    cols = [c for c in df.columns if c not in exclude]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols
    ])).alias("_c"))
    threshold = F.floor(F.col("_rows").cast("double") * F.lit(min_ratio)).cast("long")
    return long.select(
        "_c.column_name", F.col("_rows").cast("long").alias("rows"),
        F.col("_c.non_null").cast("long").alias("non_null"),
        threshold.alias("threshold"),
        (F.col("_c.non_null") >= threshold).cast("int").alias("kept"))


def drop_sparse_columns(df: DataFrame, exclude: Sequence[str] = ("meter_id", "date"),
                        min_ratio: float = 0.5) -> DataFrame:
    """Drop columns whose non-null count is below int(rows*min_ratio).

    The result's schema depends on the data, so this runs one small aggregate
    action; pass a checkpointed frame to avoid recomputing its lineage.
    """
    report = column_fill_report(df, exclude, min_ratio)
    dropped = {r["column_name"] for r in report.filter("kept = 0").select("column_name").collect()}
    return df.select(*[c for c in df.columns if c not in dropped])


def date_spine(daily: DataFrame, keys: Sequence[str] = ("meter_id",), value: str = "electricity_total") -> DataFrame:
    """Every calendar day from each series' first to last day; missing days marked."""
    keys = list(keys)
    spans = daily.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spine = spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias("date"))
    present = daily.select(*keys, "date", value, F.lit(0).alias("is_missing"))
    return (spine.join(present, [*keys, "date"], "left")
            .select(*keys, "date", value, F.coalesce("is_missing", F.lit(1)).alias("is_missing")))


def station_weather_filled(weather: DataFrame, cols: Sequence[str] = FILLED_WEATHER) -> DataFrame:
    """Each station's weather over every day of its span, gaps filled forward then
    backward for ``cols``; ``filled_days`` counts the columns filled on the row."""
    spans = weather.groupBy("station_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spine = spans.select("station_id", F.explode(F.sequence("_first", "_last")).alias("date"))
    full = spine.join(weather, ["station_id", "date"], "left")
    nulls_before = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    full = full.withColumn("_nulls_before", nulls_before)
    filled = fill_gaps(full, cols, keys=["station_id"])
    nulls_after = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return filled.select("station_id", "date", *WEATHER_COLUMNS,
                         (F.col("_nulls_before") - nulls_after).cast("int").alias("filled_days"))


def zone_rollup(daily: DataFrame, meters_clean: DataFrame) -> DataFrame:
    """Daily load summed to load zones with the number of meters reporting.

    A zone holding many meters is aggregated with partial sums per task.
    """
    zones = meters_clean.select("meter_id", "zone_code")
    return (daily.join(zones, "meter_id")
            .groupBy("zone_code", "date")
            .agg(F.sum("electricity_total").alias("zone_total"),
                 F.count("electricity_total").alias("meters_reporting")))


def zone_stations(meters: DataFrame) -> DataFrame:
    """The station that most meters of a zone name (ties: the lowest id); a null zone is a zone."""
    votes = meters.filter("station_id IS NOT NULL").groupBy("zone_code", "station_id").count()
    most = F.min_by("station_id", F.struct(-F.col("count"), F.col("station_id")))
    return votes.groupBy("zone_code").agg(most.alias("station_id"))


def merge_zones(zones: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily zone load with the weather of the zone's station and the calendar, gaps filled."""
    stations = zone_stations(meters).withColumnRenamed("zone_code", "_zone")
    joined = (zones.select("zone_code", "date", "zone_total")
              .join(stations, F.col("zone_code").eqNullSafe(F.col("_zone")), "left")
              .join(weather.select("station_id", "date", *WEATHER_COLUMNS), ["station_id", "date"], "left")
              .select("zone_code", "date", "zone_total", *WEATHER_COLUMNS, *calendar_columns("date")))
    return fill_gaps(joined, keys=["zone_code"])
