"""Operators over raw interval readings: current versions, daily roll-up, profiling.

Raw readings are the one very large input.  Everything here aggregates them
with keys that include the time of the reading (``meter_id`` plus day or
timestamp), so a meter that holds a large share of all rows is still spread
over many tasks; per-meter results use partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.calendar import us_day_hours
from voltframe.functions.stats import nan_to_null

READING_COLUMNS = ["meter_id", "reading_ts", "load_mw", "quality", "received_at"]
LOAD_COLUMNS = ["electricity_total", "electricity_mean", "electricity_max", "electricity_min"]


def reading_day(ts: str = "reading_ts"):
    """Wall-clock date of a naive local timestamp (no zone conversion)."""
    return F.to_date(F.col(ts))


def seconds_after_day_end(received_at: str = "received_at", ts: str = "reading_ts"):
    """Seconds, with fractions, from midnight after date(ts), read as UTC, to ``received_at``.

    Uses epoch arithmetic so the result does not depend on the session zone.
    """
    day_end = (F.unix_date(reading_day(ts)) + 1).cast("long") * 86400
    return F.unix_micros(F.col(received_at)) / 1e6 - day_end


def utc_date(col: str):
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def current_readings(readings: DataFrame, keys: Sequence[str] = ("meter_id",),
                     cluster_by_day: bool = True) -> DataFrame:
    """Resolve each reading to its current version(s).

    Identical rows count once and NaN loads become null.  Where a
    (meter, timestamp) has a correction (quality ``C``), the correction with the
    latest ``received_at`` wins (ties: larger load, nulls last) and every other
    row of that reading is superseded; otherwise every distinct row is current,
    so the repeated autumn hour keeps both readings.

    With ``cluster_by_day`` the rows are hash-partitioned by (keys, day, second of
    the minute).  Regular meters report on whole minutes, so a day of theirs stays
    together and a later daily aggregate moves one partial row per day.  A feed that
    reports at any instant is spread over sixty groups a day, however many rows it has.
    """
    keys = list(keys)
    r = (readings
         .withColumn("load_mw", nan_to_null(F.col("load_mw")))
         .withColumn("_day", reading_day())
         .withColumn("_second", F.second("reading_ts"))
         .withColumn("_is_c", F.coalesce((F.col("quality") == "C").cast("int"), F.lit(0))))
    if cluster_by_day:
        r = r.repartition(*keys, "_day", "_second")
    w = (Window.partitionBy(*keys, "_day", "_second", "reading_ts")
         .orderBy(F.col("_is_c").desc(), F.col("received_at").desc(),
                  F.col("load_mw").desc_nulls_last(), F.col("quality").asc_nulls_first()))
    rn = F.row_number().over(w)
    repeat = ((rn > 1)
              & F.lag("load_mw").over(w).eqNullSafe(F.col("load_mw"))
              & F.lag("quality").over(w).eqNullSafe(F.col("quality"))
              & F.lag("received_at").over(w).eqNullSafe(F.col("received_at")))
    has_correction = F.first("_is_c").over(w) == 1
    keep = F.when(has_correction, rn == 1).otherwise(~repeat)
    return (r.withColumn("_keep", keep)
            .filter("_keep")
            .select(*keys, "reading_ts", "load_mw", "quality", "received_at", "_day"))


def daily_rollup(current: DataFrame, keys: Sequence[str] = ("meter_id",),
                 start: str | None = None, end: str | None = None,
                 with_last_received: bool = False) -> DataFrame:
    """Roll readings up to one row per series and local day.

    Total, mean, maximum and minimum of the non-null loads plus their count;
    missing or repeated hours are neither filled nor removed.  The four loads
    are null on a day with only null values.  ``start``/``end`` keep output
    days in an inclusive range.
    """
    keys = list(keys)
    df = current if "_day" in current.columns else current.withColumn("_day", reading_day())
    aggs = [
        F.sum("load_mw").alias("electricity_total"),
        F.avg("load_mw").alias("electricity_mean"),
        F.max("load_mw").alias("electricity_max"),
        F.min("load_mw").alias("electricity_min"),
        F.count("load_mw").alias("n_readings"),
    ]
    if with_last_received:
        aggs.append(F.max("received_at").alias("last_received_at"))
    out = df.groupBy(*keys, F.col("_day").alias("date")).agg(*aggs)
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("date") <= F.lit(end).cast("date"))
    return out


def restrict_days(readings: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Filter raw readings to local days in [start, end] with a scan-pushable predicate."""
    if start is not None:
        readings = readings.filter(F.col("reading_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        readings = readings.filter(
            F.col("reading_ts") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    return readings


def quality_report(readings: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per-meter profile of the raw rows: counts of repeats, gaps, NaN, negatives,
    corrections, unknown quality and late arrivals, and the covered time range.

    Identical rows are grouped first (a partial aggregate), and every count is
    weighted by the group size, so one pass and two small aggregations suffice.
    """
    late = seconds_after_day_end() > F.lit(late_hours * 3600.0)
    grouped = (readings
               .withColumn("_late", late.cast("int"))
               .groupBy(*READING_COLUMNS, "_late")
               .agg(F.count(F.lit(1)).alias("_n")))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return grouped.groupBy("meter_id").agg(
        F.sum(n).cast("long").alias("total_rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
        weighted(F.col("load_mw").isNull()).alias("null_values"),
        weighted(F.isnan("load_mw")).alias("nan_values"),
        weighted(F.col("load_mw") < 0).alias("negative_values"),
        weighted(F.col("quality") == "C").alias("corrections"),
        weighted(F.col("quality").isNull()).alias("unknown_quality"),
        weighted(F.col("_late") == 1).alias("late_rows"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )


def validate_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Every input row once, with ``reject_reason`` null (accepted) or the first
    failing rule: unknown_meter, missing_value, negative_value, duplicate.

    Identical rows are counted with a partial aggregate and expanded back, so a
    set of k identical rows yields one keeper and k-1 duplicates without
    sorting the readings.  NaN loads come out as null.
    """
    known = meters.select("meter_id").distinct().withColumn("_known", F.lit(1))
    grouped = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = grouped.join(known, "meter_id", "left")
    load = F.col("load_mw")
    reason = (F.when(F.col("_known").isNull(), "unknown_meter")
              .when(load.isNull() | F.isnan(load), "missing_value")
              .when(load < 0, "negative_value")
              .when(F.col("_k") > 1, "duplicate"))
    return (flagged
            .withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
            .select("meter_id", "reading_ts", nan_to_null(load).alias("load_mw"), "quality",
                    "received_at", reason.alias("reject_reason")))


def approx_quantiles(current: DataFrame, probs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Approximate load quantiles per series over non-null loads.

    ``percentile_approx`` keeps a mergeable summary per group, so the per-task
    partial summaries are combined after the shuffle and a meter with a large
    share of rows costs no more than its summary.  The rank error is at most
    ``n / accuracy``; each value is one of the series' loads.
    """
    keys = list(keys)
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return (current.filter(F.col("load_mw").isNotNull())
            .groupBy(*keys)
            .agg(F.percentile_approx("load_mw", p_arr, accuracy).alias("_q"))
            .select(*keys, F.posexplode("_q").alias("_i", "value"))
            .select(*keys, F.element_at(p_arr, F.col("_i") + 1).alias("p"), "value"))


def day_completeness(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter with a nominal interval, every date from its first to its last
    day with readings: hours in the local day (23/25 on clock changes), expected
    and present non-null readings, and whether the day is complete.
    """
    m = meters.filter(F.col("interval_minutes").isNotNull()).select("meter_id", "interval_minutes")
    cur = current if "_day" in current.columns else current.withColumn("_day", reading_day())
    per_day = (cur.groupBy("meter_id", F.col("_day").alias("date"))
               .agg(F.count("load_mw").alias("present_readings")))
    spans = per_day.groupBy("meter_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spine = spans.join(m, "meter_id").select(
        "meter_id", "interval_minutes",
        F.explode(F.sequence("_first", "_last")).alias("date"))
    hours = us_day_hours(F.col("date"))
    return (spine.join(per_day, ["meter_id", "date"], "left")
            .select("meter_id", "date",
                    hours.alias("day_hours"),
                    (hours * 60 / F.col("interval_minutes")).cast("int").alias("expected_readings"),
                    F.coalesce("present_readings", F.lit(0)).cast("long").alias("present_readings"))
            .withColumn("is_complete",
                        (F.col("present_readings") >= F.col("expected_readings")).cast("int")))


def history_with_backfill(current: DataFrame, exported: DataFrame) -> DataFrame:
    """Telemetry rows plus legacy export rows at timestamps telemetry does not hold."""
    telemetry = current.select("meter_id", "reading_ts", "load_mw", F.lit("telemetry").alias("source"))
    keys = current.select("meter_id", "reading_ts")
    backfill = (exported.select("meter_id", "reading_ts", "load_mw")
                .join(keys, ["meter_id", "reading_ts"], "left_anti")
                .withColumn("source", F.lit("export")))
    return telemetry.unionByName(backfill)


def late_arrivals(readings: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per meter and reading day: distinct late rows, worst lateness in hours and
    the earliest late arrival.  A row is late when it lands more than
    ``late_hours`` after the end of its day (read as UTC)."""
    lateness = seconds_after_day_end() / 3600.0
    late = (readings.withColumn("_lateness", lateness)
            .filter(F.col("_lateness") > F.lit(late_hours))
            .dropDuplicates(READING_COLUMNS))
    return (late.groupBy("meter_id", reading_day().alias("date"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("_lateness").alias("max_lateness_hours"),
                 F.min("received_at").alias("first_late_received_at")))


def hourly_load_shape(current: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Mean load per series, season, day type and wall-clock hour over current readings.

    The intraday profile behind the daily totals.  Grouping keys include the
    hour, and the aggregate is partial per task, so a series holding a large
    share of readings does not land in one task.
    """
    from voltframe.functions.calendar import season

    keys = list(keys)
    day = reading_day()
    day_type = F.when(F.weekday(day) >= 5, "weekend").otherwise("weekday")
    return (current.filter(F.col("load_mw").isNotNull())
            .groupBy(*keys, season(F.month(day)).alias("season"), day_type.alias("day_type"),
                     F.hour("reading_ts").alias("hour"))
            .agg(F.avg("load_mw").alias("mean_load"), F.count(F.lit(1)).alias("n_readings")))
