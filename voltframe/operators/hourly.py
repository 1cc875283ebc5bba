"""Gap-free hourly load from raw readings, and each meter's part in its zone's peak.

Hours are wall-clock hours as written in the readings, without zone conversion, so
every full day has 24 of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("meter_id",)
BANDS_PER_LOG_UNIT = 1000
ZERO_BAND = -1_000_000  # below the band of the smallest positive double


def _hour_number(ts: str) -> Column:
    """Whole hours from 1970-01-01 00:00 to a naive timestamp."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _hour_start(number: Column) -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), number)


def is_usable(load: str = "load_mw") -> Column:
    """True for a finite load of at least 0."""
    c = F.col(load)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c < F.lit(float("inf")))


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Median of a non-negative value per series; the mean of the middle two for even counts.

    No series is gathered in one task.  Values are first counted in bands 0.1%
    wide, which partial aggregation keeps small; then only the values of the bands
    that hold the middle ranks are counted one by one.
    """
    keys = list(keys)
    band = F.coalesce(F.floor(F.log(value) * BANDS_PER_LOG_UNIT), F.lit(ZERO_BAND))
    rows = df.select(*keys, F.col(value).alias("_value"), band.alias("_band"))
    w = Window.partitionBy(*keys)
    bands = (rows.groupBy(*keys, "_band").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_upto", F.sum("_n").over(w.orderBy("_band")))
             .withColumn("_total", F.sum("_n").over(w))
             .withColumn("_low", F.floor((F.col("_total") + 1) / 2))
             .withColumn("_high", F.floor((F.col("_total") + 2) / 2))
             .withColumn("_before", F.col("_upto") - F.col("_n"))
             .filter("_before < _high AND _upto >= _low")
             .select(*keys, "_band", "_before", "_low", "_high"))
    within = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked = (rows.groupBy(*keys, "_band", "_value").agg(F.count(F.lit(1)).alias("_n"))
              .join(bands, [*keys, "_band"])
              .withColumn("_upto", F.col("_before") + F.sum("_n").over(within)))

    def at(rank: str) -> Column:
        return F.max(F.when(F.col(rank).between(F.col("_upto") - F.col("_n") + 1, F.col("_upto")), F.col("_value")))

    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias("median"))


def judge_readings(current: DataFrame, medians: DataFrame, spike_factor: float = 4.0) -> DataFrame:
    """Current readings with a ``reason`` to set them aside: ``invalid`` (missing, infinite or
    negative), ``spike`` (above ``spike_factor`` times the meter's median) or null."""
    reason = (F.when(~is_usable(), "invalid")
              .when(F.col("load_mw") > spike_factor * F.col("median"), "spike"))
    return current.join(medians, "meter_id", "left").withColumn("reason", reason).drop("median")


def hourly_series(kept: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series and hour between its first and last reading.

    ``measured`` hours hold the mean of their readings; ``estimated`` ones lie on the
    straight line between the nearest measured hours.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_hour")
    measured = (kept.groupBy(*keys, _hour_number("reading_ts").alias("_hour")).agg(F.avg("load_mw").alias("_load"))
                .withColumn("_next", F.lead("_hour").over(w))
                .withColumn("_step", (F.lead("_load").over(w) - F.col("_load")) / (F.col("_next") - F.col("_hour"))))
    hours = F.sequence(F.lit(0), F.coalesce(F.col("_next") - F.col("_hour") - 1, F.lit(0)))
    after = F.col("_after")
    return (measured.withColumn("_after", F.explode(hours))
            .select(*keys, _hour_start(F.col("_hour") + after).alias("hour_start"),
                    F.when(after == 0, F.col("_load")).otherwise(F.col("_load") + F.col("_step") * after).alias("load_mw"),
                    F.when(after == 0, "measured").otherwise("estimated").alias("source")))


def coincident_peaks(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and month the hour with the highest total load, and what each meter has in it.

    ``share`` is the meter's part of the zone's peak, ``coincidence`` its load then
    against its own highest hour of the month.  Meters without a zone code form a group.
    """
    zones = meters.select("meter_id", F.coalesce("zone_code", F.lit("\0")).alias("zone_code"))
    rows = hourly.join(zones, "meter_id").select(
        "zone_code", F.trunc(F.to_date("hour_start"), "month").alias("month"), "meter_id", "hour_start", "load_mw")
    totals = rows.groupBy("zone_code", "month", "hour_start").agg(F.sum("load_mw").alias("zone_load"))
    highest_first = F.struct(-F.col("zone_load"), F.col("hour_start"))
    peaks = (totals.groupBy("zone_code", "month")
             .agg(F.min_by(F.struct("hour_start", "zone_load"), highest_first).alias("_peak"))
             .select("zone_code", "month", F.col("_peak.hour_start").alias("peak_hour"), "_peak.zone_load"))
    in_peak = F.max(F.when(F.col("hour_start") == F.col("peak_hour"), F.col("load_mw")))
    parts = (rows.join(peaks, ["zone_code", "month"])
             .groupBy("zone_code", "month", "meter_id", "peak_hour", "zone_load")
             .agg(F.coalesce(in_peak, F.lit(0.0)).alias("meter_load"), F.max("load_mw").alias("meter_peak")))
    load = F.col("meter_load")
    return parts.select(
        F.nullif("zone_code", F.lit("\0")).alias("zone_code"), "month", "meter_id", "peak_hour", "zone_load", "meter_load",
        F.when(F.col("zone_load") != 0, load / F.col("zone_load")).alias("share"), "meter_peak",
        F.when(F.col("meter_peak") != 0, load / F.col("meter_peak")).alias("coincidence"))


def overload_events(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a meter's load exceeds its rated capacity.

    One row per run, as long as possible: its first and last hour, how many hours it has and
    how many of them are estimated, its highest load (``peak_hour``: the earliest with it),
    and the sum of what exceeds the capacity.  Meters without a capacity above 0 have none.
    """
    capacity = F.col("capacity_mw")
    rated = meters.filter(capacity.isNotNull() & ~F.isnan(capacity) & (capacity > 0)).select("meter_id", "capacity_mw")
    over = hourly.join(rated, "meter_id").filter(F.col("load_mw") > capacity)
    # Within a run, the hour and its place among the meter's hours over capacity grow alike.
    place = F.row_number().over(Window.partitionBy("meter_id").orderBy("hour_start"))
    return (over.withColumn("_run", _hour_number("hour_start") - place).groupBy("meter_id", "_run")
            .agg(F.min("hour_start").alias("start_hour"), F.max("hour_start").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), F.count_if(F.col("source") == "estimated").alias("estimated_hours"),
                 F.min_by("hour_start", F.struct(-F.col("load_mw"), F.col("hour_start"))).alias("peak_hour"),
                 F.max("load_mw").alias("peak_load"), F.sum(F.col("load_mw") - capacity).alias("excess"))
            .drop("_run"))
