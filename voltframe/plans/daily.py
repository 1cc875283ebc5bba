"""Daily load jobs: current readings, the daily roll-up and its naive scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import readings as rd
from voltframe.operators.series import naive_scorecard
from voltframe.plans.storage import stage_table
from voltframe.sources import tables


def current_readings(spark: SparkSession, base_dir: str, start: str | None = None,
                     end: str | None = None, cluster_by_day: bool = True) -> DataFrame:
    raw = rd.restrict_days(tables.readings(spark, base_dir), start, end)
    return rd.current_readings(raw, cluster_by_day=cluster_by_day)


def daily_load(spark: SparkSession, base_dir: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """One row per meter and local day with total, mean, peak, minimum and count."""
    cur = current_readings(spark, base_dir, start, end)
    return rd.daily_rollup(cur, start=start, end=end)


def daily_load_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily load table, stored."""
    return stage_table(spark, "daily_load", base_dir, ["meter_readings"], lambda: daily_load(spark, base_dir))


def fleet_naive_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well yesterday and last week's same weekday predict each meter's daily total."""
    return naive_scorecard(daily_load(spark, base_dir))
