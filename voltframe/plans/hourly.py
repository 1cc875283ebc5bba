"""Hourly load jobs: repaired series and coincident peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import hourly as hr
from voltframe.plans.daily import current_readings
from voltframe.plans.ingest import meter_catalog
from voltframe.plans.storage import stage_table
from voltframe.sources import tables

INPUTS = ["meter_readings"]


def judged_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings with the reason to set them aside, if any."""
    current = stage_table(spark, "current_readings", base_dir, INPUTS,
                          lambda: current_readings(spark, base_dir, cluster_by_day=False).drop("_day"))
    medians = stage_table(spark, "median_load", base_dir, INPUTS,
                          lambda: hr.exact_median(current.filter(hr.is_usable()), "load_mw"))
    return hr.judge_readings(current, medians)


def readings_set_aside(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invalid readings and spikes that the hourly series leave out, stored with their reason."""
    return stage_table(spark, "readings_set_aside", base_dir, INPUTS,
                       lambda: judged_readings(spark, base_dir).filter("reason IS NOT NULL"))


def interval_load_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free hourly load per meter without invalid values and spikes; estimated hours are marked."""
    readings_set_aside(spark, base_dir)
    return stage_table(spark, "hourly_load", base_dir, INPUTS,
                       lambda: hr.hourly_series(judged_readings(spark, base_dir).filter("reason IS NULL")))


def coincident_peak_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone's peak hour per month and every meter's part in it."""
    return hr.coincident_peaks(interval_load_repair(spark, base_dir), meter_catalog(spark, base_dir))


def capacity_overload_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of hours in which a meter's load exceeds its rated capacity, for load management."""
    return hr.overload_events(interval_load_repair(spark, base_dir), tables.meters(spark, base_dir))
