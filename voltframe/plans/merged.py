"""The merged daily modelling table and its column report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators.merge import (
    MERGED_COLUMNS, column_fill_report, date_spine as spine_days, drop_sparse_columns,
    fill_gaps, merge_sources,
)
from voltframe.operators.profile import null_counts
from voltframe.plans.daily import daily_load
from voltframe.plans.ingest import meter_catalog, station_weather
from voltframe.plans.storage import stage_table

MERGED_INPUTS = ["meter_readings", "meters", "weather_stations", "weather_payloads"]


def merged_before_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily load joined with station weather and the calendar, weather gaps filled."""
    merged = merge_sources(daily_load(spark, base_dir), meter_catalog(spark, base_dir),
                           station_weather(spark, base_dir))
    return fill_gaps(merged).select(*MERGED_COLUMNS)


def _all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_table(spark, "merged_daily", base_dir, MERGED_INPUTS, lambda: merged_before_drop(spark, base_dir))


def merged_daily_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table per meter and day, stored without its sparse columns."""
    return stage_table(spark, "modelling_table", base_dir, MERGED_INPUTS,
                       lambda: drop_sparse_columns(_all_columns(spark, base_dir)))


def sparse_column_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill counts of the joined table's columns, and which of them are kept."""
    return column_fill_report(_all_columns(spark, base_dir))


def null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_counts(merged_daily_dataset(spark, base_dir))


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return spine_days(daily_load(spark, base_dir))
