"""Exploratory profile jobs over the merged daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators import profile as pf
from voltframe.plans.daily import daily_load
from voltframe.plans.merged import merged_daily_dataset
from voltframe.plans.storage import store_for_job


def describe_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.describe(daily_load(spark, base_dir))


def monthly_profile(spark, base_dir):
    return pf.monthly_profile(merged_daily_dataset(spark, base_dir))


def month_year_pivot(spark, base_dir):
    return pf.month_year_pivot(merged_daily_dataset(spark, base_dir))


def holiday_season_profile(spark, base_dir):
    return pf.group_profile(merged_daily_dataset(spark, base_dir))


def weekend_holiday_effect(spark, base_dir):
    return pf.flag_effect(merged_daily_dataset(spark, base_dir))


def box_stats_by_group(spark, base_dir):
    return pf.box_stats_by_group(merged_daily_dataset(spark, base_dir))


def weekday_weekend_density(spark, base_dir):
    return pf.kernel_density(merged_daily_dataset(spark, base_dir))


def temperature_binned_load(spark, base_dir):
    return pf.binned_mean(merged_daily_dataset(spark, base_dir))


def value_histogram(spark, base_dir):
    return pf.histogram(merged_daily_dataset(spark, base_dir), "electricity_total", 40)


def correlation_matrix(spark, base_dir):
    return pf.correlation_matrix(merged_daily_dataset(spark, base_dir))


def peak_valley_by_month(spark, base_dir):
    return pf.peak_valley_by_month(merged_daily_dataset(spark, base_dir))


def series_summary(spark, base_dir):
    return pf.series_summary(merged_daily_dataset(spark, base_dir))


def extreme_days(spark, base_dir):
    return pf.extreme_days(merged_daily_dataset(spark, base_dir))


def moving_average_30(spark, base_dir):
    return pf.moving_average(merged_daily_dataset(spark, base_dir), 30)


def seasonal_decomposition(spark, base_dir):
    return pf.decompose(merged_daily_dataset(spark, base_dir), 365)


def eda_profile_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every exploratory profile over one stored merged table and store each
    summary table; returns an index of (table, rows, path)."""
    merged = merged_daily_dataset(spark, base_dir)
    tables = {
        "describe": pf.describe(merged),
        "null_counts": pf.null_counts(merged),
        "monthly_profile": pf.monthly_profile(merged),
        "month_year_pivot": pf.month_year_pivot(merged),
        "group_profile": pf.group_profile(merged),
        "flag_effect": pf.flag_effect(merged),
        "box_stats": pf.box_stats_by_group(merged),
        "density": pf.kernel_density(merged),
        "temperature_bins": pf.binned_mean(merged),
        "histogram": pf.histogram(merged, "electricity_total", 40),
        "correlations": pf.correlation_matrix(merged),
        "peak_valley": pf.peak_valley_by_month(merged),
        "summary": pf.series_summary(merged),
        "extremes": pf.extreme_days(merged),
        "moving_average": pf.moving_average(merged, 30),
        "decomposition": pf.decompose(merged, 365),
    }
    stored = store_for_job(spark, "eda_profile", tables)
    index = None
    for name, df in stored.items():
        path = df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else ""
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        index = part if index is None else index.unionByName(part)
    return index
