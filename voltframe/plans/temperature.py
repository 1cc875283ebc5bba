"""Temperature-response jobs over the merged daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import temperature as tm
from voltframe.operators.merge import zone_rollup
from voltframe.plans.daily import daily_load, daily_load_rollup
from voltframe.plans.ingest import meter_catalog, station_weather, weather_gap_fill
from voltframe.plans.merged import merged_daily_dataset
from voltframe.plans.storage import stage_table, store_for_job
from voltframe.sources import tables


def _stored_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station weather, stored for jobs that read it several times."""
    return stage_table(spark, "station_weather", base_dir, ["weather_payloads"], lambda: station_weather(spark, base_dir))


def temperature_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.linear_fit(merged_daily_dataset(spark, base_dir))


def temperature_quadratic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.quadratic_fit(merged_daily_dataset(spark, base_dir))


def balance_point_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return tm.balance_point(merged_daily_dataset(spark, base_dir))


def zone_balance_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance point and heating and cooling slopes of each load zone, against the weather of
    the station that most of its meters name."""
    meters = meter_catalog(spark, base_dir)
    zones = zone_rollup(daily_load(spark, base_dir), meters)
    return tm.zone_balance_point(zones, meters, station_weather(spark, base_dir))


def weather_scenario_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone's total and peak load in the coming year under the weather of every past year."""
    meters = meter_catalog(spark, base_dir)
    return tm.scenario_loads(zone_rollup(daily_load_rollup(spark, base_dir), meters), meters, _stored_weather(spark, base_dir),
                             weather_gap_fill(spark, base_dir))


def weather_station_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather station that explains each meter's load best, to fill or correct the catalog's references."""
    return tm.match_stations(daily_load_rollup(spark, base_dir), _stored_weather(spark, base_dir),
                             tables.meters(spark, base_dir))


def weather_normalized_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly load per meter restated for normal weather, so that months and years compare."""
    merged = merged_daily_dataset(spark, base_dir)
    return tm.weather_normalized(merged, tm.balance_point(merged), meter_catalog(spark, base_dir),
                                 station_weather(spark, base_dir))


def temperature_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    m = merged_daily_dataset(spark, base_dir)
    return tm.temperature_curves(m, tm.linear_fit(m), tm.quadratic_fit(m), tm.balance_point(m))


def temperature_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three models side by side per meter, stored as the temperature model table."""
    m = merged_daily_dataset(spark, base_dir)
    report = tm.temperature_report(tm.linear_fit(m), tm.quadratic_fit(m), tm.balance_point(m))
    return store_for_job(spark, "temperature_models", {"report": report})["report"]
