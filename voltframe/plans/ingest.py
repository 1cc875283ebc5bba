"""Ingest jobs: validate and store raw feeds, parse landed payloads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltframe.operators import readings as rd
from voltframe.operators.catalog import clean_meters
from voltframe.plans.daily import current_readings, daily_load
from voltframe.plans.storage import store_for_job
from voltframe.session import new_run_dir
from voltframe.sources import exports, tables, weather
from voltframe.operators.merge import station_weather_filled, zone_rollup


def readings_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every raw reading and store it: accepted rows by reading date,
    quarantined rows together with their reason.  Returns the stored rows.
    """
    checked = rd.validate_readings(tables.readings(spark, base_dir), tables.meters(spark, base_dir))
    accepted = F.col("reject_reason").isNull()
    root = new_run_dir(spark, "readings_ingest")
    # Rebalancing gathers each date's rows in few files but splits a date that is large.
    (checked.withColumn("status", F.when(accepted, "accepted").otherwise("quarantined"))
     .withColumn("reading_date", F.when(accepted, rd.reading_day()))
     .hint("rebalance", "status", "reading_date")
     .write.partitionBy("status", "reading_date").parquet(root))
    schema = StructType([*checked.schema.fields]).add("status", "string").add("reading_date", "date")
    return spark.read.schema(schema).parquet(root).select(*checked.columns)


def weather_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-day weather from landed responses; unusable responses quarantined."""
    payloads = tables.weather_payloads(spark, base_dir)
    out = store_for_job(spark, "weather_ingest", {
        "station_day": weather.station_day_weather(payloads),
        "quarantine": weather.payload_quarantine(payloads),
    })
    return out["station_day"]


def station_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.station_day_weather(tables.weather_payloads(spark, base_dir))


def weather_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_weather_filled(station_weather(spark, base_dir))


def meter_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_meters(tables.meters(spark, base_dir), tables.stations(spark, base_dir))


def meter_catalog_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean meter dimension, stored."""
    return store_for_job(spark, "meter_catalog", {"meters": meter_catalog(spark, base_dir)})["meters"]


def parsed_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.parse_exports(tables.load_exports(spark, base_dir), tables.meters(spark, base_dir))


def legacy_export_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly readings parsed from the latest copy of each export file; files
    whose header names no meter are quarantined."""
    ex, m = tables.load_exports(spark, base_dir), tables.meters(spark, base_dir)
    out = store_for_job(spark, "legacy_exports", {
        "readings": exports.parse_exports(ex, m),
        "quarantine": exports.export_quarantine(ex, m),
    })
    return out["readings"]


def history_backfill_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry plus export rows at timestamps telemetry lacks, stored."""
    cur = current_readings(spark, base_dir, cluster_by_day=False)
    merged = rd.history_with_backfill(cur, parsed_exports(spark, base_dir))
    return store_for_job(spark, "load_history", {"history": merged})["history"]


def readings_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.quality_report(tables.readings(spark, base_dir))


def day_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.day_completeness(current_readings(spark, base_dir), tables.meters(spark, base_dir))


def approx_load_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.approx_quantiles(current_readings(spark, base_dir, cluster_by_day=False))


def zone_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return zone_rollup(daily_load(spark, base_dir), meter_catalog(spark, base_dir))


def hourly_load_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday load profile per meter, season, day type and hour."""
    return rd.hourly_load_shape(current_readings(spark, base_dir))
