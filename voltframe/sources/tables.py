"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.sources.schemas import TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a data folder holds a table: a file or a folder of files."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<base_dir>/<name>.<fmt>`` with the table's explicit schema.

    Parquet is the landing format; ``fmt="csv"`` reads a headed CSV export of the
    same table (a UTF-8 byte-order mark is handled by the CSV reader).
    """
    schema = TABLES[name]
    path = table_path(base_dir, name, fmt)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_readings")


def readings_in(spark: SparkSession, files: list[str]) -> DataFrame:
    """Readings of some of the table's files."""
    return spark.read.schema(TABLES["meter_readings"]).parquet(*files)


def meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meters")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_stations")


def weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_payloads")


def load_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_exports")
