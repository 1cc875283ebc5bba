"""Legacy CSV exports of hourly load (one landed file per row) -> readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER_PATTERN = r"^\s*Datetime\s*,\s*(.*?)_MW\s*$"
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def normalised_code(col):
    """Meter code compared ignoring case and surrounding white space."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def latest_landings(exports: DataFrame) -> DataFrame:
    """Keep the latest landed copy of each file name (landed_at, then export_id)."""
    w = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc(), F.col("export_id").desc())
    return exports.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _files(exports: DataFrame, meters: DataFrame) -> DataFrame:
    """Each file's header, the meter that it names (null: none), and its other lines, each once.

    Byte-order marks, carriage returns and empty lines are dropped.  A file is one row, so
    all this happens in place.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    lines = F.filter(F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", "")),
                     lambda line: F.length(F.trim(line)) > 0)
    files = (exports.select("export_id", "file_name", lines.alias("_lines")).filter(F.size("_lines") > 0)
             .select("export_id", "file_name", F.element_at("_lines", 1).alias("_header"),
                     F.array_distinct(F.slice("_lines", 2, F.size("_lines"))).alias("_lines")))
    codes = meters.select("meter_id", normalised_code(F.col("meter_code")).alias("_code"))
    return (files.withColumn("_code", normalised_code(F.regexp_extract("_header", HEADER_PATTERN, 1)))
            .join(codes, "_code", "left"))


def export_quarantine(exports: DataFrame, meters: DataFrame) -> DataFrame:
    """Latest landed files whose header names no known meter."""
    heads = _files(latest_landings(exports), meters)
    return (heads.filter(F.col("meter_id").isNull())
            .select("export_id", "file_name", "_header",
                    F.lit("header_matches_no_meter").alias("reason"))
            .withColumnRenamed("_header", "header"))


def parse_exports(exports: DataFrame, meters: DataFrame) -> DataFrame:
    """Hourly readings from the latest copy of each export file.

    The header gives the meter; every other non-empty line gives a naive
    timestamp and a load (empty or ``NaN`` gives null).  Identical lines of one
    file count once; line order does not matter.
    """
    data = (_files(latest_landings(exports), meters).filter(F.col("meter_id").isNotNull())
            .select("export_id", "file_name", "meter_id", F.explode("_lines").alias("_line")))
    parts = F.split(F.col("_line"), ",", 2)
    raw_value = F.trim(F.try_element_at(parts, F.lit(2)))
    value = (F.when(raw_value.isNull() | (raw_value == "") | (F.lower(raw_value) == "nan"), None)
             .otherwise(raw_value.try_cast("double")))
    stamp = F.trim(F.try_element_at(parts, F.lit(1)))

    def piece(i):
        return F.regexp_extract(stamp, TIMESTAMP_PATTERN, i).try_cast("int")

    reading_ts = F.when(stamp.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(
        piece(1), piece(2), piece(3), piece(4), piece(5), piece(6)))
    return data.select("meter_id", reading_ts.alias("reading_ts"), value.alias("load_mw"),
                       "export_id", "file_name")
