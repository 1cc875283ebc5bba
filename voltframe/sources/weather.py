"""Landed responses of the daily weather archive service -> station-day weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe.sources.schemas import WEATHER_FIELDS

# The part of a response body the parser needs: parallel arrays under "daily".
RESPONSE_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(src, T.ArrayType(T.DoubleType())) for _, src in WEATHER_FIELDS]
    )),
])


def _with_parsed(payloads: DataFrame) -> DataFrame:
    return (payloads
            .withColumn("_valid_json", F.try_parse_json("body").isNotNull())
            .withColumn("_resp", F.from_json("body", RESPONSE_SCHEMA)))


def _problem():
    return (F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
            .when(~F.col("_valid_json"), "unparsable_body")
            .when(F.col("_resp.daily.time").isNull(), "no_daily_time"))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the reason: error status, unparsable
    body, or no ``daily.time`` array."""
    return (_with_parsed(payloads)
            .withColumn("reason", _problem())
            .filter(F.col("reason").isNotNull())
            .select("payload_id", "station_id", "request_start", "request_end", "fetched_at",
                    "http_status", "reason"))


def station_day_weather(payloads: DataFrame) -> DataFrame:
    """One row per (station, date) held by any usable response.

    Index i of ``daily.time`` gives the date and index i of each measure array
    its value (null when the value, the array or the index is missing).  Each
    day is taken whole from the usable response fetched last (then the larger
    payload id); a partial aggregate (``max_by``) picks it without sorting.
    """
    parsed = _with_parsed(payloads).filter(_problem().isNull())
    exploded = parsed.select(
        "station_id", "fetched_at", "payload_id", "_resp",
        F.posexplode("_resp.daily.time").alias("_i", "_t"))
    measures = [F.try_element_at(F.col(f"_resp.daily.{src}"), F.col("_i") + 1).alias(short)
                for short, src in WEATHER_FIELDS]
    days = exploded.select(
        "station_id", F.try_to_date(F.col("_t")).alias("date"),
        F.struct(*measures).alias("_w"),
        F.struct("fetched_at", "payload_id").alias("_rank"),
    ).filter(F.col("date").isNotNull())
    picked = days.groupBy("station_id", "date").agg(F.max_by("_w", "_rank").alias("_w"))
    return picked.select("station_id", "date", *[F.col(f"_w.{short}").alias(short) for short, _ in WEATHER_FIELDS])
