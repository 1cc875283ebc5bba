"""Explicit schemas of the raw tables; nothing is inferred on read."""

from pyspark.sql import types as T

METER_READINGS = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("load_mw", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

METERS = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("meter_code", T.StringType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("customer_class", T.StringType()),
    T.StructField("interval_minutes", T.IntegerType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("capacity_mw", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

WEATHER_STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("tz_name", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("request_start", T.DateType()),
    T.StructField("request_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAD_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "meter_readings": METER_READINGS,
    "meters": METERS,
    "weather_stations": WEATHER_STATIONS,
    "weather_payloads": WEATHER_PAYLOADS,
    "load_exports": LOAD_EXPORTS,
}

# The daily weather measures: short column name and the response array it comes from.
WEATHER_FIELDS = [
    ("tavg", "temperature_2m_mean"),
    ("tmax", "temperature_2m_max"),
    ("tmin", "temperature_2m_min"),
    ("prcp", "precipitation_sum"),
    ("wspd", "wind_speed_10m_max"),
    ("pres", "surface_pressure_mean"),
    ("rhum", "relative_humidity_2m_mean"),
    ("tsun", "sunshine_duration"),
]
WEATHER_COLUMNS = [short for short, _ in WEATHER_FIELDS]
