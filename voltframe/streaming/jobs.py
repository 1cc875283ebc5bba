"""Streaming queries over the readings feed.

Both queries hand each micro-batch to stores that keep one folder per batch.  The
stream's checkpoint holds the progress of the source and gives a repeated batch
the same number, so a query stopped at any point goes on without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltframe.operators.readings import READING_COLUMNS, seconds_after_day_end
from voltframe.sources.files import Files
from voltframe.sources.schemas import METER_READINGS
from voltframe.streaming.stores import DailyStore, LateStore, ReadingsStore

TRIGGER_BYTES = 64 << 30


def readings_stream(spark: SparkSession, table: str, trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Stream the files of a landed table, a folder or a single file, up to ``trigger_bytes`` at a time."""
    reader = spark.readStream.schema(METER_READINGS).option("maxBytesPerTrigger", trigger_bytes)
    if Files(spark).is_folder(table):
        return reader.parquet(table)
    folder, _, name = table.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def daily_rollup_stream(stream: DataFrame, store_root: str, checkpoint: str) -> StreamingQuery:
    """Keep the current readings and the daily table below ``store_root`` up to date."""
    readings = ReadingsStore(stream.sparkSession, f"{store_root}/readings")
    daily = DailyStore(stream.sparkSession, f"{store_root}/daily")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        readings.apply(batch, batch_id)
        daily.follow(readings)

    return _run(stream, upsert, checkpoint)


def late_arrival_stream(stream: DataFrame, store_root: str, checkpoint: str, late_hours: float = 48.0) -> StreamingQuery:
    """Store the rows that arrive more than ``late_hours`` after the end of their day.

    The rows are kept in a table, not in the stream's state, so rows of any
    lateness are told from repeats at no cost to the stream.
    """
    store = LateStore(stream.sparkSession, store_root)
    late = stream.filter(seconds_after_day_end() > F.lit(late_hours * 3600)).select(*READING_COLUMNS)
    return _run(late, store.add, checkpoint)
