"""Incremental and streaming jobs over the readings feed.

Each job keeps its tables below ``root``.  Called again with the same ``root``,
it applies what has landed since; without one it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.readings import late_arrivals
from voltframe.session import new_run_dir
from voltframe.sources import tables
from voltframe.sources.files import landed_files
from voltframe.streaming import jobs
from voltframe.streaming.stores import DailyStore, LateStore, ReadingsStore

DAY = 86400
# A batch is one UTC day of arrivals.  Where a call has more than this many days
# to apply, as in the first load of years of history, batches span longer.
MOST_DAILY_BATCHES = 31
REPLAY_DAYS = 730
WHOLE_FILE = 2 ** 62


def _unapplied(spark: SparkSession, table: str, store: ReadingsStore) -> DataFrame:
    """Landed files with rows that no stored batch covers: ``since`` is the arrival second from which they are open.

    A file is known by path, size and time, so one that was written anew counts as new.
    """
    version = ["path", "length", "modificationTime"]
    files = landed_files(spark, [table])
    if not store.finished():
        return files.withColumn("since", F.lit(0).cast("long"))
    covered = store.note("covered", store.finished()).groupBy(*version).agg(F.max("until").alias("since"))
    return (files.join(covered, version, "left").fillna(0, ["since"]).filter(F.col("since") < WHOLE_FILE))


def apply_landed(spark: SparkSession, table: str, store: ReadingsStore, days: int | None = None) -> None:
    """Apply all readings that have landed since the last call, in batches of ``days`` arrival days.

    Each batch stores which files it covers and up to which arrival time.  A call
    that was stopped goes on there, and rows that land later are applied by the
    next call, whenever they were received.  Readings of a file that was written
    anew are applied again, which changes nothing.
    """
    open_files = _unapplied(spark, table, store).collect()
    if not open_files:
        return
    parts = []
    for since in sorted({f["since"] for f in open_files}):
        rows = tables.readings_in(spark, [f["path"] for f in open_files if f["since"] == since])
        late = F.col("received_at") >= F.timestamp_seconds(F.lit(since))
        parts.append(rows.filter(late | F.col("received_at").isNull()) if since else rows)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    seconds = F.unix_seconds("received_at")
    first, last = rows.agg(F.min(seconds), F.max(seconds)).first()
    first, last = ((first or 0) // DAY, (last or 0) // DAY)
    days = days or (1 if last - first < MOST_DAILY_BATCHES else REPLAY_DAYS)
    number = max([-1, *store.finished()]) + 1
    for begin in range(first, last + 1, days):
        end = begin + days
        received = F.col("received_at")
        batch = rows.filter((received >= F.timestamp_seconds(F.lit(begin * DAY)))
                            & (received < F.timestamp_seconds(F.lit(end * DAY))))
        if end > last:  # rows without an arrival time come last
            batch = rows.filter((received >= F.timestamp_seconds(F.lit(begin * DAY))) | received.isNull())
        until = WHOLE_FILE if end > last else end * DAY
        covered = spark.createDataFrame([(f["path"], f["length"], f["modificationTime"], until) for f in open_files],
                                        "path string, length long, modificationTime timestamp, until long")
        store.apply(batch, number, covered)
        number += 1


def readings_latest_upsert(spark: SparkSession, base_dir: str, root: str | None = None,
                           days: int | None = None) -> DataFrame:
    """Upsert the readings, batch by batch in arrival order, into a current table."""
    store = ReadingsStore(spark, root or new_run_dir(spark, "current_readings"))
    apply_landed(spark, tables.table_path(base_dir, "meter_readings"), store, days)
    return store.current()


def daily_rollup_incremental_merge(spark: SparkSession, base_dir: str, root: str | None = None,
                                   days: int | None = None) -> DataFrame:
    """Maintain the daily table from arrival batches, recomputing only the meter-days they touch."""
    root = root or new_run_dir(spark, "daily_incremental")
    readings, daily = ReadingsStore(spark, f"{root}/readings"), DailyStore(spark, f"{root}/daily")
    apply_landed(spark, tables.table_path(base_dir, "meter_readings"), readings, days)
    daily.follow(readings)
    return daily.current()


def streaming_daily_rollup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily roll-up stream over all readings that have landed."""
    root = root or new_run_dir(spark, "streaming_daily")
    stream = jobs.readings_stream(spark, tables.table_path(base_dir, "meter_readings"))
    jobs.daily_rollup_stream(stream, f"{root}/stores", f"{root}/checkpoint").awaitTermination()
    return DailyStore(spark, f"{root}/stores/daily").current().drop("last_received_at")


def streaming_late_arrivals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the late-arrival stream over all readings that have landed, and report per meter and day."""
    root = root or new_run_dir(spark, "streaming_late")
    stream = jobs.readings_stream(spark, tables.table_path(base_dir, "meter_readings"))
    jobs.late_arrival_stream(stream, f"{root}/late", f"{root}/checkpoint").awaitTermination()
    return late_arrivals(LateStore(spark, f"{root}/late").rows())
