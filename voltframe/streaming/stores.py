"""Stored tables of meter-days that grow by one folder per batch.

A batch writes the meter-days it touches, whole, into a folder of its own, and
leaves every other stored row alone.  On reading, a meter-day comes from the
latest batch that holds it.  A folder gets its name once it is whole, so a batch
that was stopped is written again and one that was finished is skipped.  Inside a batch's
folder rows are parted by the month of their day, and a batch reads back only
the months it touches.

Folders are merged as they add up: each ``MERGED_BATCHES`` of one level become a
folder of the next level, which readers then open instead.  A table of n batches
is thus read from a number of folders that grows with the logarithm of n, and a
row is rewritten once per level.  Folders that were merged are no longer read; they
stay until whoever runs the store removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.operators.readings import READING_COLUMNS, current_readings, daily_rollup, reading_day
from voltframe.sources.files import Files
from voltframe.sources.schemas import METER_READINGS

MONTH = "month_key"
METER_DAY = ["meter_id", "date"]
MERGED_BATCHES = 16


def month_key(date_col):
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


class BatchStore:
    """Meter-days under ``root``, one folder per batch; ``columns`` is their schema without ``date``."""

    columns: str

    def __init__(self, spark: SparkSession, root: str, merged_batches: int = MERGED_BATCHES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self.merged_batches = merged_batches

    def _numbers(self, level: int) -> list[int]:
        """Last batches of the finished folders of a level."""
        folder = f"{self.root}/level={level}"
        return sorted(int(n.removeprefix("batch=")) for n in self.files.names(folder) if n.startswith("batch="))

    def finished(self) -> list[int]:
        """Numbers of the batches stored in full."""
        return self._numbers(0)

    def folders(self) -> list[str]:
        """The folders that together hold every meter-day: merged ones and the batches since."""
        found, merged = [], -1
        for level in reversed(range(self._levels())):
            numbers = [n for n in self._numbers(level) if n > merged]
            found += [f"{self.root}/level={level}/batch={n}" for n in numbers]
            merged = max([merged, *numbers])
        return found

    def _levels(self) -> int:
        return sum(n.startswith("level=") for n in self.files.names(self.root))

    def _write(self, rows: DataFrame, path: str) -> None:
        # Rebalancing gathers each month's rows but splits a month that is large.
        by_month = rows.withColumn(MONTH, month_key(F.col("date"))).hint("rebalance", MONTH)
        by_month.write.mode("append").partitionBy(MONTH).parquet(path)

    def _publish(self, fill: Callable[[str], None], batch_id: int, level: int = 0) -> None:
        self.files.publish(fill, f"{self.root}/level={level}", f"batch={batch_id}")

    def note(self, name: str, batches: list[int]) -> DataFrame:
        """A small table that some batches keep in their folder, unseen by readers of the rows."""
        return self.spark.read.parquet(*(f"{self.root}/level=0/batch={n}/_{name}" for n in batches))

    def merge(self) -> None:
        """Merge the folders of each level that has enough of them; does nothing if none has."""
        level = 0
        while level < self._levels():
            above = max([-1, *self._numbers(level + 1)])
            rest = [n for n in self._numbers(level) if n > above]
            if len(rest) < self.merged_batches:
                level += 1
                continue
            some = rest[:self.merged_batches]
            rows = self._newest(self._read([f"{self.root}/level={level}/batch={n}" for n in some]))
            self._publish(partial(self._write, rows.drop("batch", "level", MONTH)), some[-1], level + 1)

    def _read(self, folders: list[str]) -> DataFrame:
        schema = f"{self.columns}, date date, level int, batch int, {MONTH} int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*METER_DAY).agg(F.max("batch").alias("batch"))
        return rows.join(newest, [*METER_DAY, "batch"], "left_semi")

    def of_batch(self, batch_id: int) -> DataFrame:
        """The meter-days as one batch left them."""
        return self._read([f"{self.root}/level=0/batch={batch_id}"]).drop("level", "batch", MONTH)

    def latest(self, months: list[int] | None = None) -> DataFrame:
        """Every meter-day as its latest batch left it, of some months if given."""
        rows = self._read(self.folders())
        if months is not None:
            rows = rows.filter(F.col(MONTH).isin(months))
        return self._newest(rows).drop("level", "batch", MONTH)


def months_of(days: DataFrame) -> list[int]:
    """Months of a table's dates: as many as the calendar has at most."""
    return sorted(r["m"] for r in days.select(month_key(F.col("date")).alias("m")).distinct().collect())


class ReadingsStore(BatchStore):
    """The current version of every reading, maintained by repeatable upserts.

    Each batch keeps the latest arrival of every meter-day it touches and,
    if told, which landed files it covers and up to when.
    """

    columns = "meter_id long, reading_ts timestamp_ntz, load_mw double, quality string, received_at timestamp"

    def apply(self, batch: DataFrame, batch_id: int, covered: DataFrame | None = None) -> None:
        """Upsert raw readings; does nothing if the batch is stored already."""
        if batch_id in self.finished():
            return
        batch = batch.select(*READING_COLUMNS)

        def fill(path: str) -> None:
            (batch.groupBy("meter_id", reading_day().alias("date"))
             .agg(F.max("received_at").alias("last_received_at")).write.parquet(f"{path}/_arrived"))
            if covered is not None:
                covered.write.parquet(f"{path}/_covered")
            touched = self.spark.read.parquet(f"{path}/_arrived")
            stored = self.latest(months_of(touched)).join(touched, METER_DAY, "left_semi")
            rows = current_readings(batch.unionByName(stored.select(*READING_COLUMNS)))
            self._write(rows.withColumnRenamed("_day", "date"), path)

        self._publish(fill, batch_id)
        self.merge()

    def current(self) -> DataFrame:
        return self.latest().select(*READING_COLUMNS)


class DailyStore(BatchStore):
    """The daily roll-up of a readings store, with the latest arrival of each meter-day."""

    columns = ("meter_id long, electricity_total double, electricity_mean double, electricity_max double, "
               "electricity_min double, n_readings long, last_received_at timestamp")

    def follow(self, readings: ReadingsStore) -> None:
        """Recompute the meter-days of every batch that ``readings`` has and this table lacks, in order."""
        done = set(self.finished())
        for batch_id in (n for n in readings.finished() if n not in done):
            arrived = readings.note("arrived", [batch_id]).select(*METER_DAY, "last_received_at")
            earlier = self.latest(months_of(arrived)).select(*METER_DAY, "last_received_at")
            # Superseded rows count as arrivals too, so the latest one is kept apart from the readings.
            last = (arrived.unionByName(earlier).groupBy(*METER_DAY)
                    .agg(F.max("last_received_at").alias("last_received_at")))
            rows = daily_rollup(readings.of_batch(batch_id)).join(last, METER_DAY)
            self._publish(partial(self._write, rows), batch_id)
            self.merge()

    def current(self) -> DataFrame:
        names = [c.split()[0] for c in self.columns.split(", ")]
        return self.latest().select("meter_id", "date", *names[1:])


class LateStore:
    """Late rows as the stream delivered them, one folder per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root, Files(spark)

    def add(self, late: DataFrame, batch_id: int) -> None:
        """Store a batch's late rows; a batch that comes again changes nothing."""
        self.files.publish(late.write.parquet, self.root, f"batch={batch_id}")

    def rows(self) -> DataFrame:
        return self.spark.read.schema(METER_READINGS).parquet(f"{self.root}/batch=*")
