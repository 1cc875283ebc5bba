"""Batch and streaming upkeep of stored tables: laws, restarts and what a batch leaves alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltframe.operators.readings import current_readings, daily_rollup
from voltframe.plans import daily, incremental
from voltframe.session import new_run_dir
from voltframe.sources import tables
from voltframe.sources.files import landed_files
from voltframe.streaming import jobs
from voltframe.streaming.stores import DailyStore, LateStore, ReadingsStore

READING = "meter_id long, reading_ts timestamp_ntz, load_mw double, quality string, received_at timestamp"


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def at(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def readings(spark, *rows):
    return spark.createDataFrame([(m, at(d, h), load, q, at(*r)) for m, d, h, load, q, r in rows], READING)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    raw = tables.readings(spark, small_dir)
    last = raw.groupBy("meter_id", F.to_date("reading_ts").alias("date")).agg(F.max("received_at").alias("last_received_at"))
    current = current_readings(raw).drop("_day").checkpoint()
    return current, daily.daily_load(spark, small_dir).join(last, ["meter_id", "date"]).checkpoint()


@pytest.mark.parametrize("days", [2500])
def test_batches_of_any_size_give_the_table_of_one_pass(spark, small_dir, expected, days):
    assert same_rows(incremental.readings_latest_upsert(spark, small_dir, days=days), expected[0])
    assert same_rows(incremental.daily_rollup_incremental_merge(spark, small_dir, days=days), expected[1])


def split_by_arrival(raw, days):
    """The readings in parts that landed one after the other, ``days`` apart."""
    day = F.unix_seconds("received_at") / 86400
    first, last = raw.agg(F.min(day), F.max(day)).first()
    return [raw.filter((day >= d) & (day < d + days)) for d in range(int(first), int(last) + 1, days)]


def test_a_stopped_upsert_goes_on_after_its_last_batch(spark, small_dir, expected, monkeypatch):
    root = new_run_dir(spark, "stopped")
    apply, calls = ReadingsStore.apply, []

    def stopped(self, batch, batch_id, covered=None):
        if batch_id == 1 and not calls:
            calls.append(batch_id)
            raise InterruptedError
        apply(self, batch, batch_id, covered)

    monkeypatch.setattr(ReadingsStore, "apply", stopped)
    with pytest.raises(InterruptedError):
        incremental.readings_latest_upsert(spark, small_dir, root, 2500)
    store = ReadingsStore(spark, root)
    assert store.finished() == [0]
    written = sorted(map(tuple, landed_files(spark, [f"{root}/level=0/batch=0"]).collect()))
    assert same_rows(incremental.readings_latest_upsert(spark, small_dir, root, 2500), expected[0])
    assert sorted(map(tuple, landed_files(spark, [f"{root}/level=0/batch=0"]).collect())) == written
    done = store.finished()
    incremental.readings_latest_upsert(spark, small_dir, root, 2500)
    assert len(done) > 1 and store.finished() == done


def test_readings_that_land_between_two_calls_are_applied_by_the_second(spark, small_dir, tmp_path):
    feed, root = f"{tmp_path}/meter_readings.parquet", new_run_dir(spark, "two_calls")
    raw = tables.readings(spark, small_dir).filter("reading_ts >= '2017-11-01' and reading_ts < '2018-02-01'").checkpoint()
    # Both halves cover the same arrival days, so the second one lands inside spans already stored.
    for half in (0, 1):
        land(raw.filter(F.pmod(F.xxhash64("meter_id", "reading_ts", "load_mw", "received_at"), F.lit(2)) == half), feed)
        days = incremental.daily_rollup_incremental_merge(spark, str(tmp_path), root, 6000)
        assert 0 < ReadingsStore(spark, f"{root}/readings").current().count() <= raw.count()
    current = current_readings(raw)
    assert same_rows(ReadingsStore(spark, f"{root}/readings").current(), current.drop("_day"))
    assert same_rows(days.drop("last_received_at"), daily_rollup(current))


def test_a_day_of_arrivals_is_one_batch(spark, tmp_path):
    root, feed = new_run_dir(spark, "days"), f"{tmp_path}/meter_readings.parquet"
    land(readings(spark, (1, 1, 0, 5.0, "A", (2, 5)), (1, 2, 0, 7.0, "A", (3, 1)), (2, 1, 0, 9.0, "A", (2, 9))), feed)
    incremental.readings_latest_upsert(spark, str(tmp_path), root)
    store = ReadingsStore(spark, root)
    assert [store.of_batch(n).count() for n in store.finished()] == [2, 1]


def test_a_batch_writes_only_the_meter_days_it_touches(spark):
    root = new_run_dir(spark, "touched")
    store, days = ReadingsStore(spark, f"{root}/readings"), DailyStore(spark, f"{root}/daily")
    first = readings(spark, (1, 1, 0, 5.0, "A", (2,)), (1, 2, 0, 7.0, "A", (3,)), (2, 1, 0, 9.0, "A", (9,)))
    late = readings(spark, (1, 1, 0, 6.0, "C", (4,)), (1, 1, 1, 1.0, "A", (4,)), (2, 1, 0, 8.0, "C", (5,)))
    for number, batch in enumerate([first, late]):
        store.apply(batch, number)
    days.follow(store)
    touched = {(r["meter_id"], r["date"].day) for r in days.of_batch(1).collect()}
    assert touched == {(1, 1), (2, 1)} and {r["date"].day for r in store.of_batch(1).collect()} == {1}
    rows = {(r["meter_id"], r["date"].day): (r["electricity_total"], r["last_received_at"].day) for r in days.current().collect()}
    # Meter 2's superseded row arrived last, and still counts as an arrival.
    assert rows == {(1, 1): (7.0, 4), (1, 2): (7.0, 3), (2, 1): (8.0, 9)}


def test_merged_folders_keep_the_latest_rows_and_bound_what_is_read(spark):
    root = new_run_dir(spark, "merged")
    store = ReadingsStore(spark, f"{root}/readings", merged_batches=2)
    days = DailyStore(spark, f"{root}/daily", merged_batches=2)
    for number in range(5):
        store.apply(readings(spark, (1, 1, 0, float(number), "C", (number + 2,)), (2, number + 1, 0, 1.0, "A", (20,))), number)
        assert len(store.folders()) <= 3
    days.follow(store)
    assert len(days.folders()) <= 3 and store.finished() == list(range(5)) == days.finished()
    assert {(r["meter_id"], r["date"].day, r["electricity_total"]) for r in days.current().collect()} == {
        (1, 1, 4.0), *((2, d, 1.0) for d in range(1, 6))}
    assert store.current().count() == 6


def land(batch, folder):
    batch.coalesce(1).write.mode("append").parquet(folder)


def test_streams_go_on_from_their_checkpoint(spark, small_dir, expected):
    root = new_run_dir(spark, "restarted")
    raw = tables.readings(spark, small_dir)
    late_rows = 0
    for batch in split_by_arrival(raw, 3000):
        land(batch, f"{root}/feed")
        stream = jobs.readings_stream(spark, f"{root}/feed")
        jobs.daily_rollup_stream(stream, f"{root}/stores", f"{root}/daily_progress").awaitTermination()
        jobs.late_arrival_stream(stream, f"{root}/late", f"{root}/late_progress").awaitTermination()
        stored = LateStore(spark, f"{root}/late").rows().count()
        assert stored >= late_rows
        late_rows = stored
    assert same_rows(DailyStore(spark, f"{root}/stores/daily").current(), expected[1])
    end = F.unix_date(F.to_date("reading_ts")) + 1
    assert late_rows == raw.filter(F.unix_micros("received_at") / 1e6 - end.cast("long") * 86400 > 48 * 3600).count()


def test_a_stream_stopped_between_its_stores_repeats_nothing(spark, small_dir, expected):
    root = new_run_dir(spark, "halfway")
    raw = tables.readings(spark, small_dir)
    ReadingsStore(spark, f"{root}/stores/readings").apply(raw, 0)  # the stop came before the daily table
    stream = jobs.readings_stream(spark, tables.table_path(small_dir, "meter_readings"))
    jobs.daily_rollup_stream(stream, f"{root}/stores", f"{root}/progress").awaitTermination()
    assert same_rows(DailyStore(spark, f"{root}/stores/daily").current(), expected[1])
