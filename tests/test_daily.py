import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_frame_matches, duck
from voltframe.operators import readings as rd
from voltframe.plans import daily, reference_sql


def test_daily_rollup_matches_sql(spark, mid_dir):
    expected = duck(mid_dir).execute(reference_sql.statement("daily_load_rollup")).df()
    assert_frame_matches(daily.daily_load(spark, mid_dir), expected, ["meter_id", "date"])


def test_naive_scorecard_matches_sql(spark, mid_dir):
    expected = duck(mid_dir).execute(reference_sql.statement("fleet_naive_scorecard")).df()
    assert_frame_matches(daily.fleet_naive_scorecard(spark, mid_dir), expected, ["meter_id", "model"])


def test_rollup_shuffles_readings_once_and_then_partial_sums(spark, small_dir):
    plan = daily.daily_load(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    final, readings = plan.split("Exchange")[1:]
    assert "partial_sum" in final and "Window" in final and "partial_sum" not in readings


def test_a_day_of_irregular_readings_is_spread_and_a_regular_one_is_not(spark):
    start = dt.datetime(2018, 5, 1)
    rows = [(1, start + dt.timedelta(seconds=37 * i), 1.0, "A", start) for i in range(2000)]
    rows += [(2, start + dt.timedelta(minutes=15 * i), 1.0, "A", start) for i in range(96)]
    readings = spark.createDataFrame(
        rows, "meter_id long, reading_ts timestamp_ntz, load_mw double, quality string, received_at timestamp")
    with_task = rd.current_readings(readings).withColumn("task", F.spark_partition_id())
    # Small shuffles are merged at run time, which would hide how rows are dealt out.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = {r["meter_id"]: r["n"] for r in
                 with_task.groupBy("meter_id").agg(F.count_distinct("task").alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks == {1: 4, 2: 1}
