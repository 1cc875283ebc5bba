"""Plan-shape checks: relational jobs stay in the JVM and windows are partitioned."""

import pytest

from voltframe.operators import profile
from voltframe.plans import daily, ingest, merged, modelling, profiles, temperature

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    daily.daily_load, daily.fleet_naive_scorecard, ingest.readings_quality_report, ingest.day_completeness,
    ingest.weather_gap_fill, merged.date_spine, modelling.feature_frame_build, modelling.rolling_origin_folds,
    profiles.correlation_matrix, profiles.box_stats_by_group, profiles.seasonal_decomposition,
    temperature.balance_point_search,
])
def test_relational_jobs_have_no_python_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_parquet_scans_prune_columns_and_push_filters(spark, small_dir):
    # The meter catalog's free-text notes are never read by the zone roll-up.
    plan = _plan(ingest.zone_daily_rollup(spark, small_dir))
    assert "ReadSchema: struct<meter_id:bigint,zone_code:string>" in plan
    assert "notes" not in plan
    plan = _plan(daily.daily_load(spark, small_dir, start="2010-01-01", end="2010-12-31"))
    assert "PushedFilters" in plan and "reading_ts" in plan.split("PushedFilters")[1][:300]


def test_correlations_keep_a_short_aggregate(spark):
    # One aggregate with figures for every pair of columns is too long for compiled code.
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0)], "meter_id int, a double, b double, c double, d double")
    g = profile.correlation_matrix(df, ["a", "b", "c", "d"])._jdf.queryExecution().optimizedPlan().toString()
    assert g.count("regr_slope(") == 2, g
