"""Evaluation, importance, storage and temperature jobs on small tables with answers worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from voltframe.operators import forecast as fc
from voltframe.operators import hourly as hr
from voltframe.operators import importance as im
from voltframe.operators import temperature as tm
from voltframe.plans import daily, forecasting, merged, model_store
from voltframe.plans.storage import write_table

PREDS = "meter_id int, model string, date date, truth double, pred double"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def preds(spark):
    """linear misses by +10, -10, +10, -10; persistence by 20 each time."""
    truth = [100.0, 200.0, 100.0, 200.0]
    rows = [(1, "linear", day(i), t, t - (10 if i % 2 == 0 else -10)) for i, t in enumerate(truth)]
    rows += [(1, "persistence", day(i), t, t - 20) for i, t in enumerate(truth)]
    rows += [(2, "linear", day(0), 50.0, 40.0), (2, "persistence", day(0), 50.0, 50.0)]
    return spark.createDataFrame(rows, PREDS)


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_bias_correction_adds_the_mean_validation_error(preds):
    val = preds.filter("model = 'persistence'")
    out = by(fc.bias_corrected(val, preds.filter("model = 'linear'")), "meter_id", "date")
    assert out[1, day(0)]["bias"] == 20 and out[1, day(0)]["pred_corrected"] == 110
    assert out[2, day(0)]["bias"] == 0


def test_forest_finds_the_driver_and_does_not_depend_on_the_inputs_partitions(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    rows = [(i % 5, day(i), *map(float, r), float(3 * r[1] + 0.1 * r[0])) for i, r in enumerate(x)]
    train = spark.createDataFrame(rows, "meter_id int, date date, tavg double, lag_1 double, year double, target_scaled double")
    features = ["tavg", "lag_1", "year"]
    found = [im.forest_importance(spark, train.repartition(n), features, trees=10, depth=4, partitions=4) for n in (1, 7)]
    a, b = (by(f, "feature") for f in found)
    assert a == b
    assert a["lag_1",]["rank"] == 1 and a["lag_1",]["importance"] > 0.8
    shares = by(im.category_importance(found[0]), "category")
    assert shares["history",]["rank"] == 1 and sum(r["share_pct"] for r in shares.values()) == pytest.approx(100)
    top = im.top_features(found[0], (1, 2)).toPandas()
    assert top.groupby("k")["rank"].apply(list).to_dict() == {1: [1], 2: [1, 2]}


def test_forest_groups_of_trees_share_few_parts(spark, monkeypatch):
    fits = []
    fit = im.RandomForestRegressor.fit

    def noted(self, rows):
        fits.append((self.getNumTrees(), self.getSeed(), rows.rdd.getNumPartitions()))
        return fit(self, rows)

    monkeypatch.setattr(im.RandomForestRegressor, "fit", noted)
    rows = [(i % 5, day(i), float(i % 7), float(i % 3), 2.0 * (i % 7)) for i in range(300)]
    train = spark.createDataFrame(rows, "meter_id int, date date, tavg double, lag_1 double, target_scaled double")
    found = by(im.forest_importance(spark, train.repartition(9), ["tavg", "lag_1"], trees=30, depth=3), "feature")
    assert sorted(n for n, _, _ in fits) == [5, 25] and len({seed for _, seed, _ in fits}) == 2
    assert {parts for _, _, parts in fits} == {2}  # each part sends figures of every tree node
    assert found["tavg",]["rank"] == 1 and sum(r["importance"] for r in found.values()) == pytest.approx(1)


def test_balance_point_with_two_temperatures_is_the_line(spark):
    rows = [(1, float(t), y) for t, y in [(10, 100.0), (10, 102.0), (20, 150.0), (20, 153.0)]]
    df = spark.createDataFrame(rows, "meter_id int, tavg double, electricity_total double")
    point, line = tm.balance_point(df).first(), tm.linear_fit(df).first()
    assert point["base"] == 5.0 and point["r2"] == pytest.approx(line["r2"]) and point["heating_slope"] == 0


def test_zone_balance_point_finds_the_planted_one(spark):
    temperatures = [float(t) for t in range(-5, 35)]
    zones, weather = [], []
    for i, t in enumerate(temperatures):
        load = 1000 + 20 * max(16 - t, 0) + 30 * max(t - 16, 0)
        zones += [("ZN01", day(i), load, 2), (None, day(i), load * 2, 1)]
        weather += [(7, day(i), t), (8, day(i), 1.0)]
    fits = by(tm.zone_balance_point(
        spark.createDataFrame(zones, "zone_code string, date date, zone_total double, meters_reporting long"),
        spark.createDataFrame([(1, "ZN01", 7), (2, "ZN01", 8), (3, "ZN01", 7), (4, None, 7), (5, None, None)],
                              "meter_id int, zone_code string, station_id long"),
        spark.createDataFrame(weather, "station_id long, date date, tavg double")), "zone_code")
    zone, unnamed = fits["ZN01",], fits[None,]
    assert (zone["station_id"], zone["n"], zone["base"]) == (7, 40, 16.0) and zone["r2"] == pytest.approx(1)
    assert zone["heating_slope"] == pytest.approx(20) and zone["cooling_to_heating"] == pytest.approx(1.5)
    assert unnamed["base_load"] == pytest.approx(2000)


def test_saved_models_score_alike(spark, small_dir):
    rows = model_store.model_store_roundtrip(spark, small_dir).collect()
    assert rows and all(r["identical"] == 1 and r["max_abs_diff"] == 0 and r["n_features"] == 46 for r in rows)


def test_stored_tables_equal_the_results(spark, small_dir):
    stored = daily.daily_load_rollup(spark, small_dir)
    assert stored.inputFiles() and stored.exceptAll(daily.daily_load(spark, small_dir)).count() == 0
    table = merged.merged_daily_dataset(spark, small_dir)
    kept = {r["column_name"] for r in merged.sparse_column_drop(spark, small_dir).collect() if r["kept"]}
    assert set(table.columns) == kept | {"meter_id", "date"} and table.inputFiles()


def test_score_jobs_agree_with_each_other(spark, small_dir):
    scores = forecasting.baseline_holdout_scores(spark, small_dir).toPandas()
    board = forecasting.model_leaderboard(spark, small_dir).toPandas()
    both = scores.merge(board, on=["meter_id", "model"])
    assert len(both) == len(scores) == len(board) and np.allclose(both["rmse_x"], both["rmse_y"])
    linear = board[board["model"] == "linear"]
    assert linear["training_seconds"].nunique() == len(linear)


def test_csv_export_reads_back(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", day(3), None), (2, None, None, 0.1)], "i int, s string, d date, x double")
    write_table(df, str(tmp_path / "out"), "csv")
    assert sorted(map(str, spark.read.schema(df.schema).option("header", True).csv(str(tmp_path / "out")).collect())) == sorted(
        map(str, df.collect()))


def test_overload_events(spark):
    def hour(n):
        return dt.datetime(2020, 1, 31, 22) + dt.timedelta(hours=n)

    loads = [5.0, 11.0, 12.0, 12.0, 10.0, 11.0]  # over 10 in hours 1 to 3, past midnight, and in hour 5
    rows = [(m, hour(i), load, "estimated" if i == 2 else "measured") for m in (1, 2, 3) for i, load in enumerate(loads)]
    hours = spark.createDataFrame(rows, "meter_id int, hour_start timestamp_ntz, load_mw double, source string")
    meters = spark.createDataFrame([(1, 10.0), (2, float("nan")), (4, 1.0)], "meter_id int, capacity_mw double")
    assert [tuple(r) for r in hr.overload_events(hours, meters).orderBy("start_hour").collect()] == [
        (1, hour(1), hour(3), 3, 1, hour(2), 12.0, 5.0), (1, hour(5), hour(5), 1, 0, hour(5), 11.0, 1.0)]


def made_weather(spark, years=3):
    """Two stations: the first swings over the year and is 5 degrees warmer in its last year, the second at random."""
    rng, rows = np.random.default_rng(2), []
    for i in range(365 * years):
        swing = 15 - 12 * np.cos(2 * np.pi * (i % 365) / 365) + (5 if i >= 365 * (years - 1) else 0)
        rows += [(1, dt.date(2021, 1, 1) + dt.timedelta(i), float(swing)),
                 (2, dt.date(2021, 1, 1) + dt.timedelta(i), float(rng.normal(15, 8)))]
    return spark.createDataFrame(rows, "station_id int, date date, tavg double")


def test_the_station_behind_a_load_is_found(spark):
    weather = made_weather(spark)
    load = (100 + 4 * F.greatest(18 - F.col("tavg"), F.lit(0.0))).alias("electricity_total")
    daily_loads = weather.filter("station_id = 1").select(F.explode(F.array(*map(F.lit, (7, 8, 9)))).alias("meter_id"), "date", load)
    meters = spark.createDataFrame([(7, 1), (8, 2), (9, None)], "meter_id int, station_id int")
    got = by(tm.match_stations(daily_loads, weather, meters), "meter_id")
    assert [(got[m,]["best_station_id"], got[m,]["status"]) for m in (7, 8, 9)] == [(1, "confirmed"), (1, "different"), (1, "missing")]
    assert got[7,]["best_r2"] == pytest.approx(1) and got[7,]["n"] == 3 * 365 and got[8,]["assigned_r2"] < 0.1
    late = weather.filter("station_id = 2 OR date >= '2022-10-01'")  # under half of the days
    assert by(tm.match_stations(daily_loads, late, meters), "meter_id")[7,]["best_station_id"] == 2


def test_loads_under_the_weather_of_past_years(spark):
    weather = made_weather(spark).filter("station_id = 1")
    load = 100 + 4 * F.greatest(18 - F.col("tavg"), F.lit(0.0)) + F.when(F.dayofweek("date") == 1, -7).otherwise(0)
    zones = weather.select(F.lit(None).cast("string").alias("zone_code"), "date", load.alias("zone_total"))
    meters = spark.createDataFrame([(1, None, 1)], "meter_id int, zone_code string, station_id int")
    got = by(tm.scenario_loads(zones, meters, weather, weather), "weather_year")
    assert sorted(got) == [(2021,), (2022,), (2023,)] and got[2021,]["zone_code"] is None
    assert got[2021,]["total_load"] == pytest.approx(got[2022,]["total_load"]) and got[2023,]["total_load"] < got[2021,]["total_load"]
    # 2024 has 29 February, which gets the 28th's temperature; the coldest day is 1 January, a Monday.
    assert got[2021,]["peak_date"] == dt.date(2024, 1, 1)
    assert got[2021,]["peak_load"] == pytest.approx(100 + 4 * 15, rel=0.02)
