"""Hourly repair, forecast ranges, ablation, forecasts ahead and exports on small tables with known answers."""

import datetime as dt

import numpy as np
import pytest

from voltframe.operators import forecast as fc
from voltframe.operators import hourly as hr
from voltframe.operators import temperature as tm
from voltframe.operators.features import FEATURES, LOAD_DERIVED, TARGET
from voltframe.plans import forecasting, hourly, merged, zones
from voltframe.plans.storage import export_csv

READINGS = "meter_id long, reading_ts timestamp_ntz, load_mw double"


def at(hour, minute=0):
    return dt.datetime(2018, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def day(n):
    return dt.date(2018, 1, 1) + dt.timedelta(n)


@pytest.mark.parametrize("values", [[5.0], [0.0, 0.0, 3.0], [1.0, 2.0], [0.0, 1e-300, 7.0, 1e300], [2.0] * 6 + [9.0] * 6])
def test_median_is_exact_for_few_values(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "meter_id long, v double")
    assert hr.exact_median(df, "v").first()["median"] == np.median(values)


def test_median_is_exact_per_series(spark):
    rng = np.random.default_rng(5)
    series = {m: rng.lognormal(3, s, n).round(d) for m, (s, n, d) in enumerate([(0.001, 999, 6), (2, 1000, 1), (0.3, 77, 0)])}
    df = spark.createDataFrame([(m, float(v)) for m, vs in series.items() for v in vs], "meter_id long, v double")
    got = {r["meter_id"]: r["median"] for r in hr.exact_median(df, "v").collect()}
    assert got == {m: np.median(vs) for m, vs in series.items()}


def test_hourly_series_sets_spikes_aside_and_fills_on_a_line(spark):
    rows = [(1, at(0), 9.0), (1, at(0, 30), 11.0), (1, at(1), -5.0), (1, at(2), 900.0), (1, at(3), 16.0),
            (1, at(9), None), (1, at(9), float("inf")), (2, at(0), None)]
    current = spark.createDataFrame(rows, READINGS)
    judged = hr.judge_readings(current, hr.exact_median(current.filter(hr.is_usable()), "load_mw")).cache()
    # The usable loads 9, 11, 16 and 900 have the median 13.5.
    assert sorted(r["reason"] for r in judged.filter("reason IS NOT NULL").collect()) == ["invalid"] * 4 + ["spike"]
    got = hr.hourly_series(judged.filter("reason IS NULL")).orderBy("hour_start").collect()
    assert [(r["hour_start"], r["load_mw"], r["source"]) for r in got] == [
        (at(0), 10.0, "measured"), (at(1), 12.0, "estimated"), (at(2), 14.0, "estimated"), (at(3), 16.0, "measured")]


def test_coincident_peaks(spark):
    loads = [(1, at(0), 6.0), (1, at(1), 8.0), (2, at(0), 6.0), (2, at(1), 4.0), (3, at(1), 20.0), (4, at(0), 0.0), (9, at(0), 1.0)]
    hours = spark.createDataFrame(loads, "meter_id long, hour_start timestamp_ntz, load_mw double")
    meters = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, "B")], "meter_id long, zone_code string")
    got = {r["meter_id"]: r for r in hr.coincident_peaks(hours, meters).collect()}
    assert set(got) == {1, 2, 3, 4} and got[3]["zone_code"] is None and got[3]["share"] == 1
    # Both hours total 12, so the earlier one is the peak.
    assert (got[1]["peak_hour"], got[1]["share"], got[1]["coincidence"]) == (at(0), 0.5, 0.75)
    assert got[2]["coincidence"] == 1 and got[4]["share"] is None and got[4]["coincidence"] is None


def test_shares_of_a_zone_sum_to_one(spark, small_dir):
    shares = hourly.coincident_peak_shares(spark, small_dir).filter("zone_load > 0").toPandas()
    assert np.allclose(shares.groupby(["zone_code", "month"], dropna=False)["share"].sum(), 1)
    assert (shares["coincidence"].dropna() <= 1).all()


def test_same_weather_every_year_needs_no_correction(spark):
    temps = [(dt.date(year, 1, d), float(d)) for year in (2016, 2017) for d in range(1, 29)]
    weather = spark.createDataFrame([(7, d, t) for d, t in temps], "station_id long, date date, tavg double")
    loads = spark.createDataFrame([(1, d, 100 + 3 * t + d.year % 7, t) for d, t in temps],
                                  "meter_id long, date date, electricity_total double, tavg double")
    meters = spark.createDataFrame([(1, 7)], "meter_id long, station_id long")
    months = tm.weather_normalized(loads, tm.balance_point(loads), meters, weather).collect()
    assert len(months) == 2 and all(r["n_days"] == 28 for r in months)
    assert all(r["normalized_total"] == pytest.approx(r["actual_total"]) for r in months)


def test_ranges_come_from_validation_errors_only(spark):
    schema = "meter_id long, date date, truth double, pred double"
    val = spark.createDataFrame([(1, day(i), float(i), 0.0) for i in range(11)], schema)
    test = spark.createDataFrame([(1, day(20), 100.0, 95.0), (1, day(21), 100.0, 50.0), (2, day(20), 1.0, 1.0)], schema)
    rows = {(r["meter_id"], r["date"]): r for r in fc.prediction_ranges(val, test).collect()}
    first = rows[1, day(20)]
    assert (first["lower"], first["upper"], first["is_outside"]) == (95.5, 104.5, 0)
    assert rows[1, day(21)]["is_outside"] == 1
    assert rows[2, day(20)]["lower"] is None and rows[2, day(20)]["is_outside"] is None


def test_ablation_matches_a_direct_fit(spark):
    rng = np.random.default_rng(1)
    rows, x, y = [], rng.normal(size=200), np.zeros(200)
    for i in range(200):
        y[i] = 50 + (4 * x[i - 1] if i else 0) + rng.normal() * 0.1 + (5 if i >= 100 else 0)
        split = "train" if i < 100 else "val" if i < 150 else "test"
        prev = y[i - 1] if i not in (0, 100, 150) else y[i]
        rows.append((1, day(i), split, float(y[i]), float(prev), float(y[i] - prev), float(x[i])))
    prepared = spark.createDataFrame(
        rows, "meter_id long, date date, split string, truth double, prev double, target_scaled double, x double")
    scalers = spark.createDataFrame([(1, 0.0, 1.0)], f"meter_id long, {TARGET}__mean double, {TARGET}__scale double")
    got = {r["strategy"]: r for r in fc.target_ablation(prepared, scalers, ["x"]).collect()}
    slope, intercept = np.polyfit(x[27:99], y[28:100], 1)
    error = intercept + slope * x[177:199] - y[178:200]
    assert got["level"]["n_scored"] == 22 and got["level"]["mean_bias"] == pytest.approx(error.mean())
    assert abs(got["level_bias_corrected"]["mean_bias"]) < 0.1 < abs(got["level"]["mean_bias"])
    assert got["level_bias_corrected"]["r2"] > 0.99 and set(got) == {"level", "level_bias_corrected", "difference"}


def test_forecasts_ahead_feed_on_each_other(spark):
    """With a model that adds the last change again, a straight line goes on."""
    keep = FEATURES.index("diff_lag_1")
    coef = [1.0 if i == keep else 0.0 for i in range(len(FEATURES))]
    known = spark.createDataFrame([(1, day(i), 10.0 * i) for i in range(40)], "meter_id long, date date, electricity_total double")
    inputs = [f for f in FEATURES if f not in LOAD_DERIVED]
    future = spark.createDataFrame([(1, day(40 + i), *[None] * len(inputs)) for i in range(3)],
                                   "meter_id long, date date, " + ", ".join(f"{f} double" for f in inputs))
    models = spark.createDataFrame([(1, 0.0, coef)], "meter_id long, intercept double, coef array<double>")
    scalers = spark.createDataFrame([(1, *[0.0, 1.0] * (len(FEATURES) + 1))], "meter_id long, " + ", ".join(
        f"{f}__mean double, {f}__scale double" for f in [*FEATURES, TARGET]))
    got = fc.forecast_ahead(known, future, models, scalers, FEATURES).orderBy("date").collect()
    assert [(r["date"], r["pred"]) for r in got] == [(day(40), 400.0), (day(41), 410.0), (day(42), 420.0)]


def test_future_forecast_follows_the_last_known_day(spark, small_dir):
    ahead = forecasting.future_load_forecast(spark, small_dir).toPandas()
    known = merged.merged_daily_dataset(spark, small_dir).filter("electricity_total IS NOT NULL").toPandas()
    last = known.groupby("meter_id")["date"].max()
    assert len(ahead) and ahead["pred"].notna().all() and (ahead["date"] > ahead["meter_id"].map(last)).all()
    assert (ahead.groupby("meter_id")["horizon"].apply(sorted).map(lambda h: h == list(range(1, 31)))).all()


def test_exports_keep_values_and_do_not_add_up(spark):
    df = spark.createDataFrame([(1, 'say "a", b\\', day(3), None), (2, None, None, 0.1), (3, "é\n", day(1), 1e-17)],
                               "i int, s string, d date, x double")
    for _ in range(2):
        back = export_csv(spark, "export_test", {"t": df})["t"]
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_comparison_holds_every_forecast(spark, small_dir):
    both = forecasting.forecast_comparison_export(spark, small_dir).toPandas()
    linear = forecasting.linear_forecast_fleet(spark, small_dir).toPandas().merge(both, on=["meter_id", "date"])
    assert len(both) == len(linear) and np.allclose(linear["pred"], linear["linear_pred"], rtol=1e-6)
    assert (linear["prev"] == linear["persistence_pred"]).all()


def test_a_zone_of_one_meter_gets_the_meters_forecasts(spark, small_dir):
    meters = forecasting.linear_forecast_fleet(spark, small_dir).filter("meter_id = 2000000000001").toPandas()
    zone = zones.zone_load_forecast(spark, small_dir).filter("zone_code = 'ZN00'").toPandas()
    both = zone.merge(meters, on="date")
    assert len(both) == len(zone) == len(meters) > 0 and np.allclose(both["pred_x"], both["pred_y"], rtol=1e-5)
