import datetime as dt

import numpy as np
import pandas as pd
import pytest

from voltframe.functions.stats import forecast_metrics
from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.operators import temperature as tm


def test_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0), (400.0, 400.0)], "truth double, pred double")
    r = df.agg(*forecast_metrics()).first()
    assert r["rmse"] == pytest.approx(16.583124, abs=1e-6)
    assert r["mae"] == pytest.approx(12.5) and r["mape"] == pytest.approx(6.25)
    assert r["r2"] == pytest.approx(0.978, abs=1e-3)


def test_metrics_zero_truth_and_constant_truth_give_null(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "truth double, pred double")
    r = df.agg(*forecast_metrics()).first()
    assert r["mape"] is None and r["r2"] is None


def test_scaler_population_std_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (1, 3.0, 5.0)], "meter_id long, a double, b double")
    r = ft.fit_scalers_wide(df, ["a", "b"], ["meter_id"]).first()
    assert r["a__mean"] == 2.0 and r["a__scale"] == pytest.approx(0.816497, abs=1e-6) and r["b__scale"] == 1.0


def test_rolling_origin_fold_sizes(spark):
    d0 = dt.date(2000, 1, 1)
    df = spark.createDataFrame([(1, d0 + dt.timedelta(days=i)) for i in range(5023)], "meter_id long, date date")
    folds = ft.rolling_origin_folds(df).groupBy("fold", "role").count().collect()
    sizes = {(r["fold"], r["role"]): r["count"] for r in folds}
    assert [sizes[(f, "train")] for f in range(4)] == [3198, 3563, 3928, 4293]
    assert all(sizes[(f, "test")] == 365 for f in range(4))
    short = spark.createDataFrame([(2, d0 + dt.timedelta(days=i)) for i in range(1825)], "meter_id long, date date")
    assert ft.rolling_origin_folds(short).count() == 0


def _planted(spark, weekend=False):
    rows = []
    d0 = dt.date(2010, 1, 1)
    for i in range(730):
        n = (d0 + dt.timedelta(days=i) - dt.date(1970, 1, 1)).days
        doy = (d0 + dt.timedelta(days=i)).timetuple().tm_yday
        a = abs(doy - 200)
        tavg = 28 - 0.1875 * min(a, 366 - a) + 0.5 * (((37 * n) % 11) - 5)
        y = 320000 + 5700 * max(16 - tavg, 0) + 10800 * max(tavg - 16, 0)
        rows.append((7, d0 + dt.timedelta(days=i), float(tavg), float(y)))
    return spark.createDataFrame(rows, "meter_id long, date date, tavg double, electricity_total double")


def test_balance_point_recovers_planted_series(spark):
    r = tm.balance_point(_planted(spark)).first()
    assert r["base"] == 16.0 and r["r2"] == pytest.approx(1.0, abs=1e-9)
    assert r["base_load"] == pytest.approx(320000, rel=1e-6)
    assert r["heating_slope"] == pytest.approx(5700, rel=1e-6)
    assert r["cooling_slope"] == pytest.approx(10800, rel=1e-6)


def test_quadratic_and_linear_fit_match_numpy(spark):
    df = _planted(spark)
    pdf = df.toPandas()
    c2, c1, c0 = np.polyfit(pdf["tavg"], pdf["electricity_total"], 2)
    q = tm.quadratic_fit(df).first()
    assert (q["a"], q["b"], q["c"]) == pytest.approx((c0, c1, c2), rel=1e-6)
    assert q["vertex"] == pytest.approx(-c1 / (2 * c2), rel=1e-6)
    s, i = np.polyfit(pdf["tavg"], pdf["electricity_total"], 1)
    lin = tm.linear_fit(df).first()
    assert (lin["slope"], lin["intercept"]) == pytest.approx((s, i), rel=1e-6)


def test_linear_fit_matches_minimum_norm_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3))
    x = np.column_stack([x, x[:, 0] - x[:, 1]])  # collinear fourth input
    y = 2 * x[:, 0] - x[:, 2] + rng.normal(scale=0.1, size=60)
    pdf = pd.DataFrame(x, columns=["a", "b", "c", "d"])
    pdf["target_scaled"] = y
    pdf["meter_id"] = 1
    m = fc.fit_linear(spark.createDataFrame(pdf), ["a", "b", "c", "d"]).first()
    xc = x - x.mean(0)
    coef = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(m["coef"], coef, atol=1e-8)
    pooled_i, pooled_c = fc.fit_pooled_linear(spark.createDataFrame(pdf), ["a", "b", "c", "d"])
    pred_a = xc @ coef
    pred_b = (x - x.mean(0)) @ np.array(pooled_c)
    assert np.allclose(pred_a, pred_b, atol=1e-6)


def test_load_derived_features_match_spark_windows(spark):
    ys = [float(100 + (i * 37) % 23) for i in range(45)]
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), y, 10.0, 12.0, 8.0, "winter")
                                for i, y in enumerate(ys)],
                               "meter_id long, date date, electricity_total double, tavg double, tmax double, "
                               "tmin double, season string")
    feats = ft.build_features(df).orderBy("date").toPandas()
    y = np.array(ys)
    for _, row in feats.iterrows():
        t = (row["date"] - dt.date(2020, 1, 1)).days
        mine = fc.load_derived_features(y, t)
        for k, v in mine.items():
            assert row[k] == pytest.approx(v, rel=1e-9), (k, t)


def _feature_rows(n, seed=0):
    rng = np.random.default_rng(seed)
    load = 1000 + 50 * np.sin(np.arange(n) / 9) + rng.normal(size=n)
    x = rng.integers(0, 50, size=(n, 2)).astype(float)
    return pd.DataFrame({"date": [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(n)], "electricity_total": load,
                         "target_diff": np.diff(load, prepend=load[0]), "a": x[:, 0], "b": x[:, 1], "c": x[:, 0] - x[:, 1],
                         "flat": 7.0})


def test_folds_equal_direct_fits_on_their_training_rows(spark):
    rows, features = _feature_rows(260), ["a", "b", "c", "flat"]
    frame = spark.createDataFrame(rows.assign(meter_id=1))
    short = spark.createDataFrame(_feature_rows(250).assign(meter_id=2))
    folds = fc.fit_folds(frame.unionByName(short), features, 4, 50)
    preds = fc.predict_folds(frame, folds, features, 4, 50, 5).toPandas().sort_values("date")
    models = folds.toPandas().set_index("fold")
    assert list(models["n_train"]) == [10, 60, 110, 160] and set(models["meter_id"]) == {1}
    assert preds.groupby("fold").size().to_dict() == {0: 45, 1: 45, 2: 45, 3: 45}
    for fold, model in models.iterrows():
        train, start = rows[:model["n_train"]], model["n_train"] + 50
        mean, scale = train[features].mean(), train[features].std(ddof=0).replace(0, 1.0)
        y = train["target_diff"]
        coef = np.linalg.lstsq((train[features] - mean) / scale, (y - y.mean()) / y.std(ddof=0), rcond=None)[0]
        assert np.allclose(model["coef"], coef, atol=1e-9) and np.allclose(model["mean"], [*mean, y.mean()], atol=1e-9)
        assert np.allclose(model["scale"], [*scale, y.std(ddof=0)])
        test = rows[start + 5:start + 50]
        wanted = (rows["electricity_total"].shift(1)[test.index]
                  + ((test[features] - mean) / scale @ coef) * y.std(ddof=0) + y.mean())
        assert np.allclose(preds[preds["fold"] == fold]["pred"], wanted)
