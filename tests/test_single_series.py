"""Operators on one series without a key column give what they give per meter, and null keys form a series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.operators.series import join_series

INPUTS = ["a", "b"]


def one_series(n=120):
    rng = np.random.default_rng(8)
    t = 15 + 12 * np.sin(np.arange(n) / 7) + rng.normal(size=n)
    y = 500 + 9 * np.maximum(14 - t, 0) + 4 * np.maximum(t - 14, 0) + rng.normal(size=n)
    rows = pd.DataFrame({"date": [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(n)], "electricity_total": y,
                         "tavg": t, "a": rng.normal(size=n), "b": np.cos(np.arange(n)), "target_diff": np.diff(y, prepend=y[0])})
    rows["split"] = ["train"] * 60 + ["val"] * 30 + ["test"] * 30
    return rows


def prepared(rows, keys):
    scalers = ft.fit_scalers_wide(rows.filter("split = 'train'"), [*INPUTS, ft.TARGET], keys)
    return ft.prepare_dataset(rows.withColumn("position", F.dayofyear("date")), scalers, INPUTS, keys), scalers


def linear(rows, keys, split="test"):
    data, scalers = prepared(rows, keys)
    models = fc.fit_linear(data.filter("split = 'train'"), INPUTS, keys)
    return (fc.predict_linear(data.filter(F.col("split") == split), models, scalers, INPUTS, keys, keys)
            .select(*keys, "date", "truth", "pred"))


def test_join_series_matches_null_keys_and_keeps_unmatched_rows_of_a_left_join(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (None, 20)], "k int, w int")
    assert sorted(join_series(left, right, ["k"], "left").collect(), key=lambda r: r["v"]) == [(1, "x", 10), (None, "y", 20), (3, "z", None)]
    assert join_series(left, right.limit(1).drop("k"), []).count() == 3
