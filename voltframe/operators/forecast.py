"""Forecasters of daily load: naive baselines, per-series and pooled linear models,
bias correction and the recursive multi-day forecast.

Linear models predict the scaled day-over-day change from same-day scaled
inputs; a prediction is the previous load plus the unscaled change.  Fits are
minimum-norm least squares on centred rows, because several inputs are exact
linear combinations of others (season indicators, degree days, differences).
"""

from __future__ import annotations

import time
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe.functions.stats import forecast_metrics
from voltframe.operators.features import DIFF_LAGS, LAGS, LOAD_DERIVED, TARGET, WINDOWS
from voltframe.operators.importance import CATEGORIES, feature_category
from voltframe.operators.series import join_series
from voltframe.session import ship_by_value

KEYS = ("meter_id",)
ship_by_value(__name__)


def with_split_position(prepared: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Row position within each series' split (0-based, date order)."""
    w = Window.partitionBy(*keys, "split").orderBy("date")
    return prepared.withColumn("split_position", (F.row_number().over(w) - 1).cast("int"))


def scored(prepared: DataFrame, split: str = "test", warmup: int = 28, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows of ``split`` from the ``warmup``-th row of the split on."""
    return (with_split_position(prepared, keys)
            .filter((F.col("split") == split) & (F.col("split_position") >= warmup)))


def naive_forecasts(prepared: DataFrame, period: int = 7, warmup: int = 28, keys: Sequence[str] = KEYS) -> DataFrame:
    """Persistence (previous row) and seasonal naive (``period`` rows earlier) forecasts
    on the scored test rows, as a long table with a ``model`` column."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    d = scored(prepared.withColumn("_seasonal", F.lag("truth", period).over(w)), "test", warmup, keys)
    persistence = d.select(*keys, "date", F.lit("persistence").alias("model"), "truth", "prev",
                           F.col("prev").alias("pred"))
    seasonal = d.select(*keys, "date", F.lit("weekly_naive").alias("model"), "truth", "prev",
                        F.col("_seasonal").alias("pred"))
    return persistence.unionByName(seasonal)


def _schema_of(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def fit_linear(train: DataFrame, features: Sequence[str], group: Sequence[str] = KEYS,
               target: str = "target_scaled") -> DataFrame:
    """One least-squares model per group: (group..., intercept, coef array, n_train, training_seconds).

    Each group's training rows go to one pandas call; a group is one series'
    training days, bounded by the calendar.
    """
    group, features = list(group), list(features)
    out_schema = T.StructType(_schema_of(train, group) + [
        T.StructField("intercept", T.DoubleType()), T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("n_train", T.LongType()), T.StructField("training_seconds", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        start = time.perf_counter()
        x = pdf[features].to_numpy(dtype=float)
        y = pdf[target].to_numpy(dtype=float)
        xm, ym = x.mean(axis=0), y.mean()
        coef = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
        row = {g: pdf[g].iloc[0] for g in group}
        row.update(intercept=float(ym - xm @ coef), coef=[float(c) for c in coef], n_train=len(y),
                   training_seconds=time.perf_counter() - start)
        return pd.DataFrame([row])

    return train.select(*group, target, *features).groupBy(*group).applyInPandas(fit, out_schema)


def linear_output(features: Sequence[str], intercept: Column, coef: Column | Sequence[float]) -> Column:
    """intercept + sum_j coef_j * feature_j as a JVM-side expression."""
    terms = []
    for j, f in enumerate(features):
        c = F.element_at(coef, j + 1) if isinstance(coef, Column) else F.lit(float(coef[j]))
        terms.append(c * F.col(f))
    total = intercept
    for t in terms:
        total = total + t
    return total


def unscale_change(prev: Column, change_scaled: Column, target_col: str = TARGET) -> Column:
    return prev + change_scaled * F.col(f"{target_col}__scale") + F.col(f"{target_col}__mean")


def predict_linear(rows: DataFrame, models: DataFrame, scalers: DataFrame, features: Sequence[str],
                   group: Sequence[str] = KEYS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Predicted load for each row: previous load plus the unscaled fitted change."""
    group, keys = list(group), list(keys)
    td = [f"{TARGET}__mean", f"{TARGET}__scale"]
    j = join_series(join_series(rows, models.select(*group, "intercept", "coef"), group),
                    scalers.select(*[c for c in scalers.columns if c in group or c in keys], *td), group)
    fitted = linear_output(features, F.col("intercept"), F.col("coef"))
    return j.withColumn("pred", unscale_change(F.col("prev"), fitted))


def explain_linear(rows: DataFrame, models: DataFrame, scalers: DataFrame, features: Sequence[str],
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """What each category of inputs adds to every forecast, in units of load.

    An input is 0 at its training mean, so its part tells how far its departure from
    its usual value moves the forecast.  ``prev``, the mean training change and the
    parts of all categories add up to ``pred``.
    """
    keys, places = list(keys), {name: i + 1 for i, name in enumerate(features)}
    parts = []
    for category in CATEGORIES:
        terms = [F.element_at("coef", places[f]) * F.col(f) for f in features if feature_category(f) == category]
        total = sum(terms, F.lit(0.0)) * F.col(f"{TARGET}__scale")
        parts.append(F.struct(F.lit(category).alias("category"), total.alias("contribution")))
    return (predict_linear(rows, models, scalers, features, keys, keys)
            .select(*keys, "date", F.explode(F.array(*parts)).alias("_part"), "prev", "pred")
            .select(*keys, "date", "_part.*", "prev", "pred"))


def fit_pooled_linear(train: DataFrame, features: Sequence[str], target: str = "target_scaled",
                      rcond: float = 1e-10) -> tuple[float, list[float]]:
    """One least-squares model over every series' training rows.

    Each task folds its rows into a cross-product matrix of [1, x, y] with
    NumPy; Spark sums the per-task matrices by cell, so only a
    (features+2)^2 table reaches the driver, whatever the number of rows.
    """
    features = list(features)
    p = len(features)

    def partial(batches):
        g = np.zeros((p + 2, p + 2))
        for pdf in batches:
            m = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=float),
                                 pdf[target].to_numpy(dtype=float)])
            g += m.T @ m
        i, j = np.indices(g.shape)
        yield pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "v": g.ravel()})

    cells = (train.select(*features, target)
             .mapInPandas(partial, "i int, j int, v double")
             .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
    g = np.zeros((p + 2, p + 2))
    for r in cells:
        g[r["i"], r["j"]] = r["v"]
    n = g[0, 0]
    mx = g[0, 1:p + 1] / n
    my = g[0, p + 1] / n
    sxx = g[1:p + 1, 1:p + 1] - n * np.outer(mx, mx)
    sxy = g[1:p + 1, p + 1] - n * mx * my
    coef = np.linalg.lstsq(sxx, sxy, rcond=rcond)[0]
    return float(my - mx @ coef), [float(c) for c in coef]


def fit_folds(frame: DataFrame, features: Sequence[str], n_folds: int = 4, block: int = 365,
              keys: Sequence[str] = KEYS) -> DataFrame:
    """Scalers and linear model of every rolling-origin fold, from one pass over each series.

    Blocks of ``block`` days are counted from the end of a series: fold ``n_folds - 1``
    tests on the last block, validates on the one before and trains on all earlier
    rows, and each fold before it lies one block further back.  A block's rows are reduced
    to the triangular factor of [1, inputs, change], which has a row per column however
    many days there are.  Stacked factors of some blocks give the same least-squares
    fit, means and spreads as their rows.  Series without a training row in the first
    fold are left out.

    Columns: keys, ``fold``, ``n_train``, ``intercept``, ``coef`` (of scaled inputs), and
    ``mean`` and ``scale`` of the inputs and, last, of the change.
    """
    keys, features = list(keys), list(features)
    numbers = T.ArrayType(T.DoubleType())
    schema = T.StructType(_schema_of(frame, keys) + [
        T.StructField("fold", T.IntegerType()), T.StructField("n_train", T.LongType()),
        T.StructField("intercept", T.DoubleType()), *[T.StructField(c, numbers) for c in ("coef", "mean", "scale")]])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        n = len(pdf)
        if n <= (n_folds + 1) * block:
            return pd.DataFrame(columns=schema.names)
        rows = np.column_stack([np.ones(n), pdf[[*features, TARGET]].to_numpy(dtype=float)])
        middle = np.append(0.0, rows[:, 1:].mean(axis=0))
        rows -= middle
        factor, end, out = np.zeros((0, rows.shape[1])), 0, []
        for fold in range(n_folds):
            start, end = end, n - (n_folds + 1 - fold) * block
            factor = np.linalg.qr(np.vstack([factor, rows[start:end]]), mode="r")
            mean = factor[0, 1:] / factor[0, 0]
            centred = factor[1:, 1:]
            scale = np.sqrt((centred ** 2).sum(axis=0) / end)
            # A constant input leaves rounding errors only.
            scale[scale <= 1e-12 * np.maximum(np.abs(middle[1:]), 1e-300)] = 0
            centred = np.where(scale > 0, centred, 0)
            scale = np.where(scale > 0, scale, 1.0)
            scaled = centred / scale
            coef = np.linalg.lstsq(scaled[:, :-1], scaled[:, -1], rcond=np.finfo(float).eps * max(end, len(features)))[0]
            out.append({k: pdf[k].iloc[0] for k in keys} | {
                "fold": fold, "n_train": end, "intercept": 0.0, "coef": coef.tolist(),
                "mean": (mean + middle[1:]).tolist(), "scale": scale.tolist()})
        return pd.DataFrame(out, columns=schema.names)

    return frame.select(*keys, "date", TARGET, *features).groupBy(*keys).applyInPandas(fit, schema)


def predict_folds(frame: DataFrame, folds: DataFrame, features: Sequence[str], n_folds: int = 4, block: int = 365,
                  warmup: int = 28, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each fold's predictions of its test block, without the block's first ``warmup`` rows.

    A row lies in one test block at most, so no row is copied.
    """
    keys, features = list(keys), list(features)
    order = Window.partitionBy(*keys).orderBy("date")
    back = F.count(F.lit(1)).over(Window.partitionBy(*keys)) - F.row_number().over(order)
    rows = (frame.withColumn("prev", F.coalesce(F.lag("electricity_total").over(order), F.col("electricity_total")))
            .withColumn("_back", back).withColumn("fold", (n_folds - 1 - F.floor(F.col("_back") / block)).cast("int"))
            .filter((F.col("fold") >= 0) & (F.col("_back") % block < block - warmup)))
    rows = join_series(rows, folds, [*keys, "fold"])
    last = len(features)
    change = F.col("intercept")
    for j, f in enumerate(features):
        change = change + F.get("coef", F.lit(j)) * (F.col(f) - F.get("mean", F.lit(j))) / F.get("scale", F.lit(j))
    pred = F.col("prev") + change * F.get("scale", F.lit(last)) + F.get("mean", F.lit(last))
    return rows.select(*keys, "fold", "date", F.col("electricity_total").alias("truth"), pred.alias("pred"))


def bias_corrected(val_preds: DataFrame, test_preds: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Shift test predictions by the mean validation error (truth - pred) of the series."""
    keys = list(keys)
    bias = val_preds.groupBy(*keys).agg(F.avg(F.col("truth") - F.col("pred")).alias("bias"))
    return (join_series(test_preds, bias, keys, "left")
            .select(*keys, "date", "truth", "pred", "bias", (F.col("pred") + F.col("bias")).alias("pred_corrected")))


def prediction_ranges(val_preds: DataFrame, test_preds: DataFrame, low: float = 0.05, high: float = 0.95,
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """Test predictions with the range that the series' validation errors (truth - pred) span
    between two quantiles, and whether the true load falls outside it.

    Range and flag are null for a series without validation predictions.
    """
    keys = list(keys)
    error = F.col("truth") - F.col("pred")
    spread = val_preds.groupBy(*keys).agg(F.percentile(error, F.lit(low)).alias("_low"),
                                          F.percentile(error, F.lit(high)).alias("_high"))
    lower, upper = F.col("pred") + F.col("_low"), F.col("pred") + F.col("_high")
    outside = (F.col("truth") < lower) | (F.col("truth") > upper)
    return (join_series(test_preds, spread, keys, "left")
            .select(*keys, "date", "truth", "pred", lower.alias("lower"), upper.alias("upper"),
                    outside.cast("int").alias("is_outside")))


def target_ablation(prepared: DataFrame, scalers: DataFrame, features: Sequence[str], warmup: int = 28,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Test scores per series of a linear model of the load level, of the same model shifted by
    its mean validation error, and of a model of the day-over-day change.

    A day's inputs are those of the row before it: same-day inputs hold the previous
    load, with which all three would be nearly one model.  Series without samples in
    every split are left out.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "split").orderBy("date")
    samples = (with_split_position(prepared, keys)
               .select(*keys, "date", "split", "split_position", "truth", "prev", "target_scaled",
                       *[F.lag(f).over(w).alias(f) for f in features])
               .filter(F.col("split_position") >= warmup))
    train = samples.filter("split = 'train'")
    level = fit_linear(train, features, keys, "truth").select(*keys, F.struct("intercept", "coef").alias("_level"))
    change = fit_linear(train, features, keys).select(*keys, F.struct("intercept", "coef").alias("_change"))
    by_level = linear_output(features, F.col("_level.intercept"), F.col("_level.coef"))
    by_change = linear_output(features, F.col("_change.intercept"), F.col("_change.coef"))
    preds = samples.filter("split <> 'train'")
    for fitted in (level, change, scalers.select(*keys, f"{TARGET}__mean", f"{TARGET}__scale")):
        preds = join_series(preds, fitted, keys)
    preds = (preds.select(*keys, "split", "truth", by_level.alias("level"),
                     unscale_change(F.col("prev"), by_change).alias("difference")))
    val_error = F.when(F.col("split") == "val", F.col("truth") - F.col("level"))
    test = (preds.withColumn("_bias", F.avg(val_error).over(Window.partitionBy(*keys)))
            .filter("split = 'test' AND _bias IS NOT NULL")
            .withColumn("level_bias_corrected", F.col("level") + F.col("_bias")))
    strategies = ["level", "level_bias_corrected", "difference"]
    long = test.select(*keys, "truth", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strategy"), F.col(s).alias("pred")) for s in strategies])).alias("_p")
    ).select(*keys, "_p.strategy", "truth", "_p.pred")
    return (long.groupBy(*keys, "strategy").agg(*forecast_metrics(), F.avg(F.col("pred") - F.col("truth")).alias("mean_bias"))
            .drop("rmse", "mae"))


def load_derived_features(y: np.ndarray, t: int) -> dict[str, float]:
    """Lags, rolling statistics and change lags of day ``t`` from the load history
    ``y`` (rows before ``t``), the same definitions as the feature frame."""
    out = {}
    for k in LAGS:
        out[f"lag_{k}"] = y[t - k]
    for k in WINDOWS:
        win = y[t - k:t]
        out[f"rolling_mean_{k}"] = float(np.mean(win))
        out[f"rolling_std_{k}"] = float(np.std(win, ddof=1))
        out[f"rolling_max_{k}"] = float(np.max(win))
        out[f"rolling_min_{k}"] = float(np.min(win))
    for k in DIFF_LAGS:
        out[f"diff_lag_{k}"] = y[t - k] - y[t - k - 1]
    return out


def history_needed() -> int:
    """Rows of history before a forecast day that the load-derived inputs read."""
    return max(max(LAGS), max(WINDOWS), max(DIFF_LAGS) + 1)


def recursive_linear(tail: DataFrame, features: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """One-step and recursive forecasts over each series' horizon rows.

    ``tail`` holds, per series, the last merged rows (date order) with the load
    ``electricity_total``, a 0/1 ``horizon`` flag, the observed inputs on
    horizon rows, and the series' model (``intercept``, ``coef``) and scalers.
    One-step predictions use true loads throughout; recursive ones write each
    prediction back into the history and rebuild every load-derived input from
    it.  The sequential loop runs inside one task per series.
    """
    keys, features = list(keys), list(features)
    out_schema = T.StructType(_schema_of(tail, keys) + [
        T.StructField("date", T.DateType()), T.StructField("truth", T.DoubleType()),
        T.StructField("onestep_pred", T.DoubleType()), T.StructField("recursive_pred", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        y_true = pdf["electricity_total"].to_numpy(dtype=float)
        first = pdf.iloc[0]
        coef = np.asarray(first["coef"], dtype=float)
        mean = np.array([first[f"{f}__mean"] for f in features], dtype=float)
        scale = np.array([first[f"{f}__scale"] for f in features], dtype=float)
        td_mean, td_scale = float(first[f"{TARGET}__mean"]), float(first[f"{TARGET}__scale"])
        horizon = np.flatnonzero(pdf["horizon"].to_numpy() == 1)
        results = {}
        for mode in ("onestep", "recursive"):
            y = y_true.copy()
            preds = []
            for t in horizon:
                vals = {f: pdf.at[t, f] for f in features}
                vals.update(load_derived_features(y, t))
                x = (np.array([vals[f] for f in features], dtype=float) - mean) / scale
                pred = y[t - 1] + (float(first["intercept"]) + float(coef @ x)) * td_scale + td_mean
                preds.append(pred)
                if mode == "recursive":
                    y[t] = pred
            results[mode] = preds
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(horizon)))
        out["date"] = pdf["date"].to_numpy()[horizon]
        out["truth"] = y_true[horizon]
        out["onestep_pred"] = results["onestep"]
        out["recursive_pred"] = results["recursive"]
        return out

    return tail.groupBy(*keys).applyInPandas(run, out_schema)


def forecast_ahead(known: DataFrame, future: DataFrame, models: DataFrame, scalers: DataFrame,
                   features: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Forecast the days of ``future``, which follow each series' ``known`` loads.

    ``future`` holds the inputs that do not come from the load; a missing one takes
    its training mean.  Each forecast joins the history of the days after it.
    """
    keys, features = list(keys), list(features)
    latest = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    no_load = F.lit(None).cast("double")
    past = (known.withColumn("_back", F.row_number().over(latest)).filter(F.col("_back") <= history_needed())
            .select(*keys, "date", "electricity_total", F.lit(0).alias("horizon"), *[no_load.alias(f) for f in features]))
    inputs = [no_load.alias(f) if f in LOAD_DERIVED
              else F.coalesce(F.col(f).cast("double"), F.col(f"{f}__mean")).alias(f) for f in features]
    ahead = join_series(future, scalers, keys).select(*keys, "date", no_load.alias("electricity_total"),
                                              F.lit(1).alias("horizon"), *inputs)
    tail = join_series(join_series(past.unionByName(ahead), models.select(*keys, "intercept", "coef"), keys), scalers, keys)
    return recursive_linear(tail, features, keys).select(*keys, "date", F.col("recursive_pred").alias("pred"))
