"""Model inputs per series and day, chronological splits, scalers and windows.

The 46 inputs, in model order: 8 weather measures, 7 calendar parts, 3 day
flags, 4 cyclical terms, 6 load lags, 8 rolling statistics, 2 lags of the
day-over-day change, 4 temperature terms and 4 season indicators.  Offsets
count rows of the series, not calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.calendar import SEASONS
from voltframe.functions.weather_terms import degree_days
from voltframe.operators.readings import LOAD_COLUMNS
from voltframe.operators.series import join_series, split_label
from voltframe.sources.schemas import WEATHER_COLUMNS

KEYS = ("meter_id",)
LAGS = (1, 2, 3, 7, 14, 30)
WINDOWS = (7, 30)
DIFF_LAGS = (1, 7)
CALENDAR_PARTS = ["year", "month", "day", "dayofweek", "dayofyear", "quarter", "weekofyear"]
DAY_FLAGS = ["is_weekend", "is_holiday", "is_workday"]
CYCLICAL = ["month_sin", "month_cos", "dayofweek_sin", "dayofweek_cos"]
TEMPERATURE_TERMS = ["CDD", "HDD", "tavg_sq", "temp_range"]


def lag_names(lags=LAGS):
    return [f"lag_{k}" for k in lags]


def rolling_names(windows=WINDOWS):
    return [f"rolling_{s}_{k}" for k in windows for s in ("mean", "std", "max", "min")]


def diff_lag_names(diff_lags=DIFF_LAGS):
    return [f"diff_lag_{k}" for k in diff_lags]


LOAD_DERIVED = lag_names() + rolling_names() + diff_lag_names()
FEATURES = (WEATHER_COLUMNS + CALENDAR_PARTS + DAY_FLAGS + CYCLICAL + LOAD_DERIVED + TEMPERATURE_TERMS
            + [f"season_{s}" for s in SEASONS])
TARGET = "target_diff"


def feature_columns(available: Sequence[str]) -> list[str]:
    """The model inputs, in order, that can be built from the available columns."""
    have = set(available)
    out = []
    for f in FEATURES:
        base_ok = (f in have
                   or f in LOAD_DERIVED
                   or (f in ("CDD", "HDD", "tavg_sq") and "tavg" in have)
                   or (f == "temp_range" and {"tmax", "tmin"} <= have)
                   or (f.startswith("season_") and "season" in have))
        if base_ok:
            out.append(f)
    return out


def same_day_terms(available: Sequence[str], base_temp: float = 18.0) -> dict[str, Column]:
    """The temperature terms and season indicators that the available columns allow."""
    cols = {}
    if "tavg" in available:
        cols["CDD"], cols["HDD"] = degree_days(F.col("tavg"), base_temp)
        cols["tavg_sq"] = F.pow(F.col("tavg"), 2)
    if "tmax" in available and "tmin" in available:
        cols["temp_range"] = F.col("tmax") - F.col("tmin")
    if "season" in available:
        for s in SEASONS:
            cols[f"season_{s}"] = F.col("season").eqNullSafe(s).cast("int")
    return cols


def build_features(merged: DataFrame, keys: Sequence[str] = KEYS, y: str = "electricity_total",
                   base_temp: float = 18.0) -> DataFrame:
    """Add the target change and every model input, then drop incomplete rows.

    All window terms share one ordered window per series, so Spark computes
    them in a single sort.  Rolling statistics cover the k rows before the
    current one and are null unless all k are present.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    yc = F.col(y)
    cols = {TARGET: yc - F.lag(y, 1).over(w)}
    for k in LAGS:
        cols[f"lag_{k}"] = F.lag(y, k).over(w)
    for k in WINDOWS:
        frame = w.rowsBetween(-k, -1)
        full = F.count(y).over(frame) == k
        cols[f"rolling_mean_{k}"] = F.when(full, F.avg(y).over(frame))
        cols[f"rolling_std_{k}"] = F.when(full, F.stddev_samp(y).over(frame))
        cols[f"rolling_max_{k}"] = F.when(full, F.max(y).over(frame))
        cols[f"rolling_min_{k}"] = F.when(full, F.min(y).over(frame))
    for k in DIFF_LAGS:
        cols[f"diff_lag_{k}"] = F.lag(y, k).over(w) - F.lag(y, k + 1).over(w)
    cols |= same_day_terms(merged.columns, base_temp)
    feats = feature_columns(merged.columns)
    loads = [c for c in LOAD_COLUMNS if c in merged.columns]
    out = merged.select(*keys, "date", *loads,
                        *[cols[c].alias(c) if c in cols else F.col(c) for c in [TARGET, *feats]])
    return out.dropna("any")


def model_features(frame: DataFrame) -> list[str]:
    """The ordered model inputs present in a feature frame."""
    return [c for c in FEATURES if c in frame.columns]


def assign_splits(features: DataFrame, keys: Sequence[str] = KEYS, train: float = 0.70,
                  val: float = 0.15) -> DataFrame:
    """Position in date order and a chronological train/val/test label per row."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    pos = (F.row_number().over(w) - 1).cast("int")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (features.withColumn("position", pos).withColumn("_n", n)
            .withColumn("split", split_label(F.col("position"), F.col("_n"), train, val))
            .drop("_n"))


def fit_scalers_wide(rows: DataFrame, columns: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Per group: mean and population std (1 where it is 0) of each column, one row per group."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    wide = rows.groupBy(*group).agg(*aggs)
    return wide.select(*group, *[x for c in columns for x in (
        F.col(f"{c}__mean"),
        F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__scale"))])


def scalers_long(wide: DataFrame, columns: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Turn a wide scaler table into (group..., feature, mean, scale) rows."""
    return wide.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__scale").alias("scale"))
        for c in columns])).alias("_s")).select(*group, "_s.feature", "_s.mean", "_s.scale")


def prepare_dataset(split_rows: DataFrame, scalers: DataFrame, features: Sequence[str],
                    keys: Sequence[str] = KEYS, target_col: str = TARGET) -> DataFrame:
    """Scale each input and the target with the series' training parameters, and
    attach the true load and the previous load within the split."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "split").orderBy("date")
    j = join_series(split_rows, scalers, keys)
    scaled = [((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__scale")).cast("double").alias(f) for f in features]
    target = ((F.col(target_col) - F.col(f"{target_col}__mean")) / F.col(f"{target_col}__scale")).alias("target_scaled")
    truth = F.col("electricity_total")
    return j.select(*keys, "date", "split", "position", truth.alias("truth"),
                    F.coalesce(F.lag(truth).over(w), truth).alias("prev"), target, *scaled)


def sequence_samples(prepared: DataFrame, features: Sequence[str], length: int = 28,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """One sample per row with at least ``length`` earlier rows in its split:
    the previous ``length`` rows' scaled inputs (oldest first, as float), and the
    row's label, previous and true value."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "split").orderBy("date")
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[F.col(f).cast("float") for f in features])
    return (prepared
            .withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("x", F.collect_list(row).over(frame))
            .filter(F.col("_i") >= length)
            .select(*keys, "split", "date", "x", F.col("target_scaled").cast("float").alias("label"),
                    "prev", "truth"))


def rolling_origin_folds(features: DataFrame, n_folds: int = 4, test: int = 365, val: int = 365,
                         keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows of each series assigned to train/val/test roles in ``n_folds`` folds whose
    test blocks are the last ``n_folds`` blocks of ``test`` rows."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    d = (features.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
         .filter(F.col("_n") > (n_folds + 1) * test))
    d = d.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    test_end = F.col("_n") - (n_folds - 1 - F.col("fold")) * test
    p = F.col("position")
    role = (F.when((p >= test_end - test) & (p < test_end), "test")
            .when((p >= test_end - test - val) & (p < test_end - test), "val")
            .when(p < test_end - test - val, "train"))
    return d.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_n")
