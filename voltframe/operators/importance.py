"""Feature importance of the model inputs for the day-over-day change."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Feature categories by name: load-history prefixes, weather measures and
# temperature terms, day flags, season indicators, periodic calendar terms and
# plain time identifiers.
HISTORY_PREFIXES = ["lag_", "rolling_", "diff_lag_"]
WEATHER_NAMES = ["tavg", "tmax", "tmin", "prcp", "wspd", "pres", "rhum", "tsun", "CDD", "HDD", "tavg_sq", "temp_range"]
CALENDAR_FLAG_NAMES = ["is_weekend", "is_holiday", "is_workday"]
SEASON_PREFIX = "season_"
PERIODIC_NAMES = ["month", "dayofweek", "quarter", "weekofyear", "dayofyear",
                  "month_sin", "month_cos", "dayofweek_sin", "dayofweek_cos"]
TIME_ID_NAMES = ["year", "day"]
CATEGORIES = ["history", "weather", "calendar_flag", "season", "periodic", "time_id"]

GROUP_TREES = 25  # trees fitted together


def feature_category(name: str) -> str:
    """Category of a feature name; the first matching rule wins."""
    if name.startswith(tuple(HISTORY_PREFIXES)):
        return "history"
    if name in WEATHER_NAMES:
        return "weather"
    if name in CALENDAR_FLAG_NAMES:
        return "calendar_flag"
    if name.startswith(SEASON_PREFIX):
        return "season"
    if name in PERIODIC_NAMES:
        return "periodic"
    return "time_id" if name in TIME_ID_NAMES else "other"


def forest_importance(spark: SparkSession, train: DataFrame, features: Sequence[str], target: str = "target_scaled",
                      trees: int = 200, depth: int = 10, seed: int = 42, max_bins: int = 32,
                      part_rows: int = 1_500_000, keys: Sequence[str] = ("meter_id", "date"),
                      partitions: int | None = None) -> DataFrame:
    """Random-forest impurity importance (normalised to sum 1) of each input.

    MLlib trains the trees distributed over the rows; every feature is a split
    candidate at every node.  Returns (feature, importance, rank, category) with
    rank 1 for the largest importance, ties by feature order.

    Every part of the rows sends its statistics of every tree node, however few its rows,
    so the rows lie in few, large parts: ``partitions``, or one for ``part_rows`` and at
    least 2.  To keep all cores busy, groups of trees are fitted side by side.

    Trees draw their rows part by part, so rows are dealt into parts by ``keys`` and
    ordered.  Neither parts nor groups depend on the cluster: the same rows and seed
    give the same forest on a cluster of any size.
    """
    features = list(features)
    parts = partitions or max(2, math.ceil(train.count() / part_rows))
    dealt = train.select(*keys, *features, target).repartition(parts, *keys).sortWithinPartitions(*keys)
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(dealt).select("_features", target).persist()

    def group_importance(first: int) -> np.ndarray:
        """Importances of the group's trees, each tree's normalised to sum 1, added up."""
        model = RandomForestRegressor(featuresCol="_features", labelCol=target, numTrees=min(GROUP_TREES, trees - first),
                                      maxDepth=depth, featureSubsetStrategy="all", seed=seed + first * parts,
                                      maxBins=max_bins).fit(vec)
        return sum(tree.featureImportances.toArray() for tree in model.trees)

    try:
        vec.count()
        with ThreadPoolExecutor(math.ceil(spark.sparkContext.defaultParallelism / parts)) as pool:
            imp = sum(pool.map(inheritable_thread_target(spark)(group_importance), range(0, trees, GROUP_TREES)))
    finally:
        vec.unpersist()
    total = float(imp.sum()) or 1.0
    rows = [(i, f, float(imp[i]) / total, feature_category(f)) for i, f in enumerate(features)]
    df = spark.createDataFrame(rows, "position int, feature string, importance double, category string")
    w = Window.orderBy(F.col("importance").desc(), F.col("position"))
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"), "category")


def category_importance(importance: DataFrame) -> DataFrame:
    """Importance summed per category, as share in percent, ranked."""
    g = importance.groupBy("category").agg(F.sum("importance").alias("importance"),
                                           F.count(F.lit(1)).cast("int").alias("n_features"))
    w = Window.orderBy(F.col("importance").desc(), F.col("category"))
    return g.select("category", "importance", (F.col("importance") * 100.0).alias("share_pct"), "n_features",
                    F.row_number().over(w).cast("int").alias("rank"))


def top_features(importance: DataFrame, ks: Sequence[int] = (5, 15, 20)) -> DataFrame:
    """The k highest-ranked inputs for each k."""
    k_arr = F.array(*[F.lit(int(k)) for k in ks])
    return (importance.select("*", F.explode(k_arr).alias("k"))
            .filter(F.col("rank") <= F.col("k"))
            .select(F.col("k").cast("int").alias("k"), "rank", "feature", "importance"))
