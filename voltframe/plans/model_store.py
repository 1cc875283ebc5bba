"""Saving fitted models with their scalers and feature order, and reloading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.plans.modelling import feature_frame_build, prepare
from voltframe.session import new_run_dir, shared_dir


def save_models(models: DataFrame, scalers: DataFrame, features: list[str], root: str) -> None:
    """Store a model table (one row per meter and fold), its wide scaler table and
    the ordered feature list below ``root``."""
    spark = models.sparkSession
    models.write.parquet(f"{root}/models")
    scalers.write.parquet(f"{root}/scalers")
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string") \
        .coalesce(1).write.parquet(f"{root}/features")


def load_models(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    feats = [r["feature"] for r in spark.read.parquet(f"{root}/features").orderBy("position").collect()]
    return spark.read.parquet(f"{root}/models"), spark.read.parquet(f"{root}/scalers"), feats


def model_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit linear models per meter for the hold-out split (fold -1) and for each
    rolling-origin fold, save models, scalers and feature lists, reload them and
    score again; one row per meter and fold comparing the two sets of predictions."""
    p = prepare(spark, base_dir)
    holdout_rows = fc.scored(p.rows, "test").withColumn("fold", F.lit(-1))
    holdout_train = p.rows.filter("split = 'train'").withColumn("fold", F.lit(-1))
    hold_scalers = p.scalers.withColumn("fold", F.lit(-1))

    features = feature_frame_build(spark, base_dir)
    w = Window.partitionBy("meter_id").orderBy("date")
    folds = ft.rolling_origin_folds(features.withColumn(
        "prev", F.coalesce(F.lag("electricity_total").over(w), F.col("electricity_total"))))
    group = ["meter_id", "fold"]
    fold_scalers = ft.fit_scalers_wide(folds.filter("role = 'train'"), [*p.features, ft.TARGET], group)
    scaled = folds.join(fold_scalers, group).select(
        *group, "date", F.col("role").alias("split"), F.col("electricity_total").alias("truth"), "prev",
        ((F.col(ft.TARGET) - F.col(f"{ft.TARGET}__mean")) / F.col(f"{ft.TARGET}__scale")).alias("target_scaled"),
        *[((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__scale")).cast("double").alias(f) for f in p.features])
    fold_test = scaled.filter("split = 'test'")

    train = holdout_train.select(*group, "target_scaled", *p.features).unionByName(
        scaled.filter("split = 'train'").select(*group, "target_scaled", *p.features))
    rows = holdout_rows.select(*group, "date", "truth", "prev", *p.features).unionByName(
        fold_test.select(*group, "date", "truth", "prev", *p.features))
    scalers = hold_scalers.unionByName(fold_scalers)

    shared_dir(spark)
    models = fc.fit_linear(train, p.features, group).checkpoint()  # fitted once, then saved and scored
    root = new_run_dir(spark, "model_store")
    save_models(models, scalers, p.features, root)
    m2, s2, f2 = load_models(spark, root)
    before = fc.predict_linear(rows, models, scalers, p.features, group=group).select(
        *group, "date", F.col("pred").alias("pred_fitted"))
    after = fc.predict_linear(rows, m2, s2, f2, group=group).select(*group, "date", F.col("pred").alias("pred_reloaded"))
    j = before.join(after, [*group, "date"], "full")
    diff = F.abs(F.col("pred_fitted") - F.col("pred_reloaded"))
    return j.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_predictions"), F.max(diff).alias("max_abs_diff"),
        F.min((F.col("pred_fitted").eqNullSafe(F.col("pred_reloaded"))).cast("int")).alias("identical"),
        F.lit(len(f2)).alias("n_features"))
