"""Modelling-table jobs: features, splits, scalers, folds, the prepared dataset and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import features as ft
from voltframe.plans.merged import MERGED_INPUTS, merged_daily_dataset
from voltframe.plans.storage import stage_table


def feature_frame_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 46 model inputs per meter and day, stored once per version of the inputs."""
    return stage_table(spark, "feature_frame", base_dir, MERGED_INPUTS,
                       lambda: ft.build_features(merged_daily_dataset(spark, base_dir)))


def split_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.assign_splits(feature_frame_build(spark, base_dir))


def time_split_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_features(spark, base_dir).select("meter_id", "date", "position", "split")


def _scalers(split_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    feats = ft.model_features(split_rows)
    train = split_rows.filter("split = 'train'")
    return ft.fit_scalers_wide(train, [*feats, ft.TARGET], ["meter_id"]), feats


def training_scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_features(spark, base_dir)
    wide, feats = _scalers(rows)
    return ft.scalers_long(wide, [*feats, ft.TARGET], ["meter_id"])


def rolling_origin_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return (ft.rolling_origin_folds(feature_frame_build(spark, base_dir))
            .select("meter_id", "fold", "date", "position", "role"))


class PreparedData:
    """A stored, split and scaled modelling dataset with its scalers and feature order."""

    def __init__(self, rows: DataFrame, scalers: DataFrame, features: list[str], path: str):
        self.rows = rows
        self.scalers = scalers
        self.features = features
        self.path = path


def prepare(spark: SparkSession, base_dir: str) -> PreparedData:
    """The stored prepared dataset (partitioned by split), the wide scaler table
    and the ordered feature list; written once per version of the inputs and
    read back by every model job."""
    rows = split_features(spark, base_dir)
    feats = ft.model_features(rows)
    scalers = stage_table(spark, "training_scalers", base_dir, MERGED_INPUTS, lambda: _scalers(rows)[0])
    prepared = stage_table(spark, "prepared_rows", base_dir, MERGED_INPUTS,
                           lambda: ft.prepare_dataset(rows, scalers, feats), partition_by=["split"])
    order = stage_table(spark, "feature_order", base_dir, MERGED_INPUTS,
                        lambda: spark.createDataFrame([(i, f) for i, f in enumerate(feats)],
                                                      "position int, feature string").coalesce(1))
    stored = [r["feature"] for r in order.orderBy("position").collect()]
    cols = ["meter_id", "date", "split", "position", "truth", "prev", "target_scaled", *stored]
    return PreparedData(prepared.select(*cols), scalers, stored, base_dir)


def prepared_dataset_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare(spark, base_dir).rows


def sequence_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    return ft.sequence_samples(p.rows, p.features)
