"""Feature-importance jobs over the pooled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.operators import importance as im
from voltframe.plans.merged import MERGED_INPUTS
from voltframe.plans.modelling import prepare
from voltframe.plans.storage import stage_table


def feature_importance_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest importance of the model inputs, stored as a stage table so the
    category and top-k reports reuse one fitted forest."""
    def build():
        p = prepare(spark, base_dir)
        return im.forest_importance(spark, p.rows.filter("split = 'train'"), p.features)

    return stage_table(spark, "feature_importance", base_dir, MERGED_INPUTS, build)


def category_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return im.category_importance(feature_importance_forest(spark, base_dir))


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return im.top_features(feature_importance_forest(spark, base_dir))
