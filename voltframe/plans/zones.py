"""Modelling table and forecasts of load zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.operators import evaluate as ev
from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.operators.merge import drop_sparse_columns, merge_zones
from voltframe.plans.ingest import meter_catalog, station_weather, zone_daily_rollup
from voltframe.plans.merged import MERGED_INPUTS
from voltframe.plans.storage import stage_table, store_for_job

ZONE = ["zone_code"]


def merged_zone_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table per zone and day, stored without its sparse columns."""
    full = stage_table(spark, "merged_zones", base_dir, MERGED_INPUTS, lambda: merge_zones(
        zone_daily_rollup(spark, base_dir), meter_catalog(spark, base_dir), station_weather(spark, base_dir)))
    return stage_table(spark, "zone_modelling_table", base_dir, MERGED_INPUTS,
                       lambda: drop_sparse_columns(full, exclude=("zone_code", "date")))


def forecast_zones(merged: DataFrame) -> DataFrame:
    """Hold-out forecasts of each zone by its own linear model, beside the naive ones.

    Models, splits and scored days are those of the meters' forecasts.
    """
    # Joins by zone need a value for the zone without a code.
    days = (merged.withColumn("zone_code", F.coalesce("zone_code", F.lit("\0")))
            .withColumnRenamed("zone_total", "electricity_total"))
    split_rows = ft.assign_splits(ft.build_features(days, ZONE), ZONE)
    features = ft.model_features(split_rows)
    scalers = ft.fit_scalers_wide(split_rows.filter("split = 'train'"), [*features, ft.TARGET], ZONE)
    weekly = F.lag("truth", 7).over(Window.partitionBy(*ZONE).orderBy("date"))
    rows = ft.prepare_dataset(split_rows, scalers, features, ZONE).withColumn("weekly_pred", weekly)
    models = fc.fit_linear(rows.filter("split = 'train'"), features, ZONE)
    preds = fc.predict_linear(fc.scored(rows, keys=ZONE), models, scalers, features, ZONE, ZONE)
    return preds.select(F.nullif("zone_code", F.lit("\0")).alias("zone_code"), "date", "truth", "prev", "weekly_pred", "pred")


def zone_load_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of each zone's hold-out days; stores them and the scores of all three forecasters."""
    preds = store_for_job(spark, "zone_forecast", {"preds": forecast_zones(merged_zone_dataset(spark, base_dir))})["preds"]
    models = {"persistence": "prev", "weekly_naive": "weekly_pred", "linear": "pred"}
    long = preds.select("zone_code", "truth", F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.col(column).alias("pred")) for model, column in models.items()])).alias("_p")
    ).select("zone_code", "truth", "_p.model", "_p.pred")
    store_for_job(spark, "zone_forecast_scores", {"scores": ev.score(long, ["zone_code", "model"])})
    return preds
