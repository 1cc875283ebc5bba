"""Forecasting jobs: baselines, linear models, corrections, backtests and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.calendar import with_calendar
from voltframe.operators import evaluate as ev
from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.operators.combine import align_predictions
from voltframe.plans.ingest import meter_catalog, station_weather
from voltframe.plans.merged import MERGED_INPUTS, merged_daily_dataset
from voltframe.plans.modelling import PreparedData, feature_frame_build, prepare
from voltframe.plans.storage import export_csv, stage_table, store_for_job

PRED_COLS = ["meter_id", "date", "truth", "prev", "pred"]


def _naive(p: PreparedData) -> DataFrame:
    return fc.naive_forecasts(p.rows)


def persistence_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _naive(prepare(spark, base_dir)).filter("model = 'persistence'").select(*PRED_COLS)


def seasonal_naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _naive(prepare(spark, base_dir)).filter("model = 'weekly_naive'").select(*PRED_COLS)


def fit_linear_models(spark: SparkSession, p: PreparedData) -> DataFrame:
    """One linear model per meter with its ordered feature list, fitted once per version of the inputs."""
    def fit():
        models = fc.fit_linear(p.rows.filter("split = 'train'"), p.features)
        return models.withColumn("features", F.array(*[F.lit(f) for f in p.features]))

    return stage_table(spark, "linear_models", p.path, MERGED_INPUTS, fit)


def _linear_preds(p: PreparedData, models: DataFrame, split: str = "test") -> DataFrame:
    rows = fc.scored(p.rows, split)
    return fc.predict_linear(rows, models, p.scalers, p.features).select(*PRED_COLS)


def linear_forecast_fleet(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    return _linear_preds(p, fit_linear_models(spark, p))


def forecast_explanation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far history, weather, calendar and season push each linear forecast up or down."""
    p = prepare(spark, base_dir)
    return fc.explain_linear(fc.scored(p.rows), fit_linear_models(spark, p), p.scalers, p.features)


def _pooled_preds(p: PreparedData) -> DataFrame:
    intercept, coef = fc.fit_pooled_linear(p.rows.filter("split = 'train'"), p.features)
    rows = fc.scored(p.rows, "test").join(p.scalers.select("meter_id", f"{ft.TARGET}__mean", f"{ft.TARGET}__scale"),
                                          "meter_id")
    fitted = fc.linear_output(p.features, F.lit(intercept), coef)
    return rows.withColumn("pred", fc.unscale_change(F.col("prev"), fitted)).select(*PRED_COLS)


def pooled_linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pooled_preds(prepare(spark, base_dir))


def baseline_predictions(spark: SparkSession, p: PreparedData) -> DataFrame:
    linear = _linear_preds(p, fit_linear_models(spark, p)).withColumn("model", F.lit("linear"))
    return _naive(p).unionByName(linear)


def baseline_holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score persistence, weekly naive and linear forecasts per meter; store the
    predictions and the metrics table."""
    p = prepare(spark, base_dir)
    preds = store_for_job(spark, "baseline_predictions", {"preds": baseline_predictions(spark, p)})["preds"]
    scores = ev.mark_best(ev.score(preds))
    return store_for_job(spark, "baseline_metrics", {"metrics": scores})["metrics"]


def bias_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    models = fit_linear_models(spark, p)
    return fc.bias_corrected(_linear_preds(p, models, "val"), _linear_preds(p, models, "test"))


def forecast_metrics_fleetwide(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    pooled = _pooled_preds(p).withColumn("model", F.lit("pooled_linear"))
    return ev.fleetwide(baseline_predictions(spark, p).unionByName(pooled))


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear forecasts with a 90% range from validation errors; stores how many days it holds."""
    p = prepare(spark, base_dir)
    models = fit_linear_models(spark, p)
    ranges = fc.prediction_ranges(_linear_preds(p, models, "val"), _linear_preds(p, models, "test"))
    stored = store_for_job(spark, "forecast_intervals", {"ranges": ranges})["ranges"]
    inside = stored.groupBy("meter_id").agg((1 - F.avg("is_outside")).alias("share_inside"))
    store_for_job(spark, "forecast_interval_coverage", {"coverage": inside})
    return stored


def linear_target_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does a linear model forecast better from the load level or from its daily change?"""
    p = prepare(spark, base_dir)
    table = fc.target_ablation(p.rows, p.scalers, p.features)
    return store_for_job(spark, "linear_target_ablation", {"scores": table})["scores"]


def future_load_forecast(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Daily load of the ``days`` days after each meter's last known one, stored."""
    p = prepare(spark, base_dir)
    known = merged_daily_dataset(spark, base_dir).filter("electricity_total IS NOT NULL")
    last = known.groupBy("meter_id").agg(F.max("date").alias("_last"))
    ahead = (last.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(days))))
             .withColumn("date", F.date_add("_last", F.col("horizon"))))
    future = (ahead.join(meter_catalog(spark, base_dir).select("meter_id", "station_id"), "meter_id", "left")
              .join(station_weather(spark, base_dir), ["station_id", "date"], "left"))
    future = with_calendar(future)
    future = future.withColumns(ft.same_day_terms(future.columns))
    preds = fc.forecast_ahead(known, future, fit_linear_models(spark, p), p.scalers, p.features)
    out = preds.join(last, "meter_id").select("meter_id", "date", F.date_diff("date", "_last").alias("horizon"), "pred")
    return store_for_job(spark, "future_forecast", {"forecast": out})["forecast"]


def forecast_comparison_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All baseline forecasts side by side, exported as CSV with the scores and the modelling table.

    Each run exports to a folder of its own, named by its time: the last one is current.
    """
    p = prepare(spark, base_dir)
    naive = _naive(p)
    side_by_side = align_predictions({
        "persistence": naive.filter("model = 'persistence'"), "weekly_naive": naive.filter("model = 'weekly_naive'"),
        "linear": _linear_preds(p, fit_linear_models(spark, p)), "pooled": _pooled_preds(p),
    })
    return export_csv(spark, "forecast_comparison", {
        "comparison": side_by_side, "scores": baseline_holdout_scores(spark, base_dir),
        "modelling_table": merged_daily_dataset(spark, base_dir)})["comparison"]


def error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.error_distribution(baseline_predictions(spark, prepare(spark, base_dir)))


def predicted_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.parity(baseline_predictions(spark, prepare(spark, base_dir)))


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.residual_diagnostics(linear_forecast_fleet(spark, base_dir))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    models = fit_linear_models(spark, p)
    fits = models.select("meter_id", F.lit("linear").alias("model"), "training_seconds",
                         (F.size("coef") + 1).cast("long").alias("n_params"))
    preds = _naive(p).unionByName(_linear_preds(p, models).withColumn("model", F.lit("linear")))
    return ev.leaderboard(ev.score(preds), fits)


def best_model_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_pick(model_leaderboard(spark, base_dir))


def _recursive_tail(merged: DataFrame, split_rows: DataFrame, models: DataFrame, scalers: DataFrame,
                    features: list[str], horizon: int) -> DataFrame:
    """Per meter: the last merged rows covering the horizon and its history."""
    w = Window.partitionBy("meter_id").orderBy("date")
    last = Window.partitionBy("meter_id").orderBy(F.col("date").desc())
    hz = (split_rows.withColumn("_from_end", F.row_number().over(last))
          .withColumn("_n_test", F.count_if(F.col("split") == "test").over(Window.partitionBy("meter_id")))
          .filter((F.col("_from_end") <= horizon) & (F.col("_n_test") >= horizon))
          .select("meter_id", "date", F.lit(1).alias("horizon"), *[F.col(f) for f in features]))
    m = merged.select("meter_id", "date", "electricity_total").withColumn("_mpos", F.row_number().over(w))
    start = (m.join(hz.select("meter_id", "date"), ["meter_id", "date"])
             .groupBy("meter_id").agg((F.min("_mpos") - fc.history_needed() - 1).alias("_from")))
    tail = (m.join(start, "meter_id").filter(F.col("_mpos") >= F.col("_from"))
            .join(hz, ["meter_id", "date"], "left")
            .withColumn("horizon", F.coalesce("horizon", F.lit(0))))
    return (tail.join(models.select("meter_id", "intercept", "coef"), "meter_id")
            .join(scalers, "meter_id")
            .drop("_mpos", "_from"))


def recursive_linear_forecast(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    """Thirty-day one-step and recursive linear forecasts per meter; stores the
    forecasts and per-meter metrics for both modes."""
    merged = merged_daily_dataset(spark, base_dir)
    p = prepare(spark, base_dir)
    models = fit_linear_models(spark, p)
    split_rows = ft.assign_splits(feature_frame_build(spark, base_dir))
    tail = _recursive_tail(merged, split_rows, models, p.scalers, p.features, horizon)
    out = fc.recursive_linear(tail, p.features)
    stored = store_for_job(spark, "recursive_forecast", {"forecast": out})["forecast"]
    long = stored.select("meter_id", "date", "truth", F.explode(F.array(
        F.struct(F.lit("onestep").alias("model"), F.col("onestep_pred").alias("pred")),
        F.struct(F.lit("recursive").alias("model"), F.col("recursive_pred").alias("pred")))).alias("_p")
    ).select("meter_id", "date", "truth", "_p.model", "_p.pred")
    store_for_job(spark, "recursive_metrics", {"metrics": ev.score(long).withColumnRenamed("model", "mode")})
    return stored


def rolling_origin_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-fold metrics of the refitted linear model; stores fold metrics, models and scalers."""
    frame = feature_frame_build(spark, base_dir)
    features = ft.model_features(frame)
    folds = store_for_job(spark, "rolling_origin_folds", {"models": fc.fit_folds(frame, features)})["models"]
    preds = fc.predict_folds(frame, folds, features).withColumn("model", F.lit("linear"))
    scores = ev.score(preds, ["meter_id", "fold", "model"])
    return store_for_job(spark, "rolling_origin_cv", {"metrics": scores})["metrics"]


def cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.fold_summary(rolling_origin_cv(spark, base_dir))
