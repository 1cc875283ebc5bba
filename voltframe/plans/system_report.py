"""Report on the utility's total load, analysed as one single series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.functions.calendar import calendar_columns
from voltframe.functions.labels import HOLIDAY_LABELS, SEASON_LABELS, WEEKDAY_LABELS, WEEKEND_LABELS, map_labels
from voltframe.operators import evaluate as ev
from voltframe.operators import features as ft
from voltframe.operators import forecast as fc
from voltframe.operators import temperature as tm
from voltframe.operators.merge import drop_sparse_columns, fill_gaps
from voltframe.plans.hourly import interval_load_repair
from voltframe.plans.ingest import meter_catalog, station_weather
from voltframe.plans.storage import store_for_job
from voltframe.sources.schemas import WEATHER_COLUMNS

ONE_SERIES: list[str] = []
# Section, column of the daily table and labels of its codes.
GROUPS = [("season", "season", SEASON_LABELS), ("weekday", "dayofweek", WEEKDAY_LABELS),
          ("day type", "is_weekend", WEEKEND_LABELS), ("holiday", "is_holiday", HOLIDAY_LABELS)]
MODEL_LABELS = {"persistence": "Persistence", "weekly_naive": "Weekly naive", "linear": "Linear"}
FINDINGS = ([("series", label) for label in ("Days", "Mean", "Highest day", "Lowest day")]
            + [(section, label) for section, _, labels in GROUPS for label in labels.values()]
            + [("temperature", "Correlation"), ("temperature", "Balance point")]
            + [("mape", label) for label in MODEL_LABELS.values()])
SCHEMA = "section string, label string, date date, value double"


def system_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily total, weather and calendar of the system-total feed, without a key column.

    The feed is the catalog's meter of class ``system`` with the lowest id.  Days with
    a part of their hours only are left out.
    """
    system = (meter_catalog(spark, base_dir).filter("customer_class = 'system'").orderBy("meter_id").limit(1)
              .select("meter_id", "station_id"))
    hours = interval_load_repair(spark, base_dir).join(F.broadcast(system), "meter_id")
    days = (hours.groupBy("station_id", F.to_date("hour_start").alias("date"))
            .agg(F.sum("load_mw").alias("electricity_total"), F.count(F.lit(1)).alias("hours")).filter("hours >= 24"))
    weather = station_weather(spark, base_dir).select("station_id", "date", *WEATHER_COLUMNS)
    joined = (days.join(weather, ["station_id", "date"], "left")
              .select("date", "electricity_total", *WEATHER_COLUMNS, *calendar_columns("date")))
    return fill_gaps(joined, keys=ONE_SERIES)


def holdout_mape(days: DataFrame) -> DataFrame:
    """``model`` and ``mape`` of the naive and the linear forecasts on the series' hold-out days."""
    rows = ft.assign_splits(ft.build_features(days, ONE_SERIES), ONE_SERIES)
    features = ft.model_features(rows)
    scalers = ft.fit_scalers_wide(rows.filter("split = 'train'"), [*features, ft.TARGET], ONE_SERIES)
    prepared = ft.prepare_dataset(rows, scalers, features, ONE_SERIES)
    models = fc.fit_linear(prepared.filter("split = 'train'"), features, ONE_SERIES)
    linear = fc.predict_linear(fc.scored(prepared, keys=ONE_SERIES), models, scalers, features, ONE_SERIES, ONE_SERIES)
    naive = fc.naive_forecasts(prepared, keys=ONE_SERIES)
    preds = naive.select("model", "truth", "pred").unionByName(linear.select(F.lit("linear").alias("model"), "truth", "pred"))
    return ev.score(preds, ["model"]).select("model", "mape")


def load_findings(days: DataFrame) -> DataFrame:
    """The findings on one daily series: ``section``, ``label``, ``date`` and ``value``; null where undefined."""
    y, no_date = F.col("electricity_total"), F.lit(None).cast("date")

    def finding(section: str, label: str, value, date=no_date):
        return F.struct(F.lit(section).alias("section"), F.lit(label).alias("label"), date.alias("date"),
                        value.cast("double").alias("value"))

    # Of equal days the earliest stands for the record.
    early = (-F.unix_date("date")).alias("early")
    high, low = F.max(F.struct(y.alias("y"), early)), F.min(F.struct(y.alias("y"), F.unix_date("date").alias("day")))
    varies = (F.var_pop("tavg") > 0) & (F.var_pop(y) > 0) if "tavg" in days.columns else F.lit(False)
    correlation = F.corr(y, "tavg") if "tavg" in days.columns else F.lit(None)
    whole = days.agg(F.count(y).alias("n"), F.avg(y).alias("mean"), high.alias("high"), low.alias("low"),
                     F.when(varies, correlation).alias("correlation"))
    found = whole.select(F.inline(F.array(
        finding("series", "Days", F.col("n")), finding("series", "Mean", F.col("mean")),
        finding("series", "Highest day", F.col("high.y"), F.date_from_unix_date(-F.col("high.early"))),
        finding("series", "Lowest day", F.col("low.y"), F.date_from_unix_date(F.col("low.day"))),
        finding("temperature", "Correlation", F.col("correlation")))))
    groups = F.array(*[F.struct(F.lit(section).alias("section"), map_labels(column, labels).alias("label"))
                       for section, column, labels in GROUPS])
    means = (days.select(y, F.explode(groups).alias("g")).groupBy("g.section", "g.label")
             .agg(F.avg("electricity_total").alias("value")))
    parts = [means, holdout_mape(days).select(F.lit("mape").alias("section"), map_labels("model", MODEL_LABELS).alias("label"),
                                              F.col("mape").alias("value"))]
    if "tavg" in days.columns:
        parts.append(tm.balance_point(days, keys=ONE_SERIES).select(
            F.lit("temperature").alias("section"), F.lit("Balance point").alias("label"), F.col("base").alias("value")))
    for part in parts:
        found = found.unionByName(part.withColumn("date", no_date))
    every = days.sparkSession.createDataFrame(FINDINGS, "section string, label string")
    return every.join(found, ["section", "label"], "left").select("section", "label", "date", "value")


def system_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key figures, temperature response and forecast accuracy of the system total; stores its daily table."""
    full = store_for_job(spark, "system_days", {"days": system_days(spark, base_dir)})["days"]
    days = store_for_job(spark, "system_report", {"days": drop_sparse_columns(full, exclude=("date",))})["days"]
    return load_findings(days)
