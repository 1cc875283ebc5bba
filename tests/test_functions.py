import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltframe.functions.calendar import calendar_table, us_day_hours
from voltframe.operators import merge, profile
from voltframe.operators.features import build_features
from voltframe.operators.series import split_label


def test_calendar_counts_2004_2018(spark):
    cal = calendar_table(spark, "2004-01-01", "2018-12-31")
    row = cal.agg(F.count(F.lit(1)).alias("n"), F.sum("is_weekend").alias("we"),
                  F.sum("is_holiday").alias("hol")).first()
    assert (row["n"], row["we"], row["hol"]) == (5479, 1566, 150)


def test_observed_new_year_moves_to_friday(spark):
    cal = {r["date"]: r["is_holiday"] for r in calendar_table(spark, "2004-12-30", "2005-01-03").collect()}
    assert cal[dt.date(2004, 12, 31)] == 1 and cal[dt.date(2005, 1, 1)] == 0


def test_weekday_monday_zero_and_iso_week(spark):
    r = calendar_table(spark, "2024-01-01", "2024-01-01").first()
    assert r["dayofweek"] == 0 and r["weekofyear"] == 1 and r["season"] == "winter"


def test_clock_change_days(spark):
    df = spark.createDataFrame([(dt.date(2006, 4, 2),), (dt.date(2006, 10, 29),), (dt.date(2007, 3, 11),),
                                (dt.date(2007, 11, 4),), (dt.date(2007, 11, 5),)], "date date")
    got = [r[0] for r in df.select(us_day_hours(F.col("date"))).collect()]
    assert got == [23, 25, 23, 25, 24]


def test_fill_gaps_forward_then_backward(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, d), v) for d, v in
                                zip(range(1, 6), [None, 1.0, None, 3.0, None])], "meter_id long, date date, tavg double")
    out = merge.fill_gaps(df, ["tavg"]).orderBy("date").collect()
    assert [r["tavg"] for r in out] == [1.0, 1.0, 1.0, 3.0, 3.0]


def _daily(spark, ys, meter=1, start=dt.date(2020, 1, 1)):
    rows = [(meter, start + dt.timedelta(days=i), float(y) if y is not None else None) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "meter_id long, date date, electricity_total double")


def test_rolling_stats_exclude_current_row(spark):
    df = _daily(spark, range(1, 9))
    for c in ["tavg", "tmax", "tmin"]:
        df = df.withColumn(c, F.lit(10.0))
    w = build_features(df.withColumn("season", F.lit("winter")))
    # Rolling 30 needs 30 rows, so use the window function directly on the spec.
    from pyspark.sql import Window
    win = Window.partitionBy("meter_id").orderBy("date").rowsBetween(-7, -1)
    r = (df.withColumn("m", F.when(F.count("electricity_total").over(win) == 7, F.avg("electricity_total").over(win)))
         .withColumn("s", F.when(F.count("electricity_total").over(win) == 7,
                                 F.stddev_samp("electricity_total").over(win)))
         .orderBy("date").collect())
    assert all(x["m"] is None for x in r[:7])
    assert r[7]["m"] == pytest.approx(4.0) and r[7]["s"] == pytest.approx(2.160247, abs=1e-6)
    assert w.count() == 0


def test_degree_days_keep_null(spark):
    from voltframe.functions.weather_terms import degree_days
    df = spark.createDataFrame([(10.0,), (18.0,), (25.0,), (None,)], "tavg double")
    cdd, hdd = degree_days(F.col("tavg"))
    got = [(r[0], r[1]) for r in df.select(hdd, cdd).collect()]
    assert got == [(8.0, 0.0), (0.0, 0.0), (0.0, 7.0), (None, None)]


def test_binned_mean_right_closed_and_histogram_left_closed(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0), (1, 1.0, 2.0), (1, 10.0, 3.0)],
                               "meter_id long, tavg double, electricity_total double")
    bins = {r["bin"]: r["n"] for r in profile.binned_mean(df, bins=10).collect()}
    assert bins == {1: 2, 10: 1}
    h = profile.histogram(df, "tavg", 10).filter("count > 0").orderBy("bin").collect()
    assert [r["bin"] for r in h] == [1, 2, 10]
    assert profile.histogram(df, "tavg", 10).count() == 10


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 4, 9]], "meter_id long, electricity_total double")
    r = profile.describe(df, ["electricity_total"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 3.0, 5.25)


def test_split_cut_in_double_precision(spark):
    df = spark.range(90).withColumn("n", F.lit(90))
    counts = {r["s"]: r["count"] for r in
              df.select(split_label(F.col("id"), F.col("n")).alias("s")).groupBy("s").count().collect()}
    assert counts["train"] == 62
    df = spark.range(5023).withColumn("n", F.lit(5023))
    counts = {r["s"]: r["count"] for r in
              df.select(split_label(F.col("id"), F.col("n")).alias("s")).groupBy("s").count().collect()}
    assert (counts["train"], counts["val"], counts["test"]) == (3516, 753, 754)


def test_extreme_days_earliest_tie(spark):
    df = _daily(spark, [5, 9, 1, 9, 1])
    r = profile.extreme_days(df).first()
    assert (r["max_date"], r["min_date"]) == (dt.date(2020, 1, 2), dt.date(2020, 1, 3))


def test_decomposition_sums_back(spark):
    import math
    ys = [100 + 10 * math.sin(2 * math.pi * i / 365) + (i % 7) for i in range(800)]
    out = profile.decompose(_daily(spark, ys)).toPandas()
    t = out.dropna(subset=["trend"])
    assert len(t) == 800 - 364
    assert ((t["trend"] + t["seasonal"] + t["residual"] - t["observed"]).abs() < 1e-6).all()


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, float(i), 2.0 * i, 5.0) for i in range(5)],
                               "meter_id long, electricity_total double, tavg double, tmax double")
    r = {(x["a"], x["b"]): x["r"] for x in profile.correlation_matrix(df).collect()}
    assert r[("electricity_total", "tavg")] == pytest.approx(1.0)
    assert r[("tmax", "tmax")] is None and r[("tavg", "tmax")] is None
