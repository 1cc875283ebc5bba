"""Exploratory profiles of daily series: the tables behind the usual charts.

All profiles group by the series key first, so each aggregate is partial per
task and final per key; exact quantiles and arrays are only formed over one
series' daily values, which the calendar bounds (at most 366 per year).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.operators.readings import LOAD_COLUMNS
from voltframe.operators.series import join_series

KEYS = ("meter_id",)
CORRELATION_COLUMNS = ["electricity_total", "tavg", "tmax", "tmin", "prcp", "wspd", "pres", "rhum", "tsun",
                       "is_weekend", "is_holiday", "month", "dayofweek"]


def _long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "column_name",
          value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (keys..., name, value) rows."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols
    ])).alias("_u")).select(*keys, f"_u.{name}", f"_u.{value}")


def null_counts(df: DataFrame, keys: Sequence[str] = KEYS, exclude: Sequence[str] = ("date",)) -> DataFrame:
    """Null count per series and column, only for columns with at least one null."""
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys and c not in exclude]
    wide = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.select(*keys, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
    ])).alias("_u"))
    return (long.select(*keys, "_u.column_name", F.col("_u.null_count").cast("long").alias("null_count"),
                        F.col("rows").cast("long").alias("rows"))
            .filter(F.col("null_count") > 0))


def describe(df: DataFrame, cols: Sequence[str] = LOAD_COLUMNS, keys: Sequence[str] = KEYS) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per series
    and column, over the column's non-null values."""
    keys = list(keys)
    long = _long(df, keys, cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    return long.groupBy(*keys, "column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.percentile(v, 0.25).alias("q25"), F.percentile(v, 0.5).alias("q50"),
        F.percentile(v, 0.75).alias("q75"), F.max(v).alias("max"))


def _valid(df: DataFrame, y: str) -> DataFrame:
    return df.filter(F.col(y).isNotNull())


def monthly_profile(df: DataFrame, y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    return (_valid(df, y).groupBy(*keys, "year", "month")
            .agg(F.avg(y).alias("mean_load"), F.count(y).alias("n_days")))


def month_year_pivot(df: DataFrame, years: Sequence[int] = tuple(range(2004, 2019)), y: str = "electricity_total",
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Monthly means with months as rows and a fixed set of year columns."""
    keys = list(keys)
    piv = _valid(df, y).groupBy(*keys, "month").pivot("year", list(years)).agg(F.avg(y))
    return piv.select(*keys, "month", *[F.col(str(yr)).alias(f"y{yr}") for yr in years])


def group_profile(df: DataFrame, groupings: Sequence[str] = ("is_holiday", "season"), y: str = "electricity_total",
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """n, mean and sample std of ``y`` per series for each value of each grouping column."""
    keys = list(keys)
    long = _valid(df, y).select(*keys, y, F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in groupings
    ])).alias("_g")).select(*keys, "_g.grouping", "_g.group_value", y)
    return (long.filter(F.col("group_value").isNotNull())
            .groupBy(*keys, "grouping", "group_value")
            .agg(F.count(y).alias("n"), F.avg(y).alias("mean_load"), F.stddev_samp(y).alias("std_load")))


def flag_effect(df: DataFrame, flags: Sequence[str] = ("is_weekend", "is_holiday"), y: str = "electricity_total",
                keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean of ``y`` off (m0) and on (m1) each 0/1 flag, the gap and the gap in percent of m0."""
    keys = list(keys)
    aggs = []
    for f in flags:
        aggs += [F.avg(F.when(F.col(f) == 0, F.col(y))).alias(f"{f}__m0"),
                 F.avg(F.when(F.col(f) == 1, F.col(y))).alias(f"{f}__m1")]
    wide = _valid(df, y).groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"{f}__m0").alias("m0"), F.col(f"{f}__m1").alias("m1"))
        for f in flags])).alias("_f")).select(*keys, "_f.flag", "_f.m0", "_f.m1")
    gap = F.col("m0") - F.col("m1")
    return long.select(*keys, "flag", "m0", "m1", gap.alias("gap"),
                       F.when(F.col("m0") != 0, gap / F.col("m0") * 100.0).alias("gap_pct"))


def box_stats(long: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """Box-plot statistics of ``value`` per group: n, exact interpolated quartiles,
    whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    group_cols = list(group_cols)
    v = F.col(value)
    q = long.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.5).alias("median"),
        F.percentile(v, 0.75).alias("q3"))
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # Values below the lower whisker are exactly those below the lower fence
    # (and likewise above), so one pass over the joined values gives all three.
    stats = join_series(long, q, group_cols).groupBy(*group_cols, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"))
    return stats.select(*group_cols, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                        (F.col("q3") - F.col("q1")).alias("iqr"), "whisker_low", "whisker_high",
                        F.col("n_outliers").cast("long").alias("n_outliers"))


def box_stats_by_group(df: DataFrame, groupings: Sequence[str] = ("season", "dayofweek"),
                       y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    keys = list(keys)
    long = _valid(df, y).select(*keys, F.col(y).alias("value"), F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in groupings
    ])).alias("_g")).select(*keys, "_g.grouping", "_g.group_value", "value")
    return box_stats(long.filter(F.col("group_value").isNotNull()), [*keys, "grouping", "group_value"])


def kernel_density(df: DataFrame, y: str = "electricity_total", points: int = 100,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Gaussian kernel density of ``y`` for weekdays and weekends on a regular grid.

    Bandwidth s*n^(-1/5) (s the sample std); the grid spans min-2h .. max+2h.
    Groups need n >= 2 and s > 0.  Each group's values form one array (bounded
    by the calendar) and every grid point is a JVM-side fold over it.
    """
    keys = list(keys)
    day_type = F.when(F.col("is_weekend") == 1, "weekend").when(F.col("is_weekend") == 0, "weekday")
    g = (_valid(df, y).withColumn("day_type", day_type).filter(F.col("day_type").isNotNull())
         .groupBy(*keys, "day_type")
         .agg(F.collect_list(y).alias("_ys"), F.count(y).alias("_n"), F.stddev_samp(y).alias("_s"),
              F.min(y).alias("_min"), F.max(y).alias("_max"))
         .filter((F.col("_n") >= 2) & (F.col("_s") > 0)))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    g = g.withColumn("_h", h)
    lo = F.col("_min") - 2 * F.col("_h")
    hi = F.col("_max") + 2 * F.col("_h")
    grid = g.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = lo + (hi - lo) * F.col("point") / F.lit(points - 1)
    grid = grid.withColumn("x", x)
    kernel_sum = F.aggregate("_ys", F.lit(0.0),
                             lambda acc, v: acc + F.exp(-0.5 * F.pow((F.col("x") - v) / F.col("_h"), 2)))
    density = kernel_sum / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.select(*keys, "day_type", F.col("point").cast("int").alias("point"), "x",
                       density.alias("density"))


def binned_mean(df: DataFrame, x: str = "tavg", y: str = "electricity_total", bins: int = 10,
                keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean ``y`` in equal-width, right-closed bins of ``x`` per series, with edges
    and midpoints; the first bin's lower edge is lowered by 0.1% of the range."""
    keys = list(keys)
    w = Window.partitionBy(*keys)
    d = (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
         .withColumn("_lo0", F.min(x).over(w)).withColumn("_hi0", F.max(x).over(w))
         .filter(F.col("_hi0") > F.col("_lo0")))
    width = (F.col("_hi0") - F.col("_lo0")) / bins
    b = F.least(F.greatest(F.ceil((F.col(x) - F.col("_lo0")) / width), F.lit(1)), F.lit(bins)).cast("int")
    g = (d.withColumn("bin", b)
         .groupBy(*keys, "bin", "_lo0", "_hi0")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_load")))
    width = (F.col("_hi0") - F.col("_lo0")) / bins
    lo = F.when(F.col("bin") == 1, F.col("_lo0") - 0.001 * (F.col("_hi0") - F.col("_lo0"))) \
        .otherwise(F.col("_lo0") + (F.col("bin") - 1) * width)
    hi = F.col("_lo0") + F.col("bin") * width
    return g.select(*keys, "bin", lo.alias("lo"), hi.alias("hi"), ((lo + hi) / 2).alias("mid"),
                    F.col("n").cast("long").alias("n"), "mean_load")


def histogram(df: DataFrame, value: str, bins: int = 40, keys: Sequence[str] = KEYS) -> DataFrame:
    """Equal-width, left-closed histogram per series (the maximum falls in the last
    bin); every bin is listed, empty ones with count 0."""
    keys = list(keys)
    v = df.filter(F.col(value).isNotNull())
    stats = v.groupBy(*keys).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    lo0 = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi0 = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    stats = stats.select(*keys, lo0.alias("_lo0"), hi0.alias("_hi0"))
    width = (F.col("_hi0") - F.col("_lo0")) / bins
    b = F.least(F.floor((F.col(value) - F.col("_lo0")) / width) + 1, F.lit(bins)).cast("int")
    counts = join_series(v, stats, keys).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    all_bins = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (join_series(all_bins, counts, [*keys, "bin"], "left")
            .select(*keys, "bin", (F.col("_lo0") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("_lo0") + F.col("bin") * width).alias("hi"),
                    F.coalesce("_c", F.lit(0)).cast("long").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Pearson correlation per series for every ordered pair of the present columns,
    on pairwise-complete rows; null for fewer than two rows or a constant column.

    Each row is dealt out into its pairs of columns, whose moments are then added up by
    series and pair: a short aggregate, quick on any number of rows.  Tasks send one
    partial row per series and pair.
    """
    keys = list(keys)
    present = [c for c in cols if c in df.columns]
    last = F.lit(len(present) - 1)
    pairs = (df.select(*keys, F.array(*[F.col(c).cast("double") for c in present]).alias("_v"))
             .select("*", F.explode(F.sequence(F.lit(0), last)).alias("_a"))
             .select("*", F.explode(F.sequence("_a", last)).alias("_b"))
             .select(*keys, "_a", "_b", F.get("_v", "_a").alias("_x"), F.get("_v", "_b").alias("_y")))
    # The slopes of both lines have the correlation's sign and multiply to its square; a constant has none.
    g = pairs.groupBy(*keys, "_a", "_b").agg(
        F.regr_count("_x", "_y").alias("n"), F.regr_slope("_x", "_y").alias("_s"), F.regr_slope("_y", "_x").alias("_t"))
    slope, same = F.col("_s"), F.col("_a") == F.col("_b")
    r = F.when(same, F.signum(slope)).otherwise(F.signum(slope) * F.sqrt(slope * F.col("_t")))
    names, one = F.array(*map(F.lit, present)), F.struct(F.col("_a").alias("a"), F.col("_b").alias("b"))
    both = F.array(one, F.struct(F.col("_b").alias("a"), F.col("_a").alias("b")))
    return (g.select(*keys, "n", F.when(F.col("n") >= 2, r).alias("r"),
                     F.explode(F.when(same, F.array(one)).otherwise(both)).alias("_c"))
            .select(*keys, F.get(names, "_c.a").alias("a"), F.get(names, "_c.b").alias("b"), "n", "r"))


def peak_valley_by_month(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    rng = F.col("electricity_max") - F.col("electricity_min")
    return (df.filter(rng.isNotNull()).groupBy(*keys, "month")
            .agg(F.avg(rng).alias("mean_range"), F.count(F.lit(1)).alias("n_days")))


def series_summary(df: DataFrame, y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), F.avg(y).alias("mean_load"),
        F.percentile(y, 0.5).alias("median_load"),
        F.sum(F.when(F.col("is_holiday") == 1, 1).otherwise(0)).cast("long").alias("holiday_days"),
        F.sum(F.when(F.col("is_weekend") == 1, 1).otherwise(0)).cast("long").alias("weekend_days"))


def extreme_days(df: DataFrame, y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    """Highest and lowest value per series with the earliest date reaching each."""
    v = _valid(df, y)
    return v.groupBy(*keys).agg(
        F.min_by("date", F.struct((-F.col(y)).alias("k"), F.col("date"))).alias("max_date"),
        F.max(y).alias("max_load"),
        F.min_by("date", F.struct(F.col(y).alias("k"), F.col("date"))).alias("min_date"),
        F.min(y).alias("min_load"))


def moving_average(df: DataFrame, window: int = 30, y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    """Trailing mean over the current and previous ``window - 1`` rows, null until
    the window holds ``window`` non-null values."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window - 1), 0)
    ma = F.when(F.count(y).over(w) == window, F.avg(y).over(w))
    return df.select(*keys, "date", y, ma.alias(f"ma_{window}"))


def decompose(df: DataFrame, period: int = 365, y: str = "electricity_total", keys: Sequence[str] = KEYS) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-phase mean seasonal
    component (centred to mean zero) and residual.  Series need two full periods
    and no missing value."""
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("date")
    d = (df.select(*keys, "date", F.col(y).alias("observed"))
         .withColumn("_n", F.count(F.lit(1)).over(whole))
         .withColumn("_nn", F.count("observed").over(whole))
         .filter((F.col("_n") >= 2 * period) & (F.col("_n") == F.col("_nn")))
         .withColumn("_pos", F.row_number().over(ordered) - 1))
    half = period // 2
    if period % 2 == 1:
        frame = ordered.rowsBetween(-half, half)
        trend = F.when(F.count("observed").over(frame) == period, F.avg("observed").over(frame))
    else:
        frame = ordered.rowsBetween(-half, half)
        ends = F.lag("observed", half).over(ordered) + F.lead("observed", half).over(ordered)
        trend = F.when(F.count("observed").over(frame) == period + 1,
                       (F.sum("observed").over(frame) - 0.5 * ends) / period)
    d = d.withColumn("trend", trend).withColumn("_phase", F.col("_pos") % period)
    phase = (d.filter(F.col("trend").isNotNull())
             .groupBy(*keys, "_phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("_pm")))
    centred = phase.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*keys)))
    out = d.join(centred.select(*keys, "_phase", "seasonal"), [*keys, "_phase"], "left")
    return out.select(*keys, "date", "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"))
