"""Daily-series helpers: row positions, chronological splits and naive forecasts.

A daily series is one row per (series key, date).  Offsets count rows, not
days, as in the modelling tables; windows are always partitioned by the series
key, and a series holds at most one row per calendar day, so every window
partition is bounded by the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables of series on their keys; ``right``'s copy of the keys is dropped.

    Any list of keys will do.  Null keys match each other, as they form one group in
    an aggregate.  With no keys both tables hold one series, and each row of ``left``
    meets the rows of ``right``, which is then one row per series in most uses.
    """
    named = {k: f"_right_{k}" for k in keys}
    same = reduce(lambda a, b: a & b, (left[k].eqNullSafe(F.col(n)) for k, n in named.items()), F.lit(True))
    return left.join(right.withColumnsRenamed(named), same, how).drop(*named.values())


def series_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_position(df: DataFrame, keys: Sequence[str] = ("meter_id",), name: str = "position") -> DataFrame:
    """Number each series' rows from 0 in date order and add the series length ``_n``."""
    keys = list(keys)
    w = series_window(keys)
    return (df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def split_label(position, n, train: float = 0.70, val: float = 0.15):
    """'train' / 'val' / 'test' for a row position; cuts int(n*0.70), int(n*0.85) in doubles."""
    n = n.cast("double")
    cut_train = F.floor(n * F.lit(train)).cast("int")
    # round: 0.70 + 0.15 is 0.8499999999999999 in binary floating point.
    cut_val = F.floor(n * F.lit(round(train + val, 12))).cast("int")
    return (F.when(position < cut_train, "train")
            .when(position < cut_val, "val")
            .otherwise("test"))


def naive_scorecard(daily: DataFrame, keys: Sequence[str] = ("meter_id",), value: str = "electricity_total",
                    test_from: float = 0.85, warmup: int = 28, period: int = 7) -> DataFrame:
    """Persistence and same-weekday-last-week forecasts of a daily value, scored per
    series on its hold-out tail.

    Rows with a null value are left out; the tail starts at int(n*test_from)
    and its first ``warmup`` rows are not scored.
    """
    from voltframe.functions.stats import forecast_metrics

    keys = list(keys)
    w = series_window(keys)
    s = with_position(daily.filter(F.col(value).isNotNull()).select(*keys, "date", F.col(value).alias("truth")), keys)
    test_start = F.floor(F.col("_n").cast("double") * F.lit(test_from)).cast("int")
    s = (s.withColumn("persistence", F.lag("truth", 1).over(w))
         .withColumn("weekly_naive", F.lag("truth", period).over(w))
         .filter(F.col("position") >= test_start + warmup))
    long = s.select(*keys, "truth", F.explode(F.array(
        F.struct(F.lit("persistence").alias("model"), F.col("persistence").alias("pred")),
        F.struct(F.lit("weekly_naive").alias("model"), F.col("weekly_naive").alias("pred")),
    )).alias("_m")).select(*keys, "_m.model", "truth", "_m.pred")
    return long.groupBy(*keys, "model").agg(*forecast_metrics())
