"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is cut into at most this many chunks; a group of a hundred billion
# rows still leaves chunks that a task can stream through.
CHUNKS = 4096


def shuffled_chunk(*columns: Column) -> Column:
    """A chunk number from a hash of the columns: neighbours in the source end up far apart."""
    return F.pmod(F.xxhash64(*columns), F.lit(CHUNKS)).cast("int")


def with_running_total(df: DataFrame, group: list[str], chunk: str, order: list[Column], value: Column,
                       name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows of a group are ordered by ``chunk`` and then ``order``.  Chunks are
    summed first (with partial aggregation), so only these sums meet per
    group, and each chunk is ordered in a task of its own.  ``df`` is read
    twice: pass a stored table.  Nulls in ``group`` form a group.
    """
    sums = df.groupBy(*group, chunk).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, chunk]
    before = sums.select(*(F.col(k).alias(f"__{k}") for k in keys),
                         F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("__inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    return (inside.join(before, same).withColumn(name, F.col("__before") + F.col("__inside"))
            .drop("__before", "__inside", *(f"__{k}" for k in keys)))
