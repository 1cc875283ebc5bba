"""Comparing a stated set of queries with many rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_blocks(queries: DataFrame, rows: DataFrame, group: str, compare: Callable, schema: str,
                      most_queries: int, most_rows: int, few_groups: bool = False) -> DataFrame:
    """``compare(queries, rows)`` for all pairs of blocks within each group, on Arrow tables.

    Both sides have the column ``group`` and are cut into blocks of about
    ``most_queries`` and ``most_rows`` by a hash of the row, so that no task
    holds more than a block of each, however large one group is.  A row is sent
    once per block of the other side.  Groups that one side lacks give nothing.
    Both sides are read twice: pass stored tables.  With ``few_groups``, a promise
    that the groups are at most thousands, their sizes are broadcast.
    """
    sizes = (queries.groupBy(group).agg(F.count("*").alias("asked"))
             .join(rows.groupBy(group).agg(F.count("*").alias("there")), group)
             .select(F.col(group).alias("__group"),
                     F.ceil(F.col("asked") / most_queries).cast("int").alias("__asked"),
                     F.ceil(F.col("there") / most_rows).cast("int").alias("__there")))

    if few_groups:
        sizes = F.broadcast(sizes)

    def dealt(side: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        mixed = F.pmod(F.xxhash64(*side.columns), F.col(own)).cast("int")
        return (side.join(sizes, side[group] == sizes["__group"])
                .withColumn(names[0], mixed)
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .drop("__group", "__asked", "__there"))

    left = dealt(queries, "__asked", "__there", ("__query_block", "__row_block"))
    right = dealt(rows, "__there", "__asked", ("__row_block", "__query_block"))
    keys = [group, "__query_block", "__row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
