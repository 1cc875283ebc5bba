"""Helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True unless the vector is null or holds a null, NaN or infinite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """The rows whose vector has the most common length (the longer of two as common), that length and their number."""
    most = (rows.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.desc("length")).first())
    length, n = (most["length"], most["n"]) if most else (0, 0)
    return rows.filter(F.size(vector) == length), length, n


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back, so that later steps do not compute them again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def one_row_per_id(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``key`` and ``values``; of several rows with one key the one with the smallest values, none for a null key."""
    return (rows.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct(*values)).alias("__least")).select(key, *(f"__least.{v}" for v in values)))


def to_matrix(column, kind=np.float64) -> np.ndarray:
    """An Arrow column of equally long lists as one NumPy row per list."""
    import pyarrow as pa

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(column) else 0).astype(kind, copy=False)


def sum_over_rows(rows: DataFrame, vector: str, figures: Callable[[np.ndarray], np.ndarray], cells: int,
                  kind: str = "double") -> np.ndarray:
    """``figures`` summed over all vectors.

    ``figures`` turns a batch of vectors into ``cells`` sums.  Each task adds up
    its own batches, Spark adds up the tasks cell by cell, and the driver gets
    one number per cell, however many rows there are.
    """
    import pyarrow as pa

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = figures(to_matrix(batch.column(0), np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells, dtype=np.int32)), pa.array(total)],
                                             names=["cell", "value"])

    sums = rows.select(vector).mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value"))
    out = np.zeros(cells, np.int64 if kind == "long" else np.float64)
    for cell, value in sums.collect():
        out[cell] = value
    return out
