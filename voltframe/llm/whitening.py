"""Whitening of embeddings along their leading principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.spectrum import leading_eigenpairs
from voltframe.llm.vectors import is_finite_vector, of_common_length, stored, sum_over_rows, to_matrix
from voltframe.session import new_run_dir


def whitened_embeddings(rows: DataFrame, key: str, vector: str, components: int, steps: int) -> DataFrame:
    """Each vector along the leading components, scaled to unit variance: one row per vector and component.

    Entries become whole numbers, ``floor(steps * entry)``.  Mean, covariance and
    components come from each distinct vector once, so copies carry no weight.
    Columns: ``key``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance to the mean times n², exact, decimal),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (largest entry by which the whitened covariance misses the identity).

    Vectors that are null or hold null or non-finite entries are left out, as are
    those of another length than the most common one.  Components without
    variance are left out: equal vectors alone, or no vectors, give no rows.
    Repeated rows are returned as often as they come; other columns are ignored.
    """
    whole = rows.filter(is_finite_vector(F.col(f"`{vector}`"))).select(
        F.col(f"`{key}`").alias("id"),
        F.transform(f"`{vector}`", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"))
    whole, size, _ = of_common_length(whole, "x")

    # The distinct vectors are read three times, so they are stored once.
    fit = stored(whole.select("x").distinct(), f"{new_run_dir(rows.sparkSession, 'whitening')}/distinct")

    count_and_sums = sum_over_rows(fit, "x", lambda m: np.append(m.sum(axis=0), len(m)), size + 1, "long")
    sums, n = count_and_sums[:size], int(count_and_sums[size])
    mean = sums / max(n, 1)

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return (centred.T @ centred).ravel()

    covariance = sum_over_rows(fit, "x", products, size * size).reshape(size, size) / max(n, 1)
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    kept = len(values)
    scaled = vectors / np.sqrt(values)

    def whitened_products(m: np.ndarray) -> np.ndarray:
        along = (m - mean) @ scaled
        return (along.T @ along).ravel()

    error = 0.0
    if kept:
        after = sum_over_rows(fit, "x", whitened_products, kept * kept).reshape(kept, kept) / n
        error = float(np.abs(after - np.eye(kept)).max())
    shares = (values / np.trace(covariance)).tolist() if kept else []

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            m = to_matrix(batch.column(1), np.int64)
            along = pa.array(list((m - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _deviations(m, sums, n), along],
                                             names=["id", "deviation", "along"])

    id_type = whole.schema["id"].dataType.simpleString()
    along = whole.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), along array<double>")
    return (along.select("id", "deviation", F.posexplode("along").alias("place", "whitened"))
            .select(F.col("id").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def _deviations(m: np.ndarray, sums: np.ndarray, n: int):
    """Sum over the entries of (n * x - sum)², exact, for each row of ``m``."""
    import pyarrow as pa

    largest = n * max(abs(int(m.min())), abs(int(m.max()))) + int(np.abs(sums).max()) if m.size else 0
    if largest ** 2 * m.shape[1] < 2 ** 63:
        return pa.array(((n * m - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    wide = (n * m.astype(object) - sums.astype(object)) ** 2
    return pa.array([int(v) for v in wide.sum(axis=1)], pa.decimal128(38, 0))
