"""Nearest neighbours of many queries through learned partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.blockwise import compare_in_blocks
from voltframe.llm.learned_partitions import Router, fit_partitions
from voltframe.llm.vectors import is_finite_vector, of_common_length, one_row_per_id, stored, to_matrix
from voltframe.session import new_run_dir

# Rows on which partitions and classifier are fitted; all rows are indexed.
SAMPLE_ROWS = 10_000
# The index has about one part for this many rows, within the limits that the
# sample can tell apart.
ROWS_PER_PART = 2_000
MOST_PARTS = 256
BLOCK_QUERIES = 4_096
BLOCK_ROWS = 16_384


def nearest_rows(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance, without the query's own id.

    Partitions are fitted on a sample of up to ``SAMPLE_ROWS`` rows; every row is
    then filed under its likeliest part.  A query visits as many parts as held-out
    vectors needed to find the share ``recall`` of their neighbours, and distances
    there are exact.  Columns: ``query_id``, ``rank`` (from 1, ties to the smaller
    id), the row's ``key`` and ``score`` (the distance).

    Vectors that are null, zero or hold null or non-finite entries take no part,
    nor do null ids and vectors of another length than the most common one.  Of
    several rows with one id the one with the smallest vector counts.  Fewer than
    ``k`` other rows are all returned.  Other columns are ignored.
    """
    root = new_run_dir(rows.sparkSession, "neighbours")

    def usable(df: DataFrame) -> DataFrame:
        good = is_finite_vector(F.col(f"`{vector}`")) & F.exists(f"`{vector}`", lambda c: c != 0)
        return df.filter(good).select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v"))

    found, size, n = of_common_length(usable(rows), "v")
    sample = found.orderBy(F.xxhash64("id", "v"), "id").limit(SAMPLE_ROWS).select("v").toArrow()
    parts = 2 ** (max(1, min(n // ROWS_PER_PART, MOST_PARTS)).bit_length() - 1)
    router, visits = fit_partitions(to_matrix(sample["v"]), parts, recall)

    # Of equal vectors only the smallest ids can be among the nearest.
    copies = Window.partitionBy("v").orderBy("id")
    distinct = (one_row_per_id(found, "id", ["v"]).withColumn("copy", F.row_number().over(copies))
                .filter(F.col("copy") <= k + 1))
    filed = stored(_with_parts(distinct, router, 1), f"{root}/rows")
    asked = one_row_per_id(usable(queries).filter(F.size("v") == size), "id", ["v"])
    sent = stored(_with_parts(asked, router, visits), f"{root}/queries")

    def compare(queries, rows):
        return _nearest_in_block(queries, rows, k)

    near = compare_in_blocks(sent, filed, "part", compare, "query_id long, id long, score double",
                             BLOCK_QUERIES, BLOCK_ROWS, few_groups=True)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _with_parts(rows: DataFrame, router: Router, most: int) -> DataFrame:
    """Each row once for each of its ``most`` likeliest parts, in the column ``part``."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            scores = router.scores(to_matrix(batch.column(1)))
            best = np.argsort(-scores, axis=1, kind="stable")[:, :most].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(best), pa.list_(pa.int32()))],
                                             names=["id", "v", "parts"])

    kind = rows.schema["v"].dataType.simpleString()
    routed = rows.select("id", "v").mapInArrow(run, f"id long, v {kind}, parts array<int>")
    return routed.select("id", "v", F.explode("parts").alias("part"))


def _nearest_in_block(queries, rows, k: int):
    """The ``k`` nearest rows of each query, with all that tie by rounding checked on exact distances."""
    import pyarrow as pa

    ids = rows["id"].to_numpy()
    order = np.argsort(ids)
    ids, x = ids[order], to_matrix(rows["v"])[order] if len(ids) else np.zeros((0, 0))
    asked = queries["id"].to_numpy()
    out = [], [], []
    if len(ids) and len(asked):
        a, squares = to_matrix(queries["v"]), (x ** 2).sum(axis=1)
        for start in range(0, len(a), 256):
            some = a[start:start + 256]
            own = (some ** 2).sum(axis=1)
            far = squares + own[:, None] - 2 * some @ x.T
            far[asked[start:start + 256, None] == ids] = np.inf
            last = np.partition(far, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for i, line in enumerate(far):
                doubt = 1e-12 * (own[i] + squares.max())
                close = np.flatnonzero((line <= last[i] + doubt) & (line < np.inf))
                exact = np.sqrt(((x[close] - some[i]) ** 2).sum(axis=1))
                best = np.argsort(exact, kind="stable")[:k]
                out[0].append(np.full(len(best), asked[start + i]))
                out[1].append(ids[close[best]])
                out[2].append(exact[best])
    parts = [np.concatenate(c) if c else [] for c in out]
    return pa.table({"query_id": pa.array(parts[0], pa.int64()), "id": pa.array(parts[1], pa.int64()),
                     "score": pa.array(parts[2], pa.float64())})
