"""Hard negatives: rows of another label that are almost as near to an anchor as its positives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.blockwise import compare_in_blocks
from voltframe.llm.hilbert import curve_keys
from voltframe.llm.vectors import is_finite_vector, of_common_length, one_row_per_id, stored, sum_over_rows, to_matrix
from voltframe.session import new_run_dir

BLOCK_ROWS = 2_048
CURVE_BITS = 4
# Anchors and blocks whose bounds are computed together.
BLOCK_ANCHORS = 4_096
BLOCK_ZONES = 1_024


def mined_negatives(rows: DataFrame, anchors: DataFrame, key: str, label: str, vector: str, steps: int,
                    positives: int, negatives: int, lowest_percent: int, highest_percent: int) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels in a window.

    Entries become whole numbers, ``floor(steps * entry)``; a score is an inner
    product with the anchor, exact as long as it fits 63 bits.  An anchor's
    positives are the ``positives`` best other rows of its label.  A negative's
    score lies between ``lowest_percent`` and ``highest_percent`` of the
    positive's.  Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the
    smaller id.

    The rows are stored in blocks along a Hilbert curve, label by label.  The
    smallest and largest entry of each block per dimension bound every score in
    it, and an anchor reads only the blocks whose bounds meet its windows.

    Rows with a null id, label or vector, with null or non-finite entries or with
    another length than the most common one take no part.  Of several rows with
    one id the one with the smallest label and vector counts, and anchors are
    found among the rows by their id alone.  Positives with too few negatives
    return those there are.  Other columns are ignored.
    """
    good = rows.filter(is_finite_vector(F.col(f"`{vector}`")) & F.col(f"`{label}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
        F.transform(f"`{vector}`", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"))
    good, size, _ = of_common_length(good, "x")
    root = new_run_dir(rows.sparkSession, "negatives")
    blocks = stored(_in_blocks(good, size), f"{root}/blocks")
    zones = stored(_zones(blocks), f"{root}/zones")
    chosen = anchors.select(F.col(f"`{key}`").cast("long").alias("id")).distinct()
    asked = blocks.join(chosen, "id", "left_semi").select("id", "label", "x")

    def best_positives(queries, found):
        return _positives_in_block(queries, found, positives)

    # No window yet: any score may be among the best, so the label and the
    # scores that other blocks are sure to hold decide what is read.
    first = asked.withColumn("windows", F.array().cast("array<struct<id:bigint,score:bigint,low:bigint,high:bigint>>"))
    first = stored(_blocks_to_read(first, zones, positives), f"{root}/positives")
    near = compare_in_blocks(first, blocks, "block", best_positives,
                             "anchor long, id long, score long", BLOCK_ANCHORS, BLOCK_ROWS)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    # low and high are the whole scores in lowest_percent .. highest_percent of the positive's.
    windows = (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
               .withColumn("low", F.expr(f"-((-{lowest_percent} * score - pmod(-{lowest_percent} * score, 100)) div 100)"))
               .withColumn("high", F.expr(f"({highest_percent} * score - pmod({highest_percent} * score, 100)) div 100"))
               .filter("low <= high")
               .groupBy("anchor").agg(F.collect_list(F.struct("id", "score", "low", "high")).alias("windows")))
    windowed = stored(asked.join(windows, asked["id"] == windows["anchor"]).drop("anchor"), f"{root}/windows")

    def best_negatives(queries, found):
        return _negatives_in_block(queries, found, negatives)

    windowed = stored(_blocks_to_read(windowed, zones, positives), f"{root}/negatives")
    far = compare_in_blocks(windowed, blocks, "block", best_negatives,
                            "anchor_id long, positive_id long, negative_id long, positive_score long, "
                            "negative_score long", BLOCK_ANCHORS, BLOCK_ROWS)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """One row per id with the number of its ``block``, in the order of label, curve and id."""
    import pyarrow as pa

    moments = sum_over_rows(rows, "x", lambda m: np.concatenate([m.sum(axis=0), (m.astype(float) ** 2).sum(axis=0),
                                                                 [len(m)]]), 2 * size + 1)
    n = max(moments[-1], 1)
    mean = moments[:size] / n
    spread = np.sqrt(np.maximum(moments[size:-1] / n - mean ** 2, 0))
    widest = np.argsort(-spread, kind="stable")  # the first dimensions decide most about the order
    cell = np.maximum(spread, 1e-9)[widest] * 4 / 2 ** CURVE_BITS

    def run(batches):
        for batch in batches:
            x = to_matrix(batch.column(2))[:, widest]
            cells = np.clip(np.floor((x - mean[widest]) / cell) + 2 ** (CURVE_BITS - 1), 0, 2 ** CURVE_BITS - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(cells, CURVE_BITS), pa.binary())],
                                             names=["id", "label", "x", "place"])

    kind = rows.schema["label"].dataType.simpleString()
    placed = one_row_per_id(rows, "id", ["label", "x"]).mapInArrow(run, f"id long, label {kind}, x array<long>, place binary")
    order = ["label", "place", "id"]
    # Ids that rise by one within each written task, cut every BLOCK_ROWS rows.
    number = F.monotonically_increasing_id()
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("block", F.shiftright(number, 33) * 2 ** 33 + F.floor(number % 2 ** 33 / BLOCK_ROWS))
            .drop("place"))


def _zones(blocks: DataFrame) -> DataFrame:
    """Per block the smallest and largest label and entry of each dimension, and the number of rows."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            block, x = batch.column(0).to_numpy(), to_matrix(batch.column(2), np.int64)
            starts = np.flatnonzero(np.diff(block, prepend=block[:1] - 1))
            if len(starts):
                ends = np.append(starts[1:], len(block))
                labels = [batch.column(1).slice(a, b - a) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block[starts]), pa.array([min(v.to_pylist()) for v in labels], batch.column(1).type),
                    pa.array([max(v.to_pylist()) for v in labels], batch.column(1).type), pa.array(ends - starts),
                    pa.array(list(np.minimum.reduceat(x, starts)), pa.list_(pa.int64())),
                    pa.array(list(np.maximum.reduceat(x, starts)), pa.list_(pa.int64()))],
                    names=["block", "first", "last", "n", "low", "high"])

    kind = blocks.schema["label"].dataType.simpleString()
    schema = f"block long, first {kind}, last {kind}, n long, low array<long>, high array<long>"

    def merged(column, pick):
        lists = F.collect_list(column)
        return F.aggregate(lists, F.get(lists, F.lit(0)), lambda a, b: F.zip_with(a, b, lambda v, w: pick(v, w))).alias(column)

    # A block lies in one or two batches, so few partial rows meet here.
    return (blocks.select("block", "label", "x").mapInArrow(run, schema).groupBy("block")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
                 merged("low", F.least), merged("high", F.greatest)))


def _blocks_to_read(anchors: DataFrame, zones: DataFrame, positives: int) -> DataFrame:
    """Each anchor once for every ``block`` that its windows, or without windows its positives, may need."""
    import pyarrow as pa

    def choose(queries, found):
        a, low, high = (to_matrix(c) for c in (queries["x"], found["low"], found["high"]))
        up, down = np.maximum(a, 0), np.minimum(a, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        first, last, own = (np.array(c.to_pylist(), object) for c in (found["first"], found["last"], queries["label"]))
        pure = (first == last)[None, :] & (own[:, None] == first[None, :])
        windows, n = queries["windows"].to_pylist(), found["n"].to_numpy()
        places = []
        for i, some in enumerate(windows):
            if some:
                meets = np.zeros(len(n), bool)
                for w in some:
                    meets |= (most[i] >= w["low"]) & (least[i] <= w["high"])
                places.append(np.flatnonzero(meets & ~pure[i]))
            else:
                sure = np.flatnonzero(pure[i])
                sure = sure[np.argsort(-least[i, sure], kind="stable")]
                enough = np.flatnonzero(np.cumsum(n[sure]) > positives)  # one of the rows is the anchor
                floor = least[i, sure[enough[0]]] if len(enough) else -np.inf
                places.append(np.flatnonzero((first <= own[i]) & (last >= own[i]) & (most[i] >= floor)))
        which = np.repeat(np.arange(len(a)), [len(p) for p in places])
        read = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)
        picked = queries.select(["id", "label", "x", "windows"]).take(pa.array(which))
        return picked.append_column("block", found["block"].take(pa.array(read)).cast(pa.int64()))

    schema = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes) + ", block long"
    return compare_in_blocks(anchors.withColumn("all", F.lit(1)), zones.withColumn("all", F.lit(1)), "all", choose,
                             schema, BLOCK_ANCHORS, BLOCK_ZONES)


def _scored(queries, found):
    """Ids, labels and vectors of a block by id, and a function that gives the scores of some anchors."""
    ids = found["id"].to_numpy()
    order = np.argsort(ids)
    x = to_matrix(found["x"], np.int64)[order]
    a = to_matrix(queries["x"], np.int64)
    labels = np.array(found["label"].to_pylist(), object)[order]
    # Sums below 2**53 are exact in floating point, which multiplies faster.
    exact = x.shape[1] * float(np.abs(x).max(initial=0)) * float(np.abs(a).max(initial=0)) < 2 ** 53
    wide, asked = (x.astype(float), a.astype(float)) if exact else (x, a)
    return ids[order], labels, lambda start, end: (asked[start:end] @ wide.T).astype(np.int64)


def _positives_in_block(queries, found, most: int):
    import pyarrow as pa

    ids, labels, scores = _scored(queries, found)
    anchors, own = queries["id"].to_numpy(), queries["label"].to_pylist()
    same = {label: np.flatnonzero(labels == label) for label in set(own)}
    out = [np.zeros((0, 3), np.int64)]
    for start in range(0, len(anchors), 256):
        for i, line in enumerate(scores(start, start + 256), start):
            places = same[own[i]]
            places = places[ids[places] != anchors[i]]
            best = places[np.argsort(-line[places], kind="stable")[:most]]
            out.append(np.column_stack([np.full(len(best), anchors[i]), ids[best], line[best]]))
    rows = np.concatenate(out)
    return pa.table({name: pa.array(rows[:, i]) for i, name in enumerate(["anchor", "id", "score"])})


def _negatives_in_block(queries, found, most: int):
    import pyarrow as pa

    ids, labels, scores = _scored(queries, found)
    anchors, own, windows = queries["id"].to_numpy(), queries["label"].to_pylist(), queries["windows"].to_pylist()
    other = {label: labels != label for label in set(own)}
    out = [np.zeros((0, 5), np.int64)]
    for start in range(0, len(anchors), 256):
        for i, line in enumerate(scores(start, start + 256), start):
            lowest = min(w["low"] for w in windows[i])
            places = np.flatnonzero((line >= lowest) & other[own[i]])
            places = places[np.argsort(-line[places], kind="stable")]
            falling = -line[places]
            for w in windows[i]:
                begin = np.searchsorted(falling, -w["high"])
                best = places[begin:begin + most]
                best = best[line[best] >= w["low"]]
                rows = np.empty((len(best), 5), np.int64)
                rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 3], rows[:, 4] = anchors[i], w["id"], ids[best], w["score"], line[best]
                out.append(rows)
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    rows = np.concatenate(out)
    return pa.table({name: pa.array(rows[:, i]) for i, name in enumerate(names)})
