"""SimHash fingerprints of word shingles, and groups of fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows
from voltframe.llm.components import connected_components
from voltframe.session import shared_dir

FINGERPRINT_BITS = 64
# Shingles of a text whose bits are summed together, which bounds memory on long texts.
HASHES_AT_ONCE = 65_536


def shingle_hashes(text: str, words_each: int) -> Iterator[int]:
    """XXH64 (seed 42) of each run of ``words_each`` words, A-Z in lower case; a shorter text is one run."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if words:
        for i in range(max(len(words) - words_each, 0) + 1):
            yield xxh64_intdigest(b" ".join(words[i:i + words_each]), 42)


def simhash(text: str, words_each: int) -> int:
    """The fingerprint as a signed 64-bit integer: each bit is the majority of the shingle hashes' bits."""
    hashes, total, ones = shingle_hashes(text, words_each), 0, np.zeros(FINGERPRINT_BITS, np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        total += len(some)
        ones += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def hex_fingerprint(fingerprint: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def covering_masks(radius: int, bits: list[int]) -> list[int]:
    """Bit masks of which one spares any ``radius`` of the ``bits``.

    Each bit gets a nonzero vector of radius + 1 bits, and the mask of a nonzero
    vector v holds the bits whose vector has an odd product with v.  For any
    ``radius`` bits some v is orthogonal to all of their vectors, so two
    fingerprints that differ in these bits only agree on the mask of v.  Each
    mask holds about half of the bits.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(fingerprints: DataFrame, radius: int, largest: int) -> DataFrame:
    """``bucket`` and ``fingerprint``: any two fingerprints within ``radius`` share a bucket.

    A bucket of more than ``largest`` fingerprints is divided again by masks over
    the bits its own mask leaves free, so no pair is lost; about 16 bits are then
    free, which bounds a bucket's size however many fingerprints there are.
    """
    masks = covering_masks(radius, list(range(FINGERPRINT_BITS)))
    finer = []
    for mask in masks:
        free = [b for b in range(FINGERPRINT_BITS) if not mask >> b & 1]
        finer.append([_signed(mask | sub) for sub in covering_masks(radius, free)])
    table = F.posexplode(F.lit([_signed(m) for m in masks])).alias("table", "mask")
    spread = fingerprints.select("fingerprint", table).select(
        "fingerprint", "table", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    crowded = spread.groupBy("bucket").count().filter(F.col("count") > largest).select("bucket")
    divided = (spread.join(crowded, "bucket", "left_semi")
               .withColumn("mask", F.explode(F.element_at(F.lit(finer), F.col("table") + 1)))
               .select("fingerprint", F.xxhash64("table", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
                       .alias("bucket")))
    return spread.join(crowded, "bucket", "left_anti").select("fingerprint", "bucket").unionByName(divided)


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between positions of ``values`` that connect all values reachable by steps of ``radius`` bits or fewer."""
    values = values.view(np.uint64)  # of signed numbers, the bits of the absolute value would be counted
    links, left = [], np.arange(len(values))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= radius
            if near.any():
                found = left[near].tolist()
                links += [(at, other) for other in found]
                reached += found
                left = left[~near]
    return links


def near_links(fingerprints: DataFrame, radius: int, largest_bucket: int = 10_000) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints within ``radius`` bits, directly or by steps.

    Within a bucket only a spanning set of links is made, never all pairs.
    """
    def link(batches):
        import pyarrow as pa

        rest_bucket, rest_values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):  # the last turn handles what is left
            if batch is not None:
                rest_bucket = np.concatenate([rest_bucket, batch.column(0).to_numpy()])
                rest_values = np.concatenate([rest_values, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.diff(rest_bucket, prepend=~rest_bucket[:1])) if len(rest_bucket) else []
            ends = [*starts[1:], len(rest_bucket)]
            done = len(starts) if batch is None else max(0, len(starts) - 1)
            a, b = [], []
            for i in range(done):
                if ends[i] - starts[i] > 1:
                    values = rest_values[starts[i]:ends[i]]
                    for x, y in spanning_links(values, radius):
                        a.append(values[x])
                        b.append(values[y])
            cut = starts[done] if done < len(starts) else len(rest_bucket)
            rest_bucket, rest_values = rest_bucket[cut:], rest_values[cut:]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (_buckets(fingerprints, radius, largest_bucket).select("bucket", "fingerprint")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str, shingle_words: int, radius: int) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints that differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Null and empty texts have fingerprint zero.  Null ids count only
    where no other id is in the component.  Equal fingerprints are one node, so
    groups of copies of any size add no links.
    """
    shared_dir(docs.sparkSession)
    marked = map_rows(docs, [F.coalesce("text", F.lit(""))], "fingerprint long",
                      lambda: lambda texts: ([simhash(t, shingle_words) for t in texts],), keep=[id_column]).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least")).checkpoint()
    roots = connected_components(near_links(nodes.select("fingerprint"), radius))
    placed = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    components = placed.join(least, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(
        id_column, hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The documents with the smallest ``doc_id`` of each group of near duplicates, all columns kept.

    Of different texts that share an id, a hash of the text decides.  A row without
    an id goes by a number made from its text, which is larger than any real id, so
    it stays only where no other row of its group has one.
    """
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("__key", F.struct(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("id"),
                                              F.xxhash64("text").alias("text")))
    groups = near_duplicates(keyed, "__key", shingle_words, radius)
    first = groups.filter("__key = component_id").select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)
