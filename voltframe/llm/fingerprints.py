"""Quartile digests of byte triplets, and how alike two digests are."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows
from voltframe.session import shared_dir

BUCKETS = 256
# A triplet is a byte and those so many places after it: far enough apart to
# reach into the next word, which tells texts of one language apart.
SPACING = (3, 7)
# A bucket two or three quartiles apart tells more than two that are one apart.
CODE_DIFFERENCES = np.array([0, 1, 3, 6], dtype=np.int64)
# Differences of this average per bucket, and beyond, are called unlike.
MOST_DIFFERENCE = 3.0
LENGTH_STEPS = 8  # per doubling of the length
MOST_LENGTH_DIFFERENCE = 0.1


def bucket_counts(text: bytes) -> np.ndarray:
    """How many triplets of the text hash into each bucket; zero bytes follow the last one."""
    b = np.frombuffer(text + bytes(SPACING[-1]), dtype=np.uint8).astype(np.uint32)
    near, far = SPACING
    triplets = (b[:-far] | b[near:near - far] << np.uint32(8) | b[far:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    triplets = (triplets ^ triplets >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    return np.bincount(triplets >> np.uint32(24), minlength=BUCKETS)


def digest(text: bytes) -> np.ndarray:
    """The length code, then each bucket's quartile (0 to 3) among the text's bucket counts."""
    counts = bucket_counts(text)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1)
    return np.concatenate([[min(255, round(LENGTH_STEPS * math.log2(1 + len(text))))], codes])


def to_hex(code: np.ndarray) -> str:
    """Two hex digits for the length, then two buckets a digit."""
    quads = code[1:].reshape(-1, 4)
    packed = quads[:, 0] << 6 | quads[:, 1] << 4 | quads[:, 2] << 2 | quads[:, 3]
    return bytes([int(code[0]), *packed.tolist()]).hex()


def from_hex(fingerprint: str) -> np.ndarray:
    """The digest that ``to_hex`` wrote."""
    raw = np.frombuffer(bytes.fromhex(fingerprint), dtype=np.uint8).astype(np.int64)
    return np.concatenate([raw[:1], (raw[1:, None] >> np.array([6, 4, 2, 0]) & 3).ravel()])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, falling with the bounded difference of quartiles and lengths to 0."""
    quartiles = CODE_DIFFERENCES[np.abs(a[1:] - b[1:])].mean() / MOST_DIFFERENCE
    lengths = min(1.0, abs(int(a[0]) - int(b[0])) / (8 * LENGTH_STEPS)) * MOST_LENGTH_DIFFERENCE
    return max(0.0, 1.0 - quartiles * (1 - MOST_LENGTH_DIFFERENCE) - lengths)


def half_replaced(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(text: str, following: str, own: np.ndarray, next_: np.ndarray) -> tuple:
    edited = half_replaced(text, following).encode("utf-8", "replace")
    changed = digest(edited)
    return (len(text), hashlib.sha256(edited).hexdigest(), to_hex(own), to_hex(changed),
            likeness(own, changed), likeness(own, next_))


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_robustness(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of another document.

    Documents are taken in descending ``doc_id`` (null last; equal ids by a hash
    of their text), and the first follows the last.  The edited copy has its last
    half replaced by the start of the document that follows.  A null text is
    empty.  ``near_edited`` and ``near_next`` are the likeness (0 to 1) of the
    document's fingerprint to the copy's and to the following document's.

    Texts are shuffled once, by ranges of ids.  Each task streams through its
    range; only the first and last document of each range meet in a second step.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ranges = (texts.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()))
    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, {RESULT}, part int, edge string, text string"

    def compare(batches):
        import pyarrow as pa

        before = None
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns)):
                own = digest(text.encode("utf-8", "replace"))
                if before is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                else:
                    rows.append((before[0], *_compared(before[1], text, before[2], own), part, None, None))
                before = doc_id, text, own, part
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if before:
            last = (before[0], *[None] * 6, before[3], "last", before[1])
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(last, types)], names=names)

    fields = _arrow_fields(schema)
    names, types = [f.name for f in fields], [f.type for f in fields]
    compared = ranges.mapInArrow(compare, schema).checkpoint()

    edges = compared.filter("edge IS NOT NULL")
    parts = [r["part"] for r in edges.filter("edge = 'first'").select("part").orderBy("part").collect()]
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    pairs = (edges.filter("edge = 'last'").select("doc_id", "text", "part").join(following, "part")
             .join(edges.filter("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next")),
                   "next_part"))

    def compare_pairs(own: list[str], next_: list[str]):
        rows = [_compared(a, b, digest(a.encode("utf-8", "replace")), digest(b.encode("utf-8", "replace")))
                for a, b in zip(own, next_)]
        return list(zip(*rows)) or [[]] * 6

    joined = map_rows(pairs, [F.col("text"), F.col("next")], RESULT, lambda: compare_pairs, keep=["doc_id"])
    return compared.filter("edge IS NULL").drop("part", "edge", "text").unionByName(joined)


def _arrow_fields(schema: str) -> list:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return list(to_arrow_schema(StructType.fromDDL(schema)))
