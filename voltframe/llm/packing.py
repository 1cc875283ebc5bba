"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows
from voltframe.llm.running import shuffled_chunk, with_running_total
from voltframe.llm.tokenizers import byte_encoder
from voltframe.session import shared_dir

PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but for the first, which takes the remainder."""
    first = n % capacity or capacity
    return [first] + [capacity] * ((n - first) // capacity)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document: place, length and CRC-32 of its ids.

    ``tokenizer`` holds the text of a byte-level tokenizer file.  ``end_id``
    follows each document's ids, so an empty or null text is one token.  The ids
    themselves stay in the task.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start_task():
        encode = byte_encoder(shipped.value)

        def pieces(text: str) -> list[dict]:
            ids = np.append(encode(text), end_id).astype("<u4")
            out, start = [], 0
            for i, length in enumerate(cut_lengths(len(ids), capacity)):
                out.append({"piece": i, "start": start, "length": length,
                            "ids_crc32": zlib.crc32(ids[start:start + length].tobytes())})
                start += length
            return out

        return lambda texts: ([pieces(t) for t in texts],)

    cut = map_rows(docs, [F.coalesce("text", F.lit(""))], f"pieces {PIECES}", start_task, keep=["doc_id"])
    return cut.select("doc_id", F.inline("pieces"))


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of (length, count) items, longest first, with the largest sum up to ``room``.

    ``reach`` has bit s set if some combination sums to s.  Counts are taken in
    powers of two; the search ends when the room can be filled exactly.
    """
    reach, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length, count in available:
        count, lot = min(count, room // length), 1
        while count and not reach >> room & 1:
            lot = min(lot, count)
            steps.append((length, lot, reach))
            reach |= reach << (lot * length) & limit
            count -= lot
            lot *= 2
        if reach >> room & 1:
            break
    rest, chosen = reach.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + lot
            rest -= lot * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Minimum bin slack over a histogram of lengths.

    Each bin opens with the longest item left, and a subset-sum search finds what
    fills the rest best.  The same filling is used for as many bins as the counts
    allow, so the work depends on the number of lengths, not of items.  Entries:
    (length, first rank, ranks, items per bin, first bin, offset of the first in
    its bin), ranks counting items of one length.
    """
    left, used, entries, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            others = [(n, left[n] - (n == longest)) for n in sorted(left, reverse=True) if left[n] > (n == longest)]
            filling = fullest([x for x in others if x[0] <= capacity - longest], capacity - longest)
            filling[longest] = filling.get(longest, 0) + 1
            times, offset = min(left[n] // each for n, each in filling.items()), 0
            for length, each in sorted(filling.items(), reverse=True):
                entries.append((length, used[length], each * times, each, bins, offset))
                used[length] += each * times
                left[length] -= each * times
                offset += each * length
            bins += times
        del left[longest]
    return entries


def _placer(entries: list[tuple]) -> Callable:
    """Places for (length, rank) rows, by binary search among the entries of all lengths."""
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 6)

    def place(lengths: list[int], ranks: list[int]):
        wanted = np.array(lengths, np.int64), np.array(ranks, np.int64)
        # Entries are sorted by length and first rank, so they form one ascending line.
        span = max(int((table[:, 1] + table[:, 2]).max(initial=0)), int(wanted[1].max(initial=0))) + 1
        at = np.searchsorted(table[:, 0] * span + table[:, 1], wanted[0] * span + wanted[1], side="right") - 1
        length, first, _, each, bin_, offset = table[at].T
        nth = wanted[1] - first
        return bin_ + nth // each, offset + nth % each * length

    return place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows with ``doc_id``, ``piece`` and ``length``.

    Only the count of each length (at most ``capacity`` numbers) reaches the
    driver, which plans the sequences.  Pieces then take the places planned for
    their length by rank.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    entries = plan_bins(counts, capacity)
    ranked = with_running_total(
        pieces.withColumn("chunk", shuffled_chunk(F.col("doc_id"), F.col("piece"))), ["length"], "chunk",
        [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], F.lit(1), "rank")
    return map_rows(ranked, [F.col("length"), F.col("rank")], "sequence_id long, offset long",
                    lambda: _placer(entries), keep=pieces.columns)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every piece of every document and its place: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    Repeated rows are packed each on their own; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, end_id, capacity).checkpoint(), capacity)
