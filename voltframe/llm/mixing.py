"""Mixing text sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.running import shuffled_chunk, with_running_total
from voltframe.plans.storage import store
from voltframe.session import new_run_dir, shared_dir

BLOCK_WORDS = 2048
MOST_REPEATS = 3
# The unit interval is cut into this many cells to find a point's source by an equi-join.
CELLS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: its size and its target, in words.

    Sources in code-point order (null last) get ``weights`` in turn and share
    the total size by them.  No target exceeds ``most_repeats`` times its
    source's size; what is above goes to the other sources by weight.  The
    limit of that process is min(cap, level * weight) for one common level,
    found from running sums over the sources in order of cap / weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sources.withColumn("source_no", F.row_number().over(in_order))
              .withColumn("weight", F.element_at(F.lit(weights), (F.col("source_no") - 1) % len(weights) + 1))
              .withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    before = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = ranked.withColumn("level", level)
    # The first source that is not full at its own level sets the level for all.
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    return leveled.select("source", "source_no", "source_size",
                          F.least("cap", final["level"] * F.col("weight")).alias("target"))


def _golden_point(k: Column) -> Column:
    """k times the golden ratio, modulo 1, split so that doubles stay exact enough for any k."""
    step = 1 << 20
    high = (step * GOLDEN) % 1.0
    value = F.floor(k / step) * F.lit(high) + (k % step) * F.lit(GOLDEN)
    return value - F.floor(value)


def _schedule(targets: DataFrame, total: int, block_words: int) -> DataFrame:
    """Slots of the mix: ``position``, ``source_no`` and ``turn`` (the slot's rank within its source)."""
    spark = targets.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy())
    ends = targets.select("source_no", share.alias("high"))
    spans = (ends.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
             .filter("high > low")
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    n_slots = -(-total // block_words)
    slots = (spark.range(n_slots).withColumnRenamed("id", "position")
             .withColumn("point", _golden_point(F.col("position")))
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(spans, "cell").filter("point >= low AND point < high")
             .select("source_no", "position", F.floor(F.col("position") / 65536).alias("chunk")))
    return with_running_total(slots, ["source_no"], "chunk", [F.col("position")], F.lit(1), "turn").drop("chunk")


def mix_sources(sizes: DataFrame, weights: list[int], block_words: int = BLOCK_WORDS,
                most_repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The targets, and the mix as slices of documents in order of ``position``.

    ``sizes``: stored rows with ``row`` (unique), ``key`` (a hash of the document, which
    alone decides the order), ``source`` and ``size`` in words.  Each source's documents are laid out in hashed order and cut into
    blocks of ``block_words`` words, which documents may straddle.  Slot k of
    the mix belongs to the source into whose share of [0, 1) the k-th
    golden-ratio point falls, so every stretch of the mix is close to the target
    shares.  A source's slots take its blocks in turn, from the start again
    after the last, until its target is met to the word; a source that the
    schedule gave too few slots gets the rest at the end.

    Slices: ``position``, ``row``, ``turn``, ``from_word``, ``n_words``.
    Documents without words are in no slice; an empty table gives no slices.
    """
    # A stored table's size is known, so Spark can join it without moving the documents by source.
    targets = store(source_targets(sizes, weights, most_repeats), new_run_dir(sizes.sparkSession, "targets"))
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    numbered = (sizes.filter("size > 0").withColumnRenamed("source", "__source")
                .join(targets.select("source", "source_no"), F.col("__source").eqNullSafe(F.col("source")))
                .select("row", "key", "source_no", "size", shuffled_chunk(F.col("key"), F.lit(1)).alias("chunk")))
    placed = with_running_total(numbered, ["source_no"], "chunk", [F.xxhash64("key"), F.col("key"), F.col("row")],
                                F.col("size"), "at")
    pieces = (placed.withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))))
              .select("source_no", "block", "row", "at",
                      F.greatest(F.col("at"), F.col("block") * block_words).alias("low"),
                      F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words).alias("high")))
    needs = (targets.filter("source_size > 0")
             .withColumn("need", F.least(F.round("target"), F.col("source_size") * most_repeats).cast("long"))
             .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("n_turns", F.floor(F.col("need") / F.col("source_size")) * F.col("n_blocks")
                         + F.ceil((F.col("need") % F.col("source_size")) / block_words))
             .select("source_no", "source_size", "need", "n_blocks", "n_turns"))
    scheduled = _schedule(targets, total, block_words).checkpoint()
    given = scheduled.groupBy("source_no").agg(F.count("*").alias("given"))
    late = (needs.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
            .filter("given < n_turns")
            .select("source_no", F.explode(F.sequence("given", F.col("n_turns") - 1)).alias("turn"))
            .select("source_no", (F.lit(total) + F.col("turn")).alias("position"), "turn"))
    slots = (scheduled.select("source_no", "position", "turn").unionByName(late).join(needs, "source_no")
             .filter("turn < n_turns")
             .withColumn("block", F.col("turn") % F.col("n_blocks"))
             # Words of the source's layout that this pass over it may take.
             .withColumn("end", F.least(F.col("source_size"), F.col("need")
                                        - F.floor(F.col("turn") / F.col("n_blocks")) * F.col("source_size")))
             .select("source_no", "block", "position", "turn", "end"))
    slices = (slots.join(pieces, ["source_no", "block"]).filter("low < end")
              .select("position", "row", "turn", (F.col("low") - F.col("at")).alias("from_word"),
                      (F.least("high", "end") - F.col("low")).alias("n_words")))
    return targets, slices


def stored_sizes(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each document's ``row`` number, ``key``, source, size in words and the columns ``keep``, stored.

    Row numbers follow the files' splits, so they only tell equal documents apart.
    """
    shared_dir(docs.sparkSession)
    return docs.select(*keep, "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text", "source").alias("key"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()


def words_taken(docs: DataFrame, weights: list[int], block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document a mix by ``weights`` takes, repeats counted.

    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken``, in words.  Null texts have size 0; repeated rows and ids are
    documents of their own; a null source is a source.
    """
    sizes = stored_sizes(docs, ["doc_id"])
    targets, slices = mix_sources(sizes, weights, block_words)
    taken = slices.groupBy("row").agg(F.sum("n_words").alias("taken"))
    of_source = targets.select(F.col("source").alias("__source"), "source_size", "target")
    return (sizes.join(of_source, F.col("source").eqNullSafe(F.col("__source"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[int], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: each as often as it is taken whole, and once more for a part.

    Columns are those of ``docs``; ``n_chars`` follows the text where it exists.
    A part is the text from its first word to the last word taken, white space
    inside kept.  Documents of which nothing is taken are absent, those without
    words too.
    """
    shared_dir(docs.sparkSession)
    columns = docs.columns
    sizes = docs.withColumn("__key", F.xxhash64("doc_id", "text", "source"))
    sizes = (sizes.select("__key", "source", word_count(F.col("text")).alias("size")).groupBy("__key")
             .agg(F.first("source").alias("source"), F.max("size").alias("each"), F.sum("size").alias("size"))
             .withColumn("key", F.col("__key")).withColumnRenamed("__key", "row").checkpoint())
    _, slices = mix_sources(sizes, weights, block_words)
    taken = slices.groupBy("row").agg(F.sum("n_words").alias("taken")).join(sizes.select("row", "each", "size"), "row")
    # Equal rows share one entry: each gets the same whole passes and part.
    copies = taken.select(F.col("row").alias("__key"), F.col("each").alias("__size"),
                          F.round(F.col("taken") * F.col("each") / F.col("size")).cast("long").alias("__taken"))
    parts = F.filter(F.transform(F.sequence(F.lit(1), F.lit(MOST_REPEATS)),
                                 lambda i: F.least(F.col("__size"), F.col("__taken") - (i - 1) * F.col("__size"))),
                     lambda n: n > 0)
    out = (docs.withColumn("__key", F.xxhash64("doc_id", "text", "source")).join(copies, "__key")
           .withColumn("__words", F.explode(parts)))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    head = F.array_join(F.slice(words, F.lit(1), F.col("__words").cast("int")), "")
    out = out.withColumn("text", F.when(F.col("__words") < F.col("__size"), head).otherwise(F.col("text")))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*columns)
