"""Quality rules for documents: plain text figures and bands of language-model perplexity."""

from __future__ import annotations

import re

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.arrow import in_groups, map_rows
from voltframe.llm.char_model import BITS, MASK, ORDER, count_grams, discounts, gram_keys
from voltframe.plans.storage import store
from voltframe.session import new_run_dir, shared_dir

SYMBOLS = "#*$%&|<>"
# The bits above an n-gram's characters tell its length; contexts are stored as complements.
TAG = BITS * ORDER
WINDOW_WORDS = 5
# A file of the model has about so many n-grams; a task keeps so many in memory and reads the others again.
FILE_GRAMS = 1 << 22
HELD_GRAMS = 1 << 24
# Half-width of a language's band in quartile ranges: the outer fences of a box plot.
BAND_RANGES = 3.5
# Texts are counted and scored in groups of about so many characters, which bounds memory.
GROUP_CHARS = 2_000_000
SCORED_CHARS = 8_000_000

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, log_perplexity double, scored_chars long")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    runs = np.zeros(n, np.uint64)
    for j in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[j:j + n] ^ hashes[j:j + n] >> np.uint64(29))
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found, inside = np.isin(runs, twice), np.zeros(len(words), bool)
    for j in range(window):
        inside[j:j + n] |= found
    return int(inside.sum())


def text_figures(text: str) -> tuple[int, int, int, int, int, bool]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed of one text.

    A word is a run of anything but ASCII white space; a line counts as repeated
    if it has a word and equals an earlier line.  The rule fails texts of under 10
    words and those of which over a fifth of the words are in repeated runs.
    """
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeats = repeated_words(words)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, len(words) < 10 or 100 * repeats > 20 * len(words))


def plain_digits(text: str) -> str:
    """All ASCII digits as 0, so numbers are neither learnt nor held against a text."""
    return re.sub("[1-9]", "0", text)


def half_of(text: Column) -> Column:
    """0 or 1 by a hash of the text, so that equal texts lie in the same half."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def gram_counts(docs: DataFrame) -> DataFrame:
    """``half``, ``gram`` and ``seen``: every character n-gram of each half of the documents and how often it occurs."""
    def count(batches):
        import pyarrow as pa

        for batch in batches:
            halves = batch.column(1).to_numpy()
            for half in (0, 1):
                texts = batch.column(0).filter(pa.array(halves == half)).to_pylist()
                for group in in_groups(map(plain_digits, texts), GROUP_CHARS):
                    grams, counts = count_grams(group)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(grams), half, np.int32)), pa.array(grams), pa.array(counts)],
                        names=["half", "gram", "seen"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(text.alias("text"), half_of(text).alias("half")).mapInArrow(count, "half int, gram long, seen long")
    return counted.groupBy("half", "gram").agg(F.sum("seen").alias("seen"))


def gram_chances(counts: DataFrame) -> DataFrame:
    """``half``, ``key`` and ``value`` of a smoothed model per half of the documents.

    The value of an n-gram is the log-probability of its last character after the
    others; that of a context is the log of the share it leaves to shorter n-grams.
    Each order's counts are stored, since the next shorter one and its discounts
    follow from them.  At most 4096 n-grams share a context or a shorter part.
    """
    root = new_run_dir(counts.sparkSession, "grams")
    levels = [store(counts, f"{root}/{ORDER}")]
    for n in range(ORDER - 1, 0, -1):  # how many characters stand before each shorter n-gram
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * n) - 1)).alias("gram")
        levels.append(store(levels[-1].groupBy("half", shorter).agg(F.count("*").alias("seen")), f"{root}/{n}"))
    lower, values = None, []
    for n, level in enumerate(reversed(levels), start=1):
        of_counts = {r[0]: r[1:] for r in level.groupBy("half").agg(
            *(F.count_if(F.col("seen") == k) for k in range(1, 5))).collect()}
        by_half = F.lit([discounts(np.array(of_counts.get(half, (0, 0, 0, 0)))).tolist() for half in (0, 1)])
        taken = F.element_at(F.element_at(by_half, F.col("half") + 1), F.least("seen", F.lit(3)).cast("int") + 1)
        parts = level.withColumn("context", F.shiftright("gram", BITS)).withColumn("taken", taken)
        context = Window.partitionBy("half", "context")
        spare = F.sum("taken") / F.sum("seen")
        values.append(parts.groupBy("half", "context").agg(F.log(spare).alias("value"))
                      .select("half", F.bitwise_not(F.col("context") + F.lit((n - 1) << TAG)).alias("key"), "value"))
        parts = parts.select("half", "gram", ((F.col("seen") - F.col("taken")) / F.sum("seen").over(context)).alias("own"),
                             (F.sum("taken").over(context) / F.sum("seen").over(context)).alias("spare"))
        if lower is None:
            below = F.lit(1.0 / (MASK + 1))
        else:
            parts = (parts.withColumn("part", F.col("gram").bitwiseAND(F.lit((1 << BITS * (n - 1)) - 1)))
                     .join(lower, ["half", "part"]))
            below = F.col("below")
        chances = store(parts.select("half", "gram", (F.col("own") + F.col("spare") * below).alias("chance")),
                        f"{root}/chances_{n}")
        lower = chances.select("half", F.col("gram").alias("part"), F.col("chance").alias("below"))
        values.append(chances.select("half", (F.col("gram") + F.lit(n << TAG)).alias("key"), F.log("chance").alias("value")))
    every = values[0]
    for more in values[1:]:
        every = every.unionByName(more)
    return every.select("half", "key", F.col("value").cast("float").alias("value"))


class StoredModel:
    """Log-probabilities of all n-grams of a corpus, in sorted files below the shared folder."""

    def __init__(self, files: list[tuple[int, str]], held: dict | None = None):
        """``files``: the first key and the URI of each, in order; ``held`` keeps what was read for later tasks."""
        self.files = files
        self.held = {} if held is None else held

    def _read(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        from pyarrow import fs, parquet

        path = self.files[number][1]
        if path in self.held:
            return self.held[path]
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_file(name) as file:
            table = parquet.ParquetFile(file).read(["key", "value"])
        arrays = table["key"].to_numpy(), table["value"].to_numpy()
        if sum(len(keys) for keys, _ in self.held.values()) + len(arrays[0]) <= HELD_GRAMS:
            self.held[path] = arrays
        return arrays

    def _values(self, keys: np.ndarray) -> np.ndarray:
        """Stored values of the keys, looked up file by file; NaN where a key is absent."""
        out = np.full(len(keys), np.nan, np.float32)
        if not self.files:
            return out
        order = np.argsort(keys)
        ordered = keys[order]
        bounds = [0, *np.searchsorted(ordered, [first for first, _ in self.files[1:]]).tolist(), len(keys)]
        for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                known, values = self._read(number)
                at = np.minimum(np.searchsorted(known, ordered[start:end]), len(known) - 1)
                out[order[start:end]] = np.where(known[at] == ordered[start:end], values[at], np.nan)
        return out

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last character of each n-gram; unseen ones fall back to shorter n-grams."""
        grams, places = np.unique(grams, return_inverse=True)
        out = self._values(grams + (ORDER << TAG))
        missing = np.flatnonzero(np.isnan(out))
        weight = np.zeros(len(missing), np.float32)
        for n in range(ORDER - 1, -1, -1):
            if not len(missing):
                break
            context = (grams[missing] & ((1 << BITS * (n + 1)) - 1)) >> BITS
            weight += np.nan_to_num(self._values(~(context + (n << TAG))), nan=0.0)
            found = (self._values((grams[missing] & ((1 << BITS * n) - 1)) + (n << TAG)) if n
                     else np.full(len(missing), -np.log(MASK + 1), np.float32))
            done = ~np.isnan(found)
            out[missing[done]] = found[done] + weight[done]
            missing, weight = missing[~done], weight[~done]
        return out[places]


def train_models(docs: DataFrame) -> list[list[tuple[int, str]]]:
    """Files of a character n-gram model of each half of the documents; only their names reach the driver."""
    spark = docs.sparkSession
    root = new_run_dir(spark, "model")
    values = store(gram_chances(gram_counts(docs)), f"{root}/values")
    models = []
    for half in (0, 1):
        own = values.filter(F.col("half") == half).select("key", "value")
        model = store(own.repartitionByRange(own.count() // FILE_GRAMS + 1, "key").sortWithinPartitions("key"), f"{root}/{half}")
        files = model.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min("key").alias("first"))
        models.append(sorted((r["first"], r["path"]) for r in files.collect()))
    return models


def _mean_surprise(model: StoredModel, texts: list[str]) -> list[float | None]:
    keys = [gram_keys(plain_digits(t)) for t in texts]
    lengths = [len(k) for k in keys if len(k)]
    if not lengths:
        return [None] * len(texts)
    chances = model.log_chances(np.concatenate(keys)).astype(np.float64)
    means = iter((-np.add.reduceat(chances, np.cumsum([0, *lengths[:-1]])) / lengths).tolist())
    return [next(means) if len(k) else None for k in keys]


def log_perplexities(model: StoredModel, texts: list[str]) -> list[float | None]:
    """Mean negative log-probability per character of each text; None for an empty one."""
    return [value for group in in_groups(texts, SCORED_CHARS) for value in _mean_surprise(model, group)]


def scored_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, with its text figures and log-perplexity.

    A text is scored by the model of the other half, so neither it nor a copy of it
    makes its own n-grams look likely.
    """
    # Plain data: workers need not know this package, and keep what they read from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"files": train_models(docs), "held": {}})

    def score(texts: list[str], halves: list[int]):
        figures = [text_figures(t) for t in texts]
        surprise: list[float | None] = [None] * len(texts)
        for half in (0, 1):
            places = [i for i, h in enumerate(halves) if h == half]
            model = StoredModel(shared.value["files"][1 - half], shared.value["held"])
            for i, value in zip(places, log_perplexities(model, [texts[i] for i in places])):
                surprise[i] = value
        return [*(list(c) for c in zip(*figures)), surprise, list(map(len, texts))]

    text = F.coalesce("text", F.lit(""))
    return map_rows(docs, [text, half_of(text)], FIGURES, lambda: score, keep=keep)


def with_verdict(scored: DataFrame) -> DataFrame:
    """Add ``kept``: whether the base rule and the language's perplexity band both accept the document.

    ``scored`` is read several times: pass a stored table.  A band lies around the
    median of all documents of the language that pass the base rule; null is a
    language.  The mean over n characters strays from it by chance, which shrinks with
    the root of n, and by subject, which does not: the quartile range of the strays
    times the root of n measures the first, that of the longest quarter of the
    documents bounds the second.  Texts without characters fail the base rule.
    """
    root = new_run_dir(scored.sparkSession, "bands")
    n, sound = F.greatest("scored_chars", F.lit(1)), scored.filter("NOT base_failed")

    def with_band(rows: DataFrame, bands: DataFrame) -> DataFrame:
        return rows.join(bands.withColumnRenamed("lang", "__lang"), F.col("lang").eqNullSafe(F.col("__lang")), "left").drop("__lang")

    def spread(values: Column) -> Column:
        quartiles = F.percentile_approx(values, [0.25, 0.75], 10_000)
        return F.coalesce(quartiles[1] - quartiles[0], F.lit(0.0))

    # A stored table's size is known, so Spark sends it to all tasks if it is small, and no text is moved.
    middles = store(sound.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("__middle"),
                                              F.percentile_approx("scored_chars", 0.75, 10_000).alias("__long")), f"{root}/middles")
    stray = F.col("log_perplexity") - F.col("__middle")
    bands = store(with_band(sound.select("lang", "log_perplexity", "scored_chars"), middles).groupBy("lang", "__middle")
                  .agg(spread(stray * F.sqrt(n)).alias("__chance"),
                       spread(F.when(F.col("scored_chars") >= F.col("__long"), stray)).alias("__subject")), f"{root}/bands")
    width = BAND_RANGES * F.sqrt(F.pow("__chance", F.lit(2)) / n + F.pow("__subject", F.lit(2)))
    return (with_band(scored, bands)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.abs(stray) <= width, F.lit(True)))
            .drop("__middle", "__chance", "__subject"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text figures, ``log_perplexity`` and ``kept`` for every document (null text: empty)."""
    shared_dir(docs.sparkSession)
    return with_verdict(scored_documents(docs, ["doc_id", "lang"]).checkpoint()).drop("lang", "scored_chars")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with.

    Texts and scores are stored together between scoring and the verdict, so
    texts are not shuffled.
    """
    held = docs.withColumnsRenamed({c: f"doc {c}" for c in docs.columns if c not in ("text", "lang")})
    path = new_run_dir(docs.sparkSession, "scored")
    scored_documents(held, held.columns).write.option("compression", "zstd").parquet(path)
    kept = with_verdict(docs.sparkSession.read.parquet(path)).filter("kept")
    return kept.select(*(F.col(f"`{theirs}`").alias(name) for theirs, name in zip(held.columns, docs.columns)))
