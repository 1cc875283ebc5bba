"""Token counts per document without making the documents' tokens."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import in_groups, map_rows, shared_object

# The counts kept per worker process; beyond it they are dropped and counted again when met.
MOST_KNOWN = 1_000_000
# Texts are split into words in groups of about so many characters, which bounds memory.
GROUP_CHARS = 1_000_000


class WordCounter:
    """Counts the tokens of texts from the token counts of their distinct words.

    A word is a run of anything but ASCII white space.  The tokenizer must break
    text at white space and drop it, so that a text's tokens are its words'.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """UTF-8 bytes and tokens of each text."""
        n_bytes, n_tokens = [], []
        for group in in_groups(texts, GROUP_CHARS):
            encoded = [t.encode("utf-8", "replace") for t in group]
            frequencies = [Counter(e.split()) for e in encoded]
            self._learn(frequencies)
            n_bytes += map(len, encoded)
            n_tokens += [sum(self.known[w] * n for w, n in f.items()) for f in frequencies]
        return n_bytes, n_tokens

    def _learn(self, frequencies: list[Counter]) -> None:
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        new = list({w for f in frequencies for w in f if w not in self.known})
        for start in range(0, len(new), 10_000):
            words = new[start:start + 10_000]
            tokens = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            self.known.update(zip(words, map(len, tokens)))


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document (null text: 0 tokens).

    ``tokenizer`` holds the text of a tokenizer file.  Each worker counts a distinct
    word once and joins the counts to its documents' word frequencies, so no
    frequencies are shuffled.
    """
    counter = shared_object(docs.sparkSession, WordCounter(tokenizer))
    counted = map_rows(docs, [F.coalesce("text", F.lit(""))], "n_bytes long, n_tokens long",
                       lambda: counter().count, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
