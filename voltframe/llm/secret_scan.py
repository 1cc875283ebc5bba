"""Finding and masking credentials in documents."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows, shared_object
from voltframe.llm.automaton import Scanner

# Each kind of secret: the pattern of its spans, the group that must be long
# enough, that length, and what a text with such a span must match (scanned for).
_ASSIGNED = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_KEY_BEGIN = "-----BEGIN [A-Z ]*PRIVATE KEY"
# A private key runs to its END mark, whatever stands between but another key.  Where that is
# missing it runs to the last line that looks like part of a key: real or escaped line ends and
# fields such as Proc-Type may stand before and between long base64 lines, a short one may end them.
_BREAK = r"(?:\\[nrt]|[^A-Za-z0-9+/=])*+"
_PRIVATE_KEY = (
    rf"{_KEY_BEGIN}(?: BLOCK)?-----(?:(?s:(?:(?!{_KEY_BEGIN}).)*?)-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{_BREAK}[A-Z][A-Za-z-]*:\x20[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{20,}}+)++)?"
    r"""(?:(?:\\[nrt]|\s)++[A-Za-z0-9+/=]++(?=\s*?(?:[\n\\"']|\Z))){0,2})""")
RULES = {
    "assign": (_ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 1, 8, _ASSIGNED + "[A-Za-z0-9+/_.=-]{8}"),
    "access": ("AKIA[A-Z0-9]+", 0, 16, "AKIA[A-Z0-9]{12}"),
    "hex": ("[0-9a-f]+", 0, 32, "[0-9a-f]{32}"),
    "private_key": (_PRIVATE_KEY, 0, 0, _KEY_BEGIN),
    "git_token": ("gh[pousr]_[A-Za-z0-9]+", 0, 40, "gh[pousr]_[A-Za-z0-9]{8}"),
    "chat_token": ("xox[abprs]-[A-Za-z0-9-]+", 0, 20, "xox[abprs]-[A-Za-z0-9-]{8}"),
    "payment_key": ("[sr]k_live_[A-Za-z0-9]+", 0, 24, "[sr]k_live_[A-Za-z0-9]{8}"),
}
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(RULES)


class SecretFinder:
    """Spans of secrets: one pass of a combined automaton, then exact spans for the kinds it saw."""

    def __init__(self):
        self.scanner = Scanner([scanned for *_, scanned in RULES.values()])
        self.rules = [(re.compile(spans), group, least) for spans, group, least, _ in RULES.values()]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, kind number) in code points, by start and then kind; per kind leftmost, not overlapping."""
        seen = self.scanner.scan(text.encode("utf-8", "replace"))
        found = []
        for kind, (pattern, group, least) in enumerate(self.rules):
            if seen >> kind & 1:
                found += [(m.start(), m.end(), kind) for m in pattern.finditer(text)
                          if m.end(group) - m.start(group) >= least]
        return sorted(found, key=lambda s: (s[0], s[2]))


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by its first kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans.

    ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``
    (kind:start:end, comma-joined).  A null text has none.
    """
    finder = shared_object(docs.sparkSession, SecretFinder())

    def find(texts: list[str]):
        all_spans = [finder().spans(t) for t in texts]
        base = [[s for s in spans if KINDS[s[2]] in BASE_KINDS] for spans in all_spans]
        counts = [[sum(KINDS[s[2]] == kind for s in spans) for spans in base] for kind in BASE_KINDS]
        return [*counts, [hashlib.sha256(_joined(s).encode()).hexdigest() for s in base], [*map(_joined, all_spans)]]

    return map_rows(docs, [F.coalesce("text", F.lit(""))],
                    "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                    lambda: find, keep=["doc_id"])


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with every secret masked; ``n_chars`` follows the text where it exists."""
    finder = shared_object(docs.sparkSession, SecretFinder())
    clean = map_rows(docs, [F.col("text")], "text string",
                     lambda: lambda texts: ([t and masked(t, finder().spans(t)) for t in texts],), keep=docs.columns)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))
    return clean.select(*docs.columns)
