"""Licence statements in documents: fixed phrases and templates with optional and replaceable parts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.arrow import map_rows, shared_object

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so ")
_MIT_NOTICE = (
    "subject to the following conditions the above copyright notice and this permission notice [including the next "
    "paragraph] shall be included in all copies or substantial portions of the software ")
_MIT_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and [noninfringement] [non infringement] in no event "
    "shall {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software")
_ISC_GRANT = ("permission to use copy modify and [or] distribute this software for any purpose with or without fee is "
              "hereby granted ")
_ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies "
_ISC_WARRANTY = (
    "the software is provided as is and {12} [disclaims] [disclaim] all warranties with regard to this software including "
    "all implied warranties of merchantability and fitness in no event shall {12} be liable for any special direct "
    "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in "
    "an action of contract negligence or other tortious action arising out of or in connection with the use or "
    "performance of this software")
_BSD_GRANT = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [1] [a] redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer [2] [b] redistributions in binary form must reproduce the above "
    "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
    "provided with the distribution ")
_BSD_ADVERTISING = (
    "[3] [c] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by {20} ")
_BSD_NAMES = (
    "[3] [4] [c] [d] neither the name of {12} nor the names of [its] [the] contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission ")
_BSD_WARRANTY = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be "
    "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused "
    "and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage")

# Licence texts as templates: [words] may be missing, {n} stands for up to n words.
# Case and punctuation do not count.
TEMPLATES = {
    "apache": ["licensed under the apache license [version 2 0] [the license]"],
    "mit": [
        "[released] [licensed] [distributed] [available] under the [terms of the] mit license",
        _MIT_GRANT + _MIT_NOTICE + _MIT_WARRANTY,
    ],
    "mit-0": [_MIT_GRANT + _MIT_WARRANTY],
    "json": [_MIT_GRANT + _MIT_NOTICE + "the software shall be used for good not evil " + _MIT_WARRANTY],
    "bsd": [
        "[released] [licensed] [distributed] [available] under the [terms of the] [2 clause] [3 clause] [new] "
        "[simplified] bsd license",
    ],
    "bsd-2-clause": [_BSD_GRANT + _BSD_WARRANTY],
    "bsd-3-clause": [_BSD_GRANT + _BSD_NAMES + _BSD_WARRANTY],
    "bsd-4-clause": [_BSD_GRANT + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY],
    "isc": [_ISC_GRANT + _ISC_NOTICE + _ISC_WARRANTY],
    "0bsd": [_ISC_GRANT + _ISC_WARRANTY],
    "gpl": [
        "licensed under the gnu [lesser] [affero] general public license [version {1}]",
        "you can redistribute it and or modify it under the terms of the gnu [lesser] [affero] general public license",
    ],
    "mpl": ["subject to the terms of the mozilla public license [v {2}] [version {2}]"],
    "cc-by": ["licensed under [a] [the] cc by [nc] [sa] [nd] [{1} 0]",
              "licensed under a creative commons attribution [noncommercial] [sharealike] {2} international license"],
    "reserved": ["copyright {8} all rights reserved"],
}

# Everything in ASCII but letters and digits parts words; other characters belong to them.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def license_words(text: str) -> list[bytes]:
    """The text's words, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_SEPARATORS).lower().split()


class TokenAutomaton:
    """A template as states between words; ``moves[s]`` lists (word or None for any, next state)."""

    def __init__(self, template: str):
        self.moves: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.mandatory: list[bytes] = []
        opened = None
        for token in re.findall(r"[\[\]]|\{\d+\}|\w+", template):
            if token == "[":
                opened = len(self.moves) - 1
            elif token == "]":
                self.skips[opened].append(len(self.moves) - 1)
                opened = None
            elif token[0] == "{":
                first, most = len(self.moves) - 1, int(token[1:-1])
                for _ in range(most):
                    self._word(None)
                for state in range(first, first + most):
                    self.skips[state].append(first + most)
            else:
                self._word(token.encode())
                if opened is None:
                    self.mandatory.append(token.encode())

    def _word(self, word: bytes | None):
        self.moves[-1].append((word, len(self.moves)))
        self.moves.append([])
        self.skips.append([])

    def _with_skips(self, states: set[int]) -> set[int]:
        open_ = list(states)
        while open_:
            for other in self.skips[open_.pop()]:
                if other not in states:
                    states.add(other)
                    open_.append(other)
        return states

    def longest_match(self, words: list[bytes], start: int) -> int:
        """Where the longest match from ``start`` ends, or ``start`` if there is none."""
        states, end = self._with_skips({0}), start
        for at in range(start, len(words)):
            word = words[at]
            states = self._with_skips({to for s in states for expected, to in self.moves[s]
                                       if expected is None or expected == word})
            if not states:
                break
            if len(self.moves) - 1 in states:
                end = at + 1
        return end

    def matches(self, words: list[bytes], present: set[bytes]) -> list[tuple[int, int]]:
        """Leftmost longest matches that do not overlap, as word ranges."""
        if not present.issuperset(self.mandatory):
            return []
        firsts = {word for s in self._with_skips({0}) for word, _ in self.moves[s]}
        found, at = [], 0
        for start, word in enumerate(words):
            if start >= at and word in firsts:
                at = max(start, self.longest_match(words, start))
                if at > start:
                    found.append((start, at))
        return found


class LicenseFinder:
    """Finds the phrases and templates in texts."""

    def __init__(self):
        self.phrases = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]
        self.automata = [(TokenAutomaton(t), label) for label, texts in TEMPLATES.items() for t in texts]

    def find(self, text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
        """n_words, n_base, first_word, last_word, base_labels, labels, score."""
        words = license_words(text)
        line = b" " + b" ".join(words) + b" "
        starts, base, labels, covered = [], set(), set(), set()
        for phrase, label in self.phrases:
            at = line.find(phrase)
            word = counted = 0
            while at >= 0:
                word += line.count(b" ", counted, at)
                counted = at
                starts.append(word)
                covered.update(range(starts[-1], starts[-1] + phrase.count(b" ") - 1))
                base.add(label)
                at = line.find(phrase, at + 1)
        if b" license " in line or b" copyright " in line or b" permi" in line or b" licensed " in line:
            present = set(words)
            for automaton, label in self.automata:
                for start, end in automaton.matches(words, present):
                    covered.update(range(start, end))
                    labels.add(label)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | labels)), len(covered) / len(words) if words else 0.0)


def license_statements(docs: DataFrame) -> DataFrame:
    """Licence wording of every document (null text: no words).

    ``n_base`` counts the places of the fixed phrases, whose first and last word
    positions follow; ``labels`` adds the licences whose templates match.
    ``score`` is the share of the text's words that belong to licence wording.
    """
    finder = shared_object(docs.sparkSession, LicenseFinder())
    return map_rows(docs, [F.coalesce("text", F.lit(""))],
                    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                    "score double",
                    lambda: lambda texts: list(zip(*map(finder().find, texts))) or [[]] * 7, keep=["doc_id"])
