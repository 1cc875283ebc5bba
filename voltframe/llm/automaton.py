"""One deterministic automaton for many regular expressions, scanning bytes."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np

_parser, _ops = re._parser, re._constants
_CLASSES = {"CATEGORY_DIGIT": "0123456789", "CATEGORY_SPACE": " \t\n\r\f\v",
            "CATEGORY_WORD": "".join(chr(c) for c in range(128) if chr(c).isalnum() or c == 95)}


def _members(items: Iterable, ignore_case: bool) -> frozenset[int]:
    """ASCII codes that a character set of a parsed pattern admits."""
    found, negated = set(), False
    for op, value in items:
        if op is _ops.NEGATE:
            negated = True
        elif op is _ops.LITERAL:
            found.add(value)
        elif op is _ops.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif op is _ops.CATEGORY:
            found.update(map(ord, _CLASSES[value.name]))
        else:
            raise ValueError(f"not supported in a scanned pattern: {op}")
    if ignore_case:
        found |= {ord(s) for c in list(found) for s in (chr(c).lower(), chr(c).upper())}
    return frozenset(set(range(256)) - found if negated else found)


class _Nfa:
    """States with byte-set edges and empty edges."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, parsed: Iterable, at: int, ignore_case: bool) -> int:
        """Append a parsed pattern after state ``at``; returns where it ends."""
        for op, value in parsed:
            if op in (_ops.LITERAL, _ops.IN):
                items = [(op, value)] if op is _ops.LITERAL else value
                end = self.state()
                self.edges[at].append((_members(items, ignore_case), end))
                at = end
            elif op is _ops.SUBPATTERN:
                _, on, off, inner = value
                at = self.add(inner, at, bool((ignore_case or on & re.I) and not off & re.I))
            elif op is _ops.BRANCH:
                end = self.state()
                for choice in value[1]:
                    start = self.state()
                    self.empty[at].append(start)
                    self.empty[self.add(choice, start, ignore_case)].append(end)
                at = end
            elif op is _ops.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, ignore_case)
                if most is _ops.MAXREPEAT:
                    again = self.state()
                    self.empty[at].append(again)
                    self.empty[self.add(inner, again, ignore_case)].append(again)
                    at = again
                else:
                    end = self.state()
                    self.empty[at].append(end)
                    for _ in range(most - least):
                        at = self.add(inner, at, ignore_case)
                        self.empty[at].append(end)
                    at = end
            else:
                raise ValueError(f"not supported in a scanned pattern: {op}")
        return at

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, open_ = set(states), list(states)
        while open_:
            for other in self.empty[open_.pop()]:
                if other not in seen:
                    seen.add(other)
                    open_.append(other)
        return frozenset(seen)


def _subsets(nfa: _Nfa, start: int, ends: dict[int, int]) -> tuple[list[list[int]], list[int]]:
    """Subset construction; the start is part of every subset, so matches may begin anywhere."""
    sets = {members for edges in nfa.edges for members, _ in edges}
    alike: dict[tuple, int] = {}  # bytes that no edge tells apart share a column
    column = [alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)]
    columns = {members: {column[b] for b in members} for members in sets}
    begin = nfa.closure([start])
    numbers, queue, moves, found = {begin: 0}, [begin], [], []
    for subset in queue:
        found.append(sum(1 << ends[s] for s in subset if s in ends))
        targets: list[set[int]] = [set() for _ in alike]
        for state in subset:
            for members, target in nfa.edges[state]:
                for c in columns[members]:
                    targets[c].add(target)
        row, known = [], {}
        for reached in map(frozenset, targets):
            if reached not in known:
                closed = nfa.closure(reached | {start})
                if closed not in numbers:
                    numbers[closed] = len(queue)
                    queue.append(closed)
                known[reached] = numbers[closed]
            row.append(known[reached])
        moves.append([row[c] for c in column])
    return moves, found


def _minimised(moves: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart, by refining classes until they are stable."""
    _, classes = np.unique(found, return_inverse=True)
    distinct = np.unique(moves, axis=1)  # bytes that lead to the same states everywhere count once
    while True:
        signature = np.column_stack([classes, classes[distinct]]).astype(np.int32)
        _, first, finer = np.unique(signature, axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if len(first) == classes.max() + 1:
            return finer[moves[first]], found[first], finer[0]
        classes = finer


class Scanner:
    """Tells which of the patterns match somewhere in a text, in one pass over its bytes.

    Patterns may use literals, character sets, groups, alternatives, greedy
    repeats and scoped case flags.  States in which a pattern has just matched
    are numbered last, so the loop over the bytes has one comparison.
    """

    def __init__(self, patterns: list[str]):
        nfa = _Nfa()
        start = nfa.state()
        ends = {}
        for i, pattern in enumerate(patterns):
            begin = nfa.state()
            nfa.empty[start].append(begin)
            ends[nfa.add(_parser.parse(pattern), begin, False)] = i
        moves, found = _subsets(nfa, start, ends)
        moves, found, first = _minimised(np.array(moves), np.array(found))
        order = np.argsort(found > 0, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.moves = array("i", (place[moves[order]] * 256).ravel().tolist())
        self.found = found[order].tolist()
        self.start = int(place[first]) * 256
        self.matching = int((found == 0).sum()) * 256

    def scan(self, text: bytes) -> int:
        """Bit i is set if pattern i matches somewhere."""
        moves, matching, state, seen = self.moves, self.matching, self.start, set()
        for byte in text:
            state = moves[state + byte]
            if state >= matching:
                seen.add(state)
        bits = 0
        for state in seen:
            bits |= self.found[state >> 8]
        return bits
