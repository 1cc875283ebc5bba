"""Character n-gram language model with modified Kneser-Ney smoothing, in sorted arrays.

An n-gram is one integer: 12 bits a character (the low bits of its code
point), the latest character lowest.  Dropping the oldest character is then a
mask and dropping the newest a shift, so every lower order follows from the
highest one.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
BITS = 12
MASK = (1 << BITS) - 1


def gram_keys(text: str) -> np.ndarray:
    """The n-gram that ends at each character; places before the text are 0."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64) & MASK
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), codes])
    keys = codes.copy()
    for back in range(1, ORDER):
        keys |= padded[ORDER - 1 - back:len(padded) - back] << (BITS * back)
    return keys


def count_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the texts and their counts."""
    return np.unique(np.concatenate([gram_keys(t) for t in texts] or [np.zeros(0, np.int64)]), return_counts=True)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, start=1))])


class HashedArray:
    """Sorted 64-bit keys with a value each, and where each leading-bits group of the hash begins."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        hashed = self._hash(keys)
        order = np.argsort(hashed)
        self.hashes, self.values = hashed[order], values[order].astype(np.float32)
        groups = (self.hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        self.start = np.searchsorted(groups, np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.longest = int(np.diff(self.start).max(initial=0))

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        # An odd factor makes a bijection of 64-bit integers, so no two keys share a hash.
        return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; NaN where a key is absent."""
        out = np.full(len(keys), np.nan, np.float32)
        if not len(self.hashes) or not len(keys):
            return out
        hashed = self._hash(keys)
        group = (hashed >> np.uint64(64 - self.bits)).astype(np.int64)
        place, end = self.start[group], self.start[group + 1]
        open_rows = np.flatnonzero(place < end)
        for step in range(self.longest):
            at = place[open_rows] + step
            hit = self.hashes[at] == hashed[open_rows]
            out[open_rows[hit]] = self.values[at[hit]]
            open_rows = open_rows[~hit & (at + 1 < end[open_rows])]
            if not len(open_rows):
                break
        return out


class CharModel:
    """Log-probabilities of all kept n-grams, and the back-off weight of their contexts, by order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, counts_of_counts: np.ndarray):
        """``counts_of_counts``: how many n-grams of the whole corpus occur once, twice, 3 and 4 times."""
        order = np.argsort(keys)
        levels = [(keys[order], counts[order].astype(np.float64), np.asarray(counts_of_counts))]
        for n in range(ORDER - 1, 0, -1):  # how many characters stand before each shorter n-gram
            shorter, continuations = np.unique(levels[-1][0] & ((1 << (BITS * n)) - 1), return_counts=True)
            levels.append((shorter, continuations.astype(np.float64), np.bincount(continuations, minlength=5)[1:5]))
        self.floor = float(np.log(1.0 / (MASK + 1)))
        self.grams, self.backoffs = [], []
        below = None
        for grams, seen, of_counts in reversed(levels):
            discount = discounts(of_counts)
            contexts, where = np.unique(grams >> BITS, return_inverse=True)
            total = np.bincount(where, seen, len(contexts))
            taken = discount[np.minimum(seen, 3).astype(int)]
            spare = np.bincount(where, taken, len(contexts)) / total
            if below is None:
                lower = np.full(len(grams), 1.0 / (MASK + 1))
            else:
                lower = below[1][np.searchsorted(below[0], grams & below[2])]
            chance = (seen - taken) / total[where] + spare[where] * lower
            below = (grams, chance, (1 << (BITS * (len(self.grams) + 1))) - 1)
            self.grams.append(HashedArray(grams, np.log(chance)))
            self.backoffs.append(HashedArray(contexts, np.log(spare)))

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last character of each n-gram after those before it."""
        out = self.grams[-1].get(keys)
        missing = np.flatnonzero(np.isnan(out))
        weight = np.zeros(len(missing), np.float32)
        for n in range(ORDER - 1, -1, -1):
            if not len(missing):
                return out
            longer = keys[missing] & ((1 << (BITS * (n + 1))) - 1)
            weight += np.nan_to_num(self.backoffs[n].get(longer >> BITS), nan=0.0)
            found = self.grams[n - 1].get(keys[missing] & ((1 << (BITS * n)) - 1)) if n else np.full(
                len(missing), self.floor, np.float32)
            done = ~np.isnan(found)
            out[missing[done]] = found[done] + weight[done]
            missing, weight = missing[~done], weight[~done]
        return out
