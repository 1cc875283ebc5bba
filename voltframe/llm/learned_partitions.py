"""Partitions of vectors that a small classifier predicts.

Neighbouring vectors of a sample are linked, the graph of these links is cut into
parts of equal size that cut few links, and a classifier learns in which part the
neighbours of a vector lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 10
HIDDEN = 128
PASSES = 30
BATCH = 256
LEARNING_RATE = 2e-3
# Queries whose distances to the sample are held at once.
STRIP = 32


def nearest(queries: np.ndarray, rows: np.ndarray, k: int, skip_own: bool = False) -> np.ndarray:
    """Places of the ``k`` nearest rows of each query; with ``skip_own`` the queries are the rows themselves."""
    places, squares = [], (rows ** 2).sum(axis=1)
    for start in range(0, len(queries), STRIP):
        far = queries[start:start + STRIP] @ rows.T
        far *= -2
        far += squares
        if skip_own:
            far[np.arange(len(far)), start + np.arange(len(far))] = np.inf
        places.append(np.argpartition(far, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(places)


def balanced_parts(links: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node; ``links[i]`` are neighbours of ``i``, ``parts`` is a power of two.

    The nodes are halved again and again.  A value that is averaged over links
    tells the two sides of a sparse cut apart; the median makes them equal, and
    swaps of the nodes that gain most leave fewer links cut.
    """
    n = len(links)
    part = np.zeros(n, np.int64)
    start, end = np.repeat(np.arange(n), links.shape[1]), links.ravel()
    done = 1
    while done < parts:
        inside = part[start] == part[end]
        a, b = np.concatenate([start[inside], end[inside]]), np.concatenate([end[inside], start[inside]])
        degree = np.maximum(np.bincount(a, minlength=n), 1)
        members = [np.flatnonzero(part == p) for p in range(done)]
        value = np.random.default_rng(done).standard_normal(n)
        for _ in range(60):
            value = value + np.bincount(a, value[b], n) / degree
            for m in members:
                value[m] -= value[m].mean()
                value[m] /= np.abs(value[m]).max() or 1
        side = np.zeros(n, np.int64)
        for m in members:
            side[m[np.argsort(value[m], kind="stable")[len(m) // 2:]]] = 1
        for turn in range(20):
            other = np.bincount(a, side[a] != side[b], n)
            gain = 2 * other - np.bincount(a, minlength=n)
            for m in members:
                zero, one = (m[side[m] == s] for s in (0, 1))
                zero, one = zero[np.argsort(-gain[zero], kind="stable")], one[np.argsort(-gain[one], kind="stable")]
                pairs = min(len(zero), len(one))
                # Neighbours may move at once, so only a share of the gainful pairs is swapped.
                swaps = int((gain[zero[:pairs]] + gain[one[:pairs]] > 0).sum()) // (turn // 4 + 2)
                side[zero[:swaps]], side[one[:swaps]] = 1, 0
        part = 2 * part + side
        done *= 2
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each vector a score per part."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.maximum((rows - self.centre) / self.scale @ first + first_bias, 0) @ second + second_bias


def train_router(rows: np.ndarray, targets: np.ndarray) -> Router:
    """Fit a router to ``targets``: for each row the share of its neighbours in each part."""
    rng = np.random.default_rng(7)
    size, parts = rows.shape[1], targets.shape[1]
    centre = rows.mean(axis=0)
    scale = float((rows - centre).std()) or 1.0
    x = (rows - centre) / scale
    weights = [rng.standard_normal((size, HIDDEN)) * (2 / size) ** 0.5, np.zeros(HIDDEN),
               rng.standard_normal((HIDDEN, parts)) * (1 / HIDDEN) ** 0.5, np.zeros(parts)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(PASSES):
        order = rng.permutation(len(x))
        for start in range(0, len(x), BATCH):
            some = order[start:start + BATCH]
            hidden = np.maximum(x[some] @ weights[0] + weights[1], 0)
            out = hidden @ weights[2] + weights[3]
            share = np.exp(out - out.max(axis=1, keepdims=True))
            error = (share / share.sum(axis=1, keepdims=True) - targets[some]) / len(some)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for i, slope in enumerate([x[some].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                pace = LEARNING_RATE * (1 - turn / PASSES) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                weights[i] = weights[i] - pace * mean[i] / (np.sqrt(square[i]) + 1e-8)
    return Router(centre, scale, weights)


def fit_partitions(sample: np.ndarray, parts: int, recall: float) -> tuple[Router, int]:
    """A router over ``parts`` parts, and how many of the likeliest a query must visit.

    A fifth of the sample takes no part in the fit.  Its vectors are the queries
    that measure how many parts hold the share ``recall`` of their neighbours.
    """
    held = len(sample) // 5
    queries, rows = sample[:held], sample[held:]
    if parts < 2 or held < NEIGHBOURS:
        return Router(np.zeros(sample.shape[1]), 1.0, [np.zeros((sample.shape[1], 1)), np.zeros(1),
                                                       np.zeros((1, 1)), np.zeros(1)]), 1
    links = nearest(rows, rows, NEIGHBOURS, skip_own=True)
    part = balanced_parts(links, parts)
    targets = np.zeros((len(rows), parts))
    np.add.at(targets, (np.repeat(np.arange(len(rows)), NEIGHBOURS + 1), part[np.column_stack([np.arange(len(rows)), links])].ravel()),
              1 / (NEIGHBOURS + 1))
    router = train_router(rows, targets)
    homes = router.scores(rows).argmax(axis=1)[nearest(queries, rows, NEIGHBOURS)]
    ranks = np.argsort(np.argsort(-router.scores(queries), axis=1, kind="stable"), axis=1)
    needed = np.sort(np.take_along_axis(ranks, homes, axis=1).ravel())
    return router, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
