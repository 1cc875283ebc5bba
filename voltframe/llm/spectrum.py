"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# Bound on element growth in symmetric pivoting (Bunch and Kaufman).
PIVOT = (1 + 17 ** 0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are below ``shift``: the negative pivots of LDLᵀ of ``matrix - shift``.

    Factors keep the signs of the spectrum, so no eigenvalue is computed.
    Pivots are single entries or 2 x 2 blocks, which keeps the factors bounded.
    """
    m = matrix - shift * np.eye(len(matrix))
    below, i, n = 0, 0, len(m)

    def swap(a: int, b: int) -> None:
        if a != b:
            m[[a, b], i:] = m[[b, a], i:]
            m[i:, [a, b]] = m[i:, [b, a]]

    while i < n:
        step = 1
        if i + 1 < n:
            row = i + 1 + int(np.argmax(np.abs(m[i + 1:, i])))
            beside, own = abs(m[row, i]), abs(m[i, i])
            if own < PIVOT * beside:
                others = np.abs(m[row, i:])
                others[row - i] = 0
                most = others.max()
                if own * most < PIVOT * beside ** 2:
                    if abs(m[row, row]) >= PIVOT * most:
                        swap(i, row)
                    else:
                        swap(i + 1, row)
                        step = 2
        if step == 1:
            pivot = m[i, i]
            below += pivot < 0
            if pivot:
                column = m[i + 1:, i].copy()
                m[i + 1:, i + 1:] -= np.outer(column, column / pivot)
        else:
            block, columns = m[i:i + 2, i:i + 2].copy(), m[i + 2:, i:i + 2].copy()
            below += int((np.linalg.eigvalsh(block) < 0).sum())
            m[i + 2:, i + 2:] -= columns @ np.linalg.solve(block, columns.T)
        i += step
    return int(below)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Counts of eigenvalues above a shift halve an interval until it holds the
    wanted one alone; Rayleigh quotient iteration then converges cubically, and
    two counts around the result certify its number.  Eigenvalues that are equal
    to rounding get orthogonal vectors.  Eigenvalues that are zero to rounding
    are left out, so fewer pairs may come back.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    tight = scale * size * np.finfo(float).eps
    above = lambda shift: size - count_below(matrix, shift)
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(most, size if scale else 0) + 1):
        low, high = tight, scale * 1.01
        if above(low) < number:
            break
        over_low, over_high = above(low), 0
        while True:
            while high - low > tight and (over_low, over_high) != (number, number - 1):
                middle = (low + high) / 2
                over = above(middle)
                low, high, over_low, over_high = ((middle, high, over, over_high) if over >= number
                                                  else (low, middle, over_low, over))
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
            slack = 8 * tight
            if high - low <= tight or (low - slack <= value <= high + slack and above(value - slack) >= number
                                       and above(value + slack) < number):
                break
            # The iteration left for a neighbour: start nearer to the wanted eigenvalue.
            middle = (low + high) / 2
            over = above(middle)
            low, high = (middle, high) if over >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenpair near ``shift`` that is orthogonal to the columns of ``found``."""
    size = len(matrix)
    spread = np.cos(np.arange(1, size + 1) * 1.7)  # any start that no eigenvector is orthogonal to

    def cleaned(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    vector, best = cleaned(spread), np.inf
    for step in range(60):
        try:
            following = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.finfo(float).eps * max(abs(shift), np.finfo(float).tiny)
            continue
        vector = cleaned(following)
        value = float(vector @ matrix @ vector)
        rest = float(np.linalg.norm(matrix @ vector - value * vector))
        if step >= 3 and rest >= best / 2:
            break
        best = min(best, rest)
        if step >= 2:  # the first steps keep the shift, which settles on the wanted vector
            shift = value
    return value, vector
