"""Covariances kept as eigenvalues and eigenvectors, updated one vector at a time.

The scatter matrix of some rows is U diag(d) U'.  Adding a vector v gives
U (diag(d) + z z') U' with z = U'v, whose eigenvalues are the roots of the
secular equation 1 + sum z_i^2 / (d_i - x) = 0, one between each two d_i.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots as (nearest pole, distance from it), for rising distinct ``d`` and positive ``z2``.

    A root is kept as its distance from the nearer pole, which keeps the
    differences to all poles exact to the last digits.  Each step solves the
    equation with the two poles around a root kept exactly and the others
    as constants; a step that leaves the known interval halves it instead.
    """
    n = len(d)
    upper = np.append(d[1:], d[-1] + z2.sum())
    gap = upper - d
    half = d + gap / 2
    middle = 1 + (z2 / (d - half[:, None])).sum(1)
    left = (middle >= 0) | (np.arange(n) == n - 1)
    pole = np.where(left, np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    poles = d - d[pole][:, None]
    # The interval of each distance from its pole.
    low = np.where(left, np.where(middle >= 0, 0.0, gap / 2), -gap / 2)
    high = np.where(left, np.where(middle >= 0, gap / 2, gap), 0.0)
    at = (low + high) / 2
    own, other = np.arange(n), np.minimum(np.arange(n) + 1, n - 1)
    todo = np.arange(n)
    for _ in range(80):
        diff = poles[todo] - at[todo, None]
        terms = z2 / diff
        value = 1 + terms.sum(1)
        low[todo] = np.where(value < 0, at[todo], low[todo])
        high[todo] = np.where(value >= 0, at[todo], high[todo])
        slopes = terms / diff
        split = np.arange(n) <= todo[:, None]
        lower_slope, upper_slope = np.where(split, slopes, 0).sum(1), np.where(split, 0, slopes).sum(1)
        # Model c + a / (p - step) + b / (q - step), with the slopes of both sides matched at the current point.
        p, q = diff[np.arange(len(todo)), own[todo]], diff[np.arange(len(todo)), other[todo]]
        a, b = lower_slope * p * p, upper_slope * q * q
        c = value - lower_slope * p - upper_slope * q
        last = todo == n - 1
        B, C = c * (p + q) + a + b, c * p * q + a * q + b * p
        root = np.sqrt(np.maximum(B * B - 4 * c * C, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(B > 0, 2 * C / (B + root), (B - root) / (2 * c))
            step = np.where(last, p + a / c, step)
        tiny = 4 * EPS * np.abs(at[todo])
        going = (np.abs(value) > 4 * EPS * (1 + np.abs(terms).sum(1))) & (np.abs(step) > tiny) & (high[todo] - low[todo] > tiny)
        new = at[todo] + step
        inside = (new > low[todo]) & (new < high[todo])
        at[todo] = np.where(going, np.where(inside, new, (low[todo] + high[todo]) / 2), at[todo])
        todo = todo[going]
        if not len(todo):
            break
    return pole, at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding v v'.

    Deflation: components that v does not touch keep their pair, and of pairs
    with equal eigenvalues one is turned onto v and the others are kept.
    """
    z = v @ vectors
    size = z @ z
    if not size > 0:
        return values, vectors
    scale = max(values[-1], size)
    limit = 8 * EPS * scale
    vectors = vectors.copy()
    near = np.flatnonzero(np.diff(values) <= limit)
    for i in near:  # turns pair i and i + 1 so that v lies in the second
        r = np.hypot(z[i], z[i + 1])
        if r > 0:
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, r
    used = np.abs(z) * np.sqrt(size) > limit
    if not used.any():
        return values, vectors
    d, w = values[used], z[used]
    pole, off = secular_roots(d, w * w)
    roots = d[pole] + off
    # diff[i, j] = d_j - root_i.  The vector that has exactly these roots keeps the new eigenvectors orthogonal.
    diff = (d - d[pole][:, None]) - off[:, None]
    spread = d - d[:, None]
    np.fill_diagonal(spread, 1.0)
    n = len(d)
    ratio = -diff / np.where(np.eye(n, dtype=bool), 1.0, -spread)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(w)
    turn = exact / diff
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors = values.copy(), vectors
    values[used] = roots
    vectors[:, used] = vectors[:, used] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean, and the scatter about the mean as eigenvalues and eigenvectors."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def _shift(self, n: int, mean: np.ndarray) -> None:
        """Joins ``n`` rows about another mean: their distance adds one more vector."""
        if self.n:
            self.add((mean - self.mean) * np.sqrt(self.n * n / (self.n + n)))
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add(self, v: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, v)

    def add_rows(self, rows: np.ndarray) -> None:
        """Adds rows, centred on their own mean.

        More rows than dimensions are first turned into a triangle with the
        same scatter, so that the number of updates has a bound.
        """
        mean = rows.mean(0)
        centred = rows - mean
        self._shift(len(rows), mean)
        for v in np.linalg.qr(centred, mode="r") if len(rows) > len(mean) else centred:
            self.add(v)

    def merge(self, other: Spectrum) -> None:
        """Adds another spectrum, one eigenvector after the other."""
        if other.n:
            self._shift(other.n, other.mean)
            for value, vector in zip(other.values, other.vectors.T):
                self.add(vector * np.sqrt(max(value, 0.0)))
