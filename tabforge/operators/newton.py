"""Exact penalised logistic regression by Newton steps over sparse feature rows.

Each step is one pass over the rows. Tasks sum loss, gradient and curvature for the pairs
of features that occur together, Spark adds the sums up, and the driver solves for the
step. What reaches the driver depends on the features, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import ship_package, store_rows

LOSS = -1  # the code of the summed loss; pairs have codes from 0


def vector_entries(features: str) -> tuple[Column, Column]:
    """The places and the values that a column of MLlib vectors stores."""
    v = F.unwrap_udt(F.col(features))
    return F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1)), v["values"]


def sparse_rows(df: DataFrame, features: str, label: str) -> DataFrame:
    """(places, weights, label) of a column of MLlib vectors."""
    places, values = vector_entries(features)
    return df.select(places.alias("places"), values.alias("weights"), F.col(label).alias("label"))


@dataclass
class Share:
    """What one of several fits takes from the rows they share: those whose number ``members`` has
    the bit ``bit``, and for a value ``x`` at a place ``(x - centre) / scale``, where NaN is a missing
    value that ``fill`` stands for."""

    bit: int
    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def values(self, place: np.ndarray, value: np.ndarray) -> np.ndarray:
        known = np.where(np.isnan(value), self.fill[place], value)
        return (known - self.centre[place]) / self.scale[place]


COMMON = 0.01  # a feature is common if so large a part of a task's first rows has it
MOST_COMMON, TABLE_SIZE = 500, 1 << 22


class _Totals:
    """A task's sums of loss, gradient and curvature at each of ``points``.

    Common features make up a small dense block of each row, and pairs with one of them have a
    table. Only pairs of two rare features are summed up by sorting their codes, so long
    vocabularies cost little. With ``shares``, each point has its own rows and scales.
    """

    def __init__(self, points: list[np.ndarray], first: np.ndarray, n_rows: int,
                 shares: Sequence[Share] = ()):
        self.points, self.shares, self.size = points, shares, len(points[0])
        counts = np.bincount(first, minlength=self.size)
        often = np.argsort(-counts, kind="stable")[:min(MOST_COMMON, TABLE_SIZE // self.size)]
        # The last feature is the intercept: 1 in every row.
        self.common = np.union1d(often[counts[often] >= COMMON * n_rows], [self.size - 1])
        self.rare = len(self.common)  # the place of all rare features
        self.place = np.full(self.size, self.rare)
        self.place[self.common] = np.arange(self.rare)
        self.loss = np.zeros((len(points), 1))
        self.slope = np.zeros((len(points), self.size))
        self.table = np.zeros((len(points), self.size * self.rare))
        self.codes, self.parts, self.waiting = [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        n = batch.column("places").value_lengths().to_numpy()
        row = np.repeat(np.arange(len(n)), n)
        place = batch.column("places").flatten().to_numpy()
        value = batch.column("weights").flatten().to_numpy()
        y = batch.column("label").to_numpy()
        known = self.place[place]
        # Each rare feature of a row meets all features of that row.
        rare = np.flatnonzero(known == self.rare)
        width = n[row[rare]]
        left = np.repeat(rare, width)
        right = np.arange(len(left)) + np.repeat((np.cumsum(n) - n)[row[rare]] - np.cumsum(width) + width, width)
        mixed = known[right] < self.rare
        both = ~mixed & (place[left] <= place[right])
        slot = np.concatenate([place[left[mixed]].astype(np.int64) * self.rare + known[right[mixed]],
                               place[rare].astype(np.int64) * self.rare + self.rare - 1])
        one, other = left[mixed], right[mixed]
        pair_row = np.concatenate([row[one], row[rare]])
        left, right = left[both], right[both]

        def products(value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            block = np.zeros((len(n), self.rare + 1))
            block[row, known] = value
            block = block[:, :-1]
            block[:, -1] = 1
            return block, np.concatenate([value[one] * value[other], value[rare]]), value[left] * value[right]

        stored, used, parts = value, 1.0, []
        for k, w in enumerate(self.points):
            if self.shares:
                value = self.shares[k].values(place, stored)
                used = (batch.column("members").to_numpy() >> self.shares[k].bit & 1).astype(float)
            if self.shares or k == 0:
                block, pairs, rare_pairs = products(value)
            z = np.bincount(row, value * w[place], len(n)) + w[-1]
            p = 1 / (1 + np.exp(-z))
            error, bend = (p - y) * used, p * (1 - p) * used
            self.loss[k] += ((np.logaddexp(0, z) - y * z) * used).sum()
            self.slope[k] += np.bincount(place, value * error[row], self.size)
            self.slope[k, -1] += error.sum()
            self.table[k].reshape(self.size, self.rare)[self.common] += (block * bend[:, None]).T @ block
            np.add.at(self.table[k], slot, pairs * bend[pair_row])
            parts.append(rare_pairs * bend[row[left]])
        self.codes.append(place[left].astype(np.int64) * self.size + place[right])
        self.parts.append(np.stack(parts))
        self.waiting += len(left)
        if self.waiting > 1 << 20:
            self._sum_up()

    def _sum_up(self) -> None:
        code, slot = np.unique(np.concatenate(self.codes), return_inverse=True)
        parts = np.concatenate(self.parts, axis=1)
        self.codes, self.waiting = [code], 0
        self.parts = [np.stack([np.bincount(slot, part, len(code)) for part in parts])]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all sums, and a row of sums for each point."""
        self._sum_up()
        slot = np.flatnonzero(np.any(self.table != 0, axis=0))
        a, b = slot // self.rare, self.common[slot % self.rare]
        once = (self.place[a] == self.rare) | (a <= b)  # the table has pairs of common features twice
        slot, a, b = slot[once], a[once], b[once]
        codes = np.concatenate([[LOSS], self.size ** 2 + np.arange(self.size),
                                np.minimum(a, b) * self.size + np.maximum(a, b), self.codes[0]])
        parts = np.concatenate([self.loss, self.slope, self.table[:, slot], self.parts[0]], axis=1)
        some = np.any(parts != 0, axis=0)
        some[0] = True
        return codes[some], parts[:, some]


def _sums(points: list[np.ndarray], shares: Sequence[Share] = ()):
    """Sums of loss, gradient and curvature at each of ``points``, in one pass. A pair of features
    has one code, the smaller one first. Gradients are coded after all pairs."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            if batch.num_rows:
                totals = totals or _Totals(points, batch.column("places").flatten().to_numpy(),
                                           batch.num_rows, shares)
                totals.add(batch)
        if totals:
            codes, parts = totals.sums()
            for k, part in enumerate(parts):
                yield pa.record_batch([np.full(len(codes), k, np.int32), codes, part],
                                      names=["point", "code", "part"])
    return sums


def _solve(i: np.ndarray, j: np.ndarray, h: np.ndarray, ridge: np.ndarray,
           g: np.ndarray) -> np.ndarray:
    """Solve (H + ridge) x = g by conjugate gradients, scaled by the diagonal."""
    times = lambda v: np.bincount(i, h * v[j], len(g)) + ridge * v
    scale = np.maximum(np.bincount(i[i == j], h[i == j], len(g)) + ridge, 1e-12)
    x, rest = np.zeros_like(g), g.copy()
    way = rest / scale
    size = rest @ way
    for _ in range(20 * len(g)):
        if size <= 1e-24 * max(1e-30, g @ (g / scale)):
            break
        turned = times(way)
        step = size / (way @ turned)
        x, rest = x + step * way, rest - step * turned
        size, before = rest @ (rest / scale), size
        way = rest / scale + size / before * way
    return x


class _Descent:
    """The way of one fit to its minimum: where it is (``w``) and whether it has settled."""

    def __init__(self, size: int, c: float, l1_ratio: float, tolerance: float, share: Share | None = None):
        self.c, self.l1_ratio, self.tolerance, self.share = c, l1_ratio, tolerance, share
        self.penalised = np.arange(size) < size - 1
        self.w, self.last, self.lowest = np.zeros(size), None, np.inf
        self.free, self.moved = None, np.inf
        self.settled = False

    def step(self, code: np.ndarray, part: np.ndarray) -> None:
        """Go on from ``w``, given the sums there."""
        w, size, penalised, l1_ratio = self.w, len(self.w), self.penalised, self.l1_ratio
        part = part * self.c
        own = w * penalised
        total = part[0] + (1 - l1_ratio) / 2 * own @ own + l1_ratio * np.abs(own).sum()
        if total > self.lowest * (1 + 1e-12) + 1e-12:
            self.w = (w + self.last) / 2  # the step went too far
            return
        pair = (code >= 0) & (code < size * size)
        slope = np.zeros(size)
        slope[code[code >= size * size] - size * size] = part[code >= size * size]
        slope += (1 - l1_ratio) * own
        # A weight at zero stays there unless the loss pulls harder than the L1 term.
        side = np.where(w != 0, np.sign(w), -np.sign(slope)) * penalised
        free = (w != 0) | (np.abs(slope) > l1_ratio) | ~penalised
        i, j, h = code[pair] // size, code[pair] % size, part[pair]
        apart = i != j
        i, j, h = (np.concatenate(x) for x in ((i, j[apart]), (j, i[apart]), (h, h[apart])))
        turned = np.zeros(size, bool)
        while True:
            both, fixed = free[i] & free[j], np.where(free, 0.0, w)
            step = _solve(i[both], j[both], h[both],
                          np.where(free, (1 - l1_ratio) * penalised, 1.0),
                          np.where(free, slope + l1_ratio * side - np.bincount(i, h * fixed[j], size), fixed))
            aim = np.where(free, w - step, 0.0)
            across = penalised & free & (aim * side < 0)
            if not across.any():
                break
            # The L1 term changes its sign for a weight that crosses zero. One that it then drives back
            # stays at zero. Either way all others are solved for again, since they depend on it.
            free = free & ~(across & turned)
            side, turned = np.where(across, -side, side), turned | across
        self.last, self.lowest, self.w = w, total, aim
        moved = np.max(np.abs(self.w - w) / (1 + np.abs(self.w)))
        # Near the minimum each step is about as long as a multiple of the last one's square, so the
        # next one's length is known without taking it.
        steady = np.array_equal(free, self.free) and not turned.any() and moved < self.moved / 10
        coming = moved ** 3 / self.moved ** 2 if steady else np.inf
        self.settled = bool(min(moved, 10 * coming) <= self.tolerance)
        self.free, self.moved = free, moved


START_ROWS = 100_000  # the steps begin at the minimum of about so many rows
MORE_ROWS = 8  # and go on with so many times as many, until only all rows are left


def _descend(rows: DataFrame, ways: list[_Descent], max_steps: int) -> None:
    """Take steps until all of ``ways`` have settled; each step is one pass over ``rows``."""
    for _ in range(max_steps):
        moving = [way for way in ways if not way.settled]
        if not moving:
            return
        shares = [way.share for way in moving if way.share]
        sums = (rows.mapInArrow(_sums([way.w for way in moving], shares), "point int, code long, part double")
                .groupBy("point", "code").agg(F.sum("part").alias("part")).toPandas()
                .sort_values(["point", "code"]))
        for k, way in enumerate(moving):
            own = sums[sums["point"] == k]
            way.step(own["code"].to_numpy(), own["part"].to_numpy())
    raise RuntimeError(f"the logistic regression didn't settle in {max_steps} steps")


def fit(rows: DataFrame, n_features: int, candidates: Sequence[tuple[float, float]],
        max_steps: int = 100, tolerance: float = 1e-8,
        shares: Sequence[Share] | None = None) -> list[tuple[np.ndarray, float]]:
    """For each (c, r) of ``candidates``, the weights and intercept that minimise
    ``c * sum(log loss) + (1 - r)/2 * |w|^2 + r * |w|_1``.

    ``rows`` comes from ``sparse_rows`` and is read in every step, so store it first. All
    candidates share each pass over it. With many rows, the first steps are taken on a few of them,
    the next ones on more: they lead close to the minimum, and only the last steps need all rows.
    With ``shares``, one for each candidate, each fit has rows and scales of its own.
    Raises an error if the steps don't settle.
    """
    ship_package(rows.sparkSession)
    shares = shares or [None] * len(candidates)
    ways = [_Descent(n_features + 1, c, l1_ratio, tolerance, share)
            for (c, l1_ratio), share in zip(candidates, shares)]
    n_rows = rows.count()
    part = START_ROWS / n_rows if n_rows else 1
    while part < 0.2:
        # The penalty isn't shrunk along with the loss: it keeps features that a part has in few rows close
        # to zero. From far out, where the curvature is small, steps would overshoot again and again.
        first = [_Descent(n_features + 1, c, l1_ratio, 1e-3, share)
                 for (c, l1_ratio), share in zip(candidates, shares)]
        for way, start in zip(ways, first):
            start.w = way.w
        _descend(store_rows(rows.sample(part, seed=1)), first, max_steps)
        for way, start in zip(ways, first):
            way.w = start.w
        part *= MORE_ROWS
    _descend(rows, ways, max_steps)
    return [(way.w[:-1], float(way.w[-1])) for way in ways]
