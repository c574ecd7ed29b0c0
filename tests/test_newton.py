"""The sums behind the regression's steps against dense matrices."""

import numpy as np
import pyarrow as pa

from tabforge.operators import newton
from tabforge.operators.newton import LOSS, _sums


def test_a_task_gives_each_sum_once():
    rng = np.random.default_rng(3)
    size, rows = 400, []
    for _ in range(900):  # two common features and one of many rare ones
        places = [0, 1, int(rng.integers(2, size - 1))]
        rows.append((places, [1.0, float(rng.normal()), 1.0], float(rng.integers(2))))
    batches = [pa.record_batch({"places": pa.array([r[0] for r in part], pa.list_(pa.int32())),
                                "weights": [r[1] for r in part], "label": [r[2] for r in part]})
               for part in (rows[:500], rows[500:])]
    w = rng.normal(size=size) / 10
    found, = _sums([w])(iter(batches))
    x = np.zeros((len(rows), size))
    x[:, -1] = 1
    for i, (places, values, _) in enumerate(rows):
        x[i, places] = values
    y, z = np.array([r[2] for r in rows]), x @ w
    p = 1 / (1 + np.exp(-z))
    bend = np.triu(x.T @ (x * (p * (1 - p))[:, None]))
    code, part = found["code"].to_numpy(), found["part"].to_numpy()
    assert len(set(code)) == len(code)
    pairs, slopes = np.zeros(size * size), np.zeros(size)
    pair = (code >= 0) & (code < size * size)
    pairs[code[pair]] = part[pair]
    slopes[code[code >= size * size] - size * size] = part[code >= size * size]
    assert np.allclose(pairs.reshape(size, size), bend)
    assert np.allclose(slopes, x.T @ (p - y))
    assert np.allclose(part[code == LOSS], (np.logaddexp(0, z) - y * z).sum())


def test_many_rows_need_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 3))
    y = (rng.random(6000) < 1 / (1 + np.exp(-2 * x[:, 0] + x[:, 1]))).astype(float)
    rows = spark.createDataFrame([([0, 1, 2], a.tolist(), float(b)) for a, b in zip(x, y)],
                                 "places array<int>, weights array<double>, label double").persist()
    passes, descend = [], newton._descend

    def counted(rows, ways, max_steps):
        step = newton._Descent.step
        monkeypatch.setattr(newton._Descent, "step", lambda *a: (passes.append(size), step(*a)))
        size = rows.count()
        descend(rows, ways, max_steps)
        monkeypatch.setattr(newton._Descent, "step", step)

    exact, = newton.fit(rows, 3, [(1.0, 0.0)])
    monkeypatch.setattr(newton, "START_ROWS", 1000)
    monkeypatch.setattr(newton, "_descend", counted)
    (w, b), = newton.fit(rows, 3, [(1.0, 0.0)])
    assert np.allclose(w, exact[0], atol=1e-8) and np.isclose(b, exact[1], atol=1e-8)
    error = 1 / (1 + np.exp(-x @ w - b)) - y
    assert np.allclose(x.T @ error + w, 0, atol=1e-5) and abs(error.sum()) < 1e-5
    assert passes.count(6000) <= 4


def test_weights_that_cross_zero_cost_no_further_pass():
    # Each row has a kind of either sort, so the weights of one sort can rise while the other's fall.
    rng = np.random.default_rng(1)
    n, c, l1_ratio = 4000, 50.0, 1e-7
    kinds = [rng.integers(0, 3, n), rng.integers(0, 3, n)]
    x = np.stack([*(kind == k for kind in kinds for k in range(3)), np.ones(n)], axis=1).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(1 - kinds[0]))).astype(float)
    way = newton._Descent(7, c, l1_ratio, 1e-8)
    way.w = np.array([0.5] * 3 + [-0.5] * 3 + [0.0])
    a, b = np.triu_indices(7)
    for _ in range(4):
        z = x @ way.w
        p = 1 / (1 + np.exp(-z))
        bend = x.T @ (x * (p * (1 - p))[:, None])
        way.step(np.concatenate([[LOSS], a * 7 + b, 49 + np.arange(7)]),
                 np.concatenate([[(np.logaddexp(0, z) - y * z).sum()], bend[a, b], x.T @ (p - y)]))
    assert way.settled
    slope = c * x.T @ (1 / (1 + np.exp(-x @ way.w)) - y) + (1 - l1_ratio) * way.w * [1, 1, 1, 1, 1, 1, 0]
    assert np.abs(slope).max() < 1e-5


def test_features_with_few_rows_in_a_part_start_near_zero(spark, monkeypatch):
    rng = np.random.default_rng(2)
    places, y = rng.integers(0, 2000, 20_000), rng.integers(0, 2, 20_000).astype(float)
    rows = spark.createDataFrame([([int(a)], [1.0], float(b)) for a, b in zip(places, y)],
                                 "places array<int>, weights array<double>, label double").persist()
    ends, descend = [], newton._descend

    def noted(rows, ways, max_steps):
        descend(rows, ways, max_steps)
        ends.append(np.abs(ways[0].w[:-1]).max())

    monkeypatch.setattr(newton, "_descend", noted)
    monkeypatch.setattr(newton, "START_ROWS", 600)
    (w, b), = newton.fit(rows, 2000, [(0.5, 1e-7)])
    assert ends[0] < 1.2
    error = 1 / (1 + np.exp(-w[places] - b)) - y
    assert np.allclose(0.5 * np.bincount(places, error, 2000) + w, 0, atol=1e-5)
