"""Vector operators against brute force on small made-up tables."""

import numpy as np
import pytest

from tabforge.llm import top_k
from tabforge.llm.top_k import top_matches
from tabforge.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, unit string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + rng.normal(size=(60, 16)) * 0.03  # a group of near copies
    x[200:205] = x[1]  # exact copies, so ties
    table = [(i, v.astype(np.float32).tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    table += [(400, None, 1), (401, [None] * 16, 1), (402, [float("nan")] * 16, 1),
              (403, [float("inf")] * 16, 1), (404, [0.0] * 16, 1), (405, table[1][1], None),
              (406, [1.0], 1), table[7]]
    return [(*r, "own", "own") for r in table]


def usable(rows):
    return {r[0]: np.array(r[1], dtype=float) for r in rows
            if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()}


def test_top_matches(spark, rows):
    vectors = {i: np.floor(1024 * v).astype(int) for i, v in usable(rows).items()}
    want = set()
    for q in (i for i in vectors if i % 10 == 0):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    table = spark.createDataFrame(rows, SCHEMA)
    for sizes in ({}, {"block_rows": 40, "query_rows": 7}):
        assert {tuple(r) for r in top_matches(table, "vec_id % 10 = 0", **sizes).collect()} == want


def test_most_queries_settle_before_all_lists_are_read(monkeypatch):
    rng = np.random.default_rng(5)
    x = np.floor(1024 * rng.normal(size=(4000, 64)) / 8).astype(int)
    ids = np.arange(len(x))
    monkeypatch.setattr(top_k, "READ_SHARES", (0.9,))  # so only settled queries have an answer
    found = top_k.best_of_block(x, ids, x[:100], ids[:100], 10)
    assert len(found) >= 80
    for query, rows, scores in found:
        best = np.sort(np.delete(x @ x[query], query))[-10:]
        assert np.array_equal(np.sort(scores)[-10:], best) and len(rows) < 100


def test_near_duplicate_vectors(spark, rows):
    label = {r[0]: r[2] for r in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in usable(rows).items()
            if v.any() and label[i] is not None and len(v) == 16}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93}
             for i in unit}
    group = {r[0]: r[0] for r in rows}
    for _ in range(5):
        for i in unit:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    want = {(i, len(links.get(i, ())), group[i], group[i] == i) for i in group}
    table = spark.createDataFrame(rows, SCHEMA)
    for tile_rows in (1024, 8):
        got = {tuple(r) for r in near_duplicate_vectors(table, tile_rows=tile_rows).collect()}
        assert got == want


def near_copies(rng, base, n, cosine):
    """Partners of ``base`` at just this cosine."""
    aside = rng.normal(size=(n, len(base)))
    aside -= np.outer(aside @ base, base) / (base @ base)
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine ** 2) * aside


@pytest.mark.parametrize("case", ["alone", "dominant", "at the limit"])
def test_links_are_found_however_copies_lie(spark, case):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2 if case == "alone" else 400, 64))
    if case == "alone":
        x[1] = near_copies(rng, x[0], 1, 0.95)
    elif case == "dominant":  # nine in ten vectors belong to one group
        x[:360] = near_copies(rng, x[0], 360, 0.97)
    else:
        for i in range(200):
            x[i] = near_copies(rng, x[200 + i], 1, 0.9301)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert all(got[i] <= n for i, n in enumerate(want))
    assert want.sum() and sum(got.values()) >= 0.9 * want.sum()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_matches(none, "vec_id % 10 = 0").count() == 0
    assert near_duplicate_vectors(none).count() == 0
