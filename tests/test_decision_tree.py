"""The tree against a plain search over all splits, and Shapley values against their definition."""

import random
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tabforge.operators import decision_tree as DT
from tabforge.operators import preprocess as PP
from tabforge.operators.explain_any import explain_predictions

SPEC = PP.ModelSpec(key="k", label="y", inputs=["x", "size", "cat", "flag"], boolean=["flag"],
                    numeric=["size", "x"], categorical=["cat", "size"])
SCHEMA = "k long, y int, x double, size int, cat string, flag boolean"


def made_up_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = rng.choice([None, 0.0, 1.5, 2.5, rng.random() * 4])
        cat, flag, size = rng.choice(["a", "b", None, ""]), rng.random() < 0.5, rng.randint(0, 3)
        rows.append((i, int(rng.random() < 0.2 + 0.5 * (cat == "a") + 0.2 * (size > 1)), x, size, cat, flag))
    return rows


def slots(rows):
    """Each row's vector: flag, numbers filled with their means, then one slot per category."""
    known = [r[2] for r in rows if r[2] is not None]
    mean = sum(known) / len(known)
    return [[r[5] is False, r[5] is True, r[3], mean if r[2] is None else r[2],
             r[4] == "", r[4] == "a", r[4] == "b", r[4] is None, *[r[3] == s for s in range(4)]]
            for r in rows]


def search(vectors, labels, depth, node=1):
    cost = lambda ys: Fraction(sum(ys) * (len(ys) - sum(ys)), len(ys))
    best = (cost(labels), None, None)
    for p in range(len(vectors[0])) if depth else ():
        values = sorted({float(v[p]) for v in vectors})
        for low, high in zip(values, values[1:]):
            at = (low + high) / 2
            sides = [[y for v, y in zip(vectors, labels) if (v[p] > at) == side] for side in (False, True)]
            total = sum(map(cost, sides))
            if total < best[0]:
                best = (total, p, at)
    found = {node: (best[1], best[2], len(labels), sum(labels))}
    for side in (False, True) if best[1] is not None else ():
        own = [(v, y) for v, y in zip(vectors, labels) if (v[best[1]] > best[2]) == side]
        found |= search([v for v, _ in own], [y for _, y in own], depth - 1, 2 * node + side)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_plain_search(spark, seed, tmp_path):
    rows = made_up_rows(150, seed)
    df = spark.createDataFrame(rows, SCHEMA)
    tree = DT.fit_tree(df, SPEC, PP.fit_preprocess_state(df, SPEC), 3)
    for depth, nodes in ((3, tree), (2, DT.pruned(tree, 2))):
        want = search(slots(rows), [r[1] for r in rows], depth)
        assert {at.node: (at.position, at.threshold and pytest.approx(at.threshold), at.records, at.survivors)
                for at in nodes} == want
    DT.save_tree(spark, tree, str(tmp_path))
    assert DT.load_tree(spark, str(tmp_path)) == tree
    leaves = {at.node: at.records for at in tree if at.position is None}
    numbered = df.groupBy(DT.leaf_number({at.node: at for at in tree}).alias("leaf")).count()
    assert {r["leaf"]: r["count"] for r in numbered.collect()} == leaves


def test_rows_of_one_class_make_a_single_leaf(spark):
    df = spark.createDataFrame([(i, 1, float(i), i, "a", True) for i in range(5)], SCHEMA)
    tree = DT.fit_tree(df, SPEC, PP.fit_preprocess_state(df, SPEC), 3)
    assert tree == [DT.Node(1, 5, 5)]
    out = explain_predictions(lambda d: DT.score_tree(tree, d), df, df, "k", ["x", "cat"], []).collect()
    assert len(out) == 10 and all(r.phi == 0 and r.prediction == 1 for r in out)


def test_explanations_of_a_function_with_interactions(spark):
    rule = lambda x, size, cat: float((x or 0) * size > 2 or cat == "a")
    predict = lambda df: df.withColumn("prediction", (
        (F.coalesce("x", F.lit(0.0)) * F.col("size") > 2) | F.col("cat").eqNullSafe("a")).cast("double"))
    rows = made_up_rows(30, 5)
    asked, others = [r[2:5] for r in rows[:10]], [r[2:5] for r in rows[10:]]

    def by_definition(row):
        phi = [0.0] * 3
        for other in others:
            for order in permutations(range(3)):
                mixed = list(other)
                for j in order:
                    before, mixed[j] = rule(*mixed), row[j]
                    phi[j] += (rule(*mixed) - before) / 6 / len(others)
        return phi

    df = spark.createDataFrame(rows, SCHEMA)
    parts = df.where("k < 10"), df.where("k >= 10")
    players = ["x", "size", "cat", "flag"]
    exact = explain_predictions(predict, *parts, "k", players, players[:3]).collect()
    sampled = explain_predictions(predict, *parts, "k", players, permutations=40, seed=3).collect()
    mean = sum(rule(*o) for o in others) / len(others)
    for found, close in ((exact, 1e-9), (sampled, 0.08)):
        values = {(r.k, r.feature): r.phi for r in found}
        assert len(values) == 40
        for k, row in enumerate(asked):
            own = [values[k, p] for p in players]
            assert own == pytest.approx([*by_definition(row), 0], abs=close)
            assert sum(own) == pytest.approx(rule(*row) - mean, abs=1e-9)
