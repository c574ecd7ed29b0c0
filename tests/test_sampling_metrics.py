import math
import random

from pyspark.sql import functions as F

from tabforge.operators import metrics as M
from tabforge.operators.running_totals import totals_below
from tabforge.operators.sampling import sample_rows, split_dataset, split_sizes


def test_split_sizes_rule():
    assert split_sizes(1000) == {"test": 200, "validation": 200, "train": 600}
    assert split_sizes(7) == {"test": 2, "validation": 2, "train": 3}
    assert split_sizes(1) == {"test": 1, "validation": 0, "train": 0}


def test_split_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 2503).withColumnRenamed("id", "k")
    a = split_dataset(df, "k", seed=1)
    b = split_dataset(df.repartition(7), "k", seed=1)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"test": 501, "validation": 501, "train": 1501}
    diff = a.join(b.withColumnRenamed("split", "s2"), "k").where(F.col("split") != F.col("s2"))
    assert diff.count() == 0
    other = split_dataset(df, "k", seed=2)
    assert other.join(a.withColumnRenamed("split", "s1"), "k") \
        .where(F.col("split") != F.col("s1")).count() > 0


def test_sample_rows_exact_size(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "k")
    s = sample_rows(df, "k", 100, seed=5)
    keys = [r.k for r in s.collect()]
    assert len(keys) == 100 and len(set(keys)) == 100
    assert sorted(keys) == sorted(r.k for r in sample_rows(df.repartition(3), "k", 100, 5).collect())
    assert sample_rows(df.limit(30), "k", 100, 5).count() == 30


def _brute(rows):
    tp = sum(1 for y, p in rows if y == 1 and p > 0.5)
    fp = sum(1 for y, p in rows if y == 0 and p > 0.5)
    tn = sum(1 for y, p in rows if y == 0 and p <= 0.5)
    fn = sum(1 for y, p in rows if y == 1 and p <= 0.5)
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    eps = 1e-15
    ll = -sum(math.log(min(max(p, eps), 1 - eps)) if y == 1 else math.log(1 - min(max(p, eps), 1 - eps))
              for y, p in rows) / len(rows)
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
    return dict(tp=tp, fp=fp, tn=tn, fn=fn, roc_auc=auc, log_loss=ll, precision=prec, recall=rec, f1=f1)


def test_metrics_match_brute_force(spark):
    rnd = random.Random(3)
    # Scores on a coarse grid so that ties occur; includes 0 and 1 exactly.
    rows = [(rnd.randint(0, 1), rnd.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = M.evaluate(df, "y", "p").first().asDict()
    want = _brute(rows)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k


def test_auc_null_with_one_class_and_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.4)], "y int, p double")
    r = M.evaluate(df, "y", "p").first()
    assert r.roc_auc is None and r.precision == 0.0 and r.recall == 0.0 and r.f1 == 0.0


def test_roc_curve_points(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.6), (0, 0.3), (1, 0.3), (0, 0.1)]
    df = spark.createDataFrame(rows, "y int, p double")
    pts = {r.threshold: (r.tp, r.fp) for r in M.roc_curve(df, "y", "p").collect()}
    for t in (0.9, 0.6, 0.3, 0.1):
        assert pts[t] == (sum(1 for y, p in rows if y == 1 and p >= t),
                          sum(1 for y, p in rows if y == 0 and p >= t))
    assert pts[None] == (0, 0)


def test_auc_is_exact_when_scores_crowd_at_the_ends(spark):
    rng = random.Random(11)
    rows = [(rng.random() < 0.4, abs(rng.choice([0, 1]) - rng.random() * 10 ** -rng.randint(6, 12)))
            for _ in range(3000)]
    rows = [(int(y), s) for y, s in rows] + [(1, 0.5), (0, 0.5)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos, neg = [s for y, s in rows if y], [s for y, s in rows if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(M.roc_auc(df, "y", "s").first()[0], wins / len(pos) / len(neg), rel_tol=1e-12)
    ranges = totals_below(df.groupBy("s").count(), "s", ["count"], ranges=7).orderBy("s").collect()
    below, previous = 0, None
    for r in ranges:
        assert (r.below_count, r.previous) == (below, previous)
        below, previous = below + r["count"], r.s
