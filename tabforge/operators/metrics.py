"""Binary classification metrics as aggregations, with exact curves and AUC.

Confusion counts, accuracy, precision, recall, F1 and log loss are one grouped
aggregation. ROC AUC and curve points need, for every distinct score, the number of
positives and negatives scoring below it. Those running totals are computed without a
global window: scores are aggregated and stored once, then summed up by ranges of about
equal numbers of scores (``running_totals``), also when nearly all lie close to 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.running_totals import totals_below
from tabforge.session import cut_lineage

EPS = 1e-15


def _safe_div(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def score_counts(df: DataFrame, label: str, score: str, groups: Sequence[str] = (),
                 positive: int = 1) -> DataFrame:
    """Per group and distinct score: pos, neg, and the positives/negatives scoring below."""
    g = list(groups)
    is_pos = (F.col(label) == F.lit(positive)).cast("long")
    counted = cut_lineage(df.groupBy(*g, F.col(score).cast("double").alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")))
    return totals_below(counted, "score", ["pos", "neg"], g).select(
        *g, "score", "pos", "neg", F.col("below_pos").alias("pos_below"),
        F.col("below_neg").alias("neg_below"))


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """P(random positive scores above random negative), ties half; null with one class."""
    g = list(groups)
    sc = score_counts(df, label, score, g)
    agg = sc.groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(*g, F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None))
                      .otherwise(F.col("num") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def evaluate(df: DataFrame, label: str, probability: str, groups: Sequence[str] = (),
             threshold: float = 0.5) -> DataFrame:
    """One row per group: n_rows, tp, fp, tn, fn, accuracy, precision, recall, f1,
    roc_auc and log_loss for positive class 1 (zero denominators give 0)."""
    g = list(groups)
    if not g:
        out = evaluate(df.withColumn("__all", F.lit(1)), label, probability, ["__all"], threshold)
        return out.drop("__all")
    y = F.col(label) == 1
    pred = F.col(probability) > F.lit(threshold)
    p = F.least(F.greatest(F.col(probability), F.lit(EPS)), F.lit(1 - EPS))
    loss = F.when(y, -F.log(p)).otherwise(-F.log(1 - p))
    counts = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(~y & ~pred).alias("tn"), F.count_if(y & ~pred).alias("fn"),
        F.avg(loss).alias("log_loss"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    metrics = counts.select(
        *g, "n_rows", "tp", "fp", "tn", "fn",
        _safe_div(tp + tn, F.col("n_rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"), "log_loss")
    auc = roc_auc(df, label, probability, g)
    out = metrics.join(auc, g, "left")
    return out.select(*g, "n_rows", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
                      "f1", "roc_auc", "log_loss")


def _totals(sc: DataFrame) -> tuple[int, int]:
    row = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return int(row["P"] or 0), int(row["N"] or 0)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """One point per distinct score t (predict positive when score >= t) plus the origin."""
    sc = score_counts(df, label, score)
    n_pos, n_neg = _totals(sc)
    pts = sc.select(F.col("score").alias("threshold"),
                    (F.lit(n_pos) - F.col("pos_below")).alias("tp"),
                    (F.lit(n_neg) - F.col("neg_below")).alias("fp"))
    origin = df.sparkSession.createDataFrame([(None, 0, 0)], "threshold double, tp long, fp long")
    return pts.unionByName(origin).select(
        "threshold", _safe_div(F.col("fp"), F.lit(n_neg)).alias("fpr"),
        _safe_div(F.col("tp"), F.lit(n_pos)).alias("tpr"), "tp", "fp")


def precision_recall_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall of predicting positive when score >= t, per distinct t."""
    sc = score_counts(df, label, score)
    n_pos, n_neg = _totals(sc)
    pts = sc.select(F.col("score").alias("threshold"),
                    (F.lit(n_pos) - F.col("pos_below")).alias("tp"),
                    (F.lit(n_neg) - F.col("neg_below")).alias("fp"))
    return pts.select("threshold",
                      _safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      _safe_div(F.col("tp"), F.lit(n_pos)).alias("recall"), "tp", "fp")
