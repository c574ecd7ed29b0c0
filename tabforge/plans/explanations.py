"""Attributions of survival predictions to the raw feature columns.

The stored model's hard 0/1 prediction is explained with exact Shapley values over a
seeded background sample (see ``tabforge.operators.explain``). The fixed stand-in rule
is explained against *all* labelled records: its three players take few values, so
the background collapses to a histogram per coalition and every Shapley value is a
pair of small aggregations and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import columns as C
from tabforge.operators import explain as X
from tabforge.operators.joins import bounded_broadcast
from tabforge.operators import model as MD
from tabforge.operators import profiling
from tabforge.operators import tracking
from tabforge.plans import passengers as P
from tabforge.plans.features import DATABASE, qualified
from tabforge.plans.survival_model import (background_sample, scoring_features,
                                           split_labelled, stored_model)
from tabforge.session import read_table
from tabforge.sources.tables import database_setup, table_overwrite, table_scan

def training_modes(train_rows: DataFrame) -> dict[str, object]:
    """Mode of every player over training rows (smallest value on ties)."""
    out = {}
    for r in profiling.column_modes(train_rows, P.PLAYERS).collect():
        dt = train_rows.schema[r["column"]].dataType.simpleString()
        if r["mode_num"] is not None:
            out[r["column"]] = int(r["mode_num"]) if dt in ("int", "bigint") else r["mode_num"]
        elif r["mode_text"] is not None:
            out[r["column"]] = (r["mode_text"] == "true") if dt == "boolean" else r["mode_text"]
        else:
            out[r["column"]] = None
    return out


def _explainer_inputs(spark: SparkSession, folder: str):
    pipeline, inputs, run_id = stored_model(spark, folder)
    meta = MD.load_meta(spark, tracking.model_path(spark, run_id))
    lr = pipeline.stages[-1]
    terms = X.column_terms(meta, lr.coefficients.toArray().tolist())
    split = split_labelled(spark, folder)
    train = split.where(F.col("split") == "train")
    modes = training_modes(train)
    background = C.fill_missing(background_sample(split), modes)
    return terms, float(lr.intercept), split, modes, background


def explain_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values for a seeded sample of up to 100 validation rows."""
    terms, intercept, split, modes, background = _explainer_inputs(spark, folder)
    explained = C.fill_missing(background_sample(split, which="validation"), modes)
    return X.explain_additive(explained, background, P.KEY, P.PLAYERS, terms, intercept)


def feature_importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return X.mean_abs_ranking(explain_survival_model(spark, folder))


def explain_scoring_rows(spark: SparkSession, folder: str,
                         database: str = DATABASE) -> DataFrame:
    """Exact Shapley values for every distinct scoring row, stored as a table."""
    terms, intercept, _, modes, background = _explainer_inputs(spark, folder)
    rows = C.fill_missing(scoring_features(spark, folder), modes)
    out = X.explain_additive(rows, background, P.KEY, P.PLAYERS, terms, intercept)
    database_setup(spark, database)
    name = table_overwrite(out, qualified("scoring_attributions", database))
    return table_scan(spark, name)


# ---------------------------------------------------------------- the stand-in rule

RULE_PLAYERS = ["Sex", "Pclass", "Age"]
RULE_THRESHOLD = 3  # the rule fires when 1 + the three terms reach 4


def rule_terms() -> list:
    """The rule's per-player terms: 2 for female, 3 - class, 1 for a child (null adds 0)."""
    return [
        F.coalesce((F.col("Sex") == "female").cast("int") * 2, F.lit(0)),
        F.lit(3) - F.col("Pclass"),
        F.coalesce((F.col("Age") < 12).cast("int"), F.lit(0)),
    ]


def _signature(df: DataFrame) -> DataFrame:
    t = rule_terms()
    return df.select("*", *[t[i].alias(f"__s{i}") for i in range(3)])


def _coalition_coefficients(spark: SparkSession, k: int) -> DataFrame:
    """(mask, feature, coef): phi_j = sum over masks of v(mask) * coef(j, mask)."""
    rows = []
    fact = math.factorial
    for mask in range(2 ** k):
        size = bin(mask).count("1")
        for j in range(k):
            if mask >> j & 1:
                coef = fact(size - 1) * fact(k - size) / fact(k)
            else:
                coef = -fact(size) * fact(k - size - 1) / fact(k)
            rows.append((mask, RULE_PLAYERS[j], coef))
    return spark.createDataFrame(rows, "mask int, feature string, coef double")


def _term_in(mask_bit: int, row_col: str, bg_col: str):
    return F.when((F.col("mask").bitwiseAND(F.lit(mask_bit))) != 0, F.col(row_col)).otherwise(
        F.col(bg_col))


def _rule_background(spark: SparkSession, folder: str) -> DataFrame:
    train = P.distinct_records(read_table(spark, folder, "manifest_train"))
    return _signature(train).groupBy("__s0", "__s1", "__s2").agg(
        F.count(F.lit(1)).alias("cnt"))


def _explained_signatures(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    score = _signature(P.distinct_records(read_table(spark, folder, "manifest_score")))
    rows = score.select(P.KEY, "__s0", "__s1", "__s2")
    sigs = rows.select(F.col("__s0").alias("x0"), F.col("__s1").alias("x1"),
                       F.col("__s2").alias("x2")).distinct()
    return rows, sigs


def shapley_values_stand_in_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values of the rule for each distinct scoring row, all labelled
    rows as background.

    v(S) needs, per coalition, only the histogram of the background's terms outside
    S. Explained rows are reduced to their distinct term signatures, attributed, and
    joined back by signature.
    """
    bg = _rule_background(spark, folder)
    k = 3
    masks = F.explode(F.array(*[F.lit(m) for m in range(2 ** k)]))
    # Background histogram of the sum of terms outside each coalition.
    outside = sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << j)) == 0, F.col(f"__s{j}"))
                  .otherwise(F.lit(0)) for j in range(k))
    hist = (bg.select("*", masks.alias("mask")).groupBy("mask", outside.alias("beta"))
            .agg(F.sum("cnt").alias("cnt")))
    n_bg = bg.agg(F.sum("cnt")).first()[0] or 0
    if n_bg == 0:
        raise ValueError("no labelled rows to use as background")
    rows, sigs = _explained_signatures(spark, folder)
    inside = sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << j)) != 0, F.col(f"x{j}"))
                 .otherwise(F.lit(0)) for j in range(k))
    sig_masks = sigs.select("*", masks.alias("mask")).withColumn("alpha", inside)
    fires = (F.col("alpha") + F.col("beta") >= RULE_THRESHOLD).cast("long")
    v = (sig_masks.join(bounded_broadcast(hist), "mask")
         .groupBy("x0", "x1", "x2", "mask")
         .agg((F.sum(fires * F.col("cnt")) / F.lit(float(n_bg))).alias("v")))
    coefs = _coalition_coefficients(spark, k)
    phi = (v.join(F.broadcast(coefs), "mask").groupBy("x0", "x1", "x2", "feature")
           .agg(F.sum(F.col("v") * F.col("coef")).alias("phi")))
    return _attach(rows, phi)


def _attach(rows: DataFrame, phi: DataFrame) -> DataFrame:
    keyed = phi.withColumnsRenamed({"x0": "__s0", "x1": "__s1", "x2": "__s2"})
    return (rows.join(bounded_broadcast(keyed), ["__s0", "__s1", "__s2"])
            .select(P.KEY, "feature", "phi"))


APPROX_SAMPLES = 20_000
APPROX_SEED = 7


def approx_shapley_stand_in_rule(spark: SparkSession, folder: str,
                                 samples: int = APPROX_SAMPLES, seed: int = APPROX_SEED) -> DataFrame:
    """Monte Carlo Shapley values (Strumbelj and Kononenko): average marginal
    contributions over seeded (permutation, background row) draws.

    Draws are a seeded sample of background rows, each paired with a permutation chosen
    by a hash of its key; draws are then reduced to counts per (permutation, signature),
    so the work per explained signature is bounded by the number of distinct draws.
    The per-row sum is corrected to the exact background mean, so attributions add up to
    f(x) minus the mean rule value over all labelled rows.
    """
    train = _signature(P.distinct_records(read_table(spark, folder, "manifest_train")))
    exact_mean = train.agg(F.avg((F.col("__s0") + F.col("__s1") + F.col("__s2")
                                  >= RULE_THRESHOLD).cast("double"))).first()[0]
    perms = [(0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0)]
    draws = (train.select(P.KEY, "__s0", "__s1", "__s2")
             .withColumn("__h", F.xxhash64(F.lit(seed), F.col(P.KEY)))
             .orderBy("__h", P.KEY).limit(samples)
             .withColumn("perm", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(P.KEY)),
                                        F.lit(len(perms))).cast("int"))
             .groupBy("perm", "__s0", "__s1", "__s2").agg(F.count(F.lit(1)).alias("cnt")))
    m = draws.agg(F.sum("cnt")).first()[0] or 0
    if m == 0:
        raise ValueError("no labelled rows to use as background")
    rows, sigs = _explained_signatures(spark, folder)
    pairs = sigs.withColumn("__one", F.lit(1)).join(
        bounded_broadcast(draws.withColumn("__one", F.lit(1))), "__one")

    def value(members: set[int]):
        total = sum((F.col(f"x{j}") if j in members else F.col(f"__s{j}")) for j in range(3))
        return (total >= RULE_THRESHOLD).cast("double")

    contributions = []
    for j in range(3):
        expr = None
        for p, order in enumerate(perms):
            before = set(order[:order.index(j)])
            marginal = value(before | {j}) - value(before)
            expr = F.when(F.col("perm") == p, marginal) if expr is None else expr.when(
                F.col("perm") == p, marginal)
        contributions.append(F.struct(F.lit(RULE_PLAYERS[j]).alias("feature"),
                                      expr.alias("mc")))
    sample_mean_f = value(set())
    est = (pairs.select("x0", "x1", "x2", "cnt", sample_mean_f.alias("fb"),
                        F.inline(F.array(*contributions)))
           .groupBy("x0", "x1", "x2", "feature")
           .agg((F.sum(F.col("mc") * F.col("cnt")) / F.lit(float(m))).alias("phi_hat"),
                (F.sum(F.col("fb") * F.col("cnt")) / F.lit(float(m))).alias("fb_mean")))
    phi = est.select("x0", "x1", "x2", "feature",
                     (F.col("phi_hat") + (F.col("fb_mean") - F.lit(exact_mean)) / F.lit(3.0))
                     .alias("phi"))
    return _attach(rows, phi)
