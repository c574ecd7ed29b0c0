"""A decision tree as the second kind of survival model, from fitting to published rules.

Its rules can be read and checked by people who don't read coefficients. It is tuned, logged,
stored, explained and applied like the regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import columns as C
from tabforge.operators import decision_tree as DT
from tabforge.operators import metrics as M
from tabforge.operators import preprocess as PP
from tabforge.operators import tracking
from tabforge.operators.explain_any import explain_predictions
from tabforge.plans import passengers as P
from tabforge.plans.explanations import training_modes
from tabforge.plans.features import DATABASE, qualified
from tabforge.plans.survival_model import (METRIC_NAMES, SPLIT_PREFIX, background_sample, data_version,
                                           model_spec, scoring_features, split_labelled)
from tabforge.sources.tables import database_setup, table_overwrite

EXPERIMENT = "survival-tree"
DEPTHS = (2, 3)
PREDICTIONS, ATTRIBUTIONS = "tree_predictions", "tree_attributions"
RULES = ("max_depth int, node int, position int, column string, category string, threshold double, "
         "records bigint, survivors bigint, probability double, val_f1 double, is_best boolean")


def fit_on(rows: DataFrame, max_depth: int) -> list[DT.Node]:
    spec = model_spec()
    return DT.fit_tree(rows, spec, PP.fit_preprocess_state(rows, spec), max_depth)


def log_tree(spark: SparkSession, tree: list[DT.Node], split: DataFrame, source: str, trial: int,
             max_depth: int) -> tuple[str, float]:
    """Record a tree as a run with its metrics per split; return its run id and validation F1."""
    found = M.evaluate(DT.score_tree(tree, split), P.LABEL, "probability", ["split"]).collect()
    rows = [(SPLIT_PREFIX[m["split"]] + name, m[name]) for m in found for name in METRIC_NAMES]
    run_id = tracking.new_run_id()
    tracking.log_run(spark, run_id, EXPERIMENT, source, trial, {"max_depth": max_depth},
                     spark.createDataFrame(rows, "metric string, value double"))
    return run_id, next((m["f1"] for m in found if m["split"] == "validation"), 0.0)


def explain_tree(tree: list[DT.Node], split: DataFrame) -> DataFrame:
    """Exact Shapley values of the tree's 0/1 predictions for sampled validation rows."""
    modes = training_modes(split.where(F.col("split") == "train"))
    background, explained = (C.fill_missing(background_sample(split, which=which), modes)
                             for which in ("train", "validation"))
    asked = {at.column for at in tree if at.column}
    return explain_predictions(lambda df: DT.score_tree(tree, df), explained, background, P.KEY,
                               P.PLAYERS, [p for p in P.PLAYERS if p in asked])


def train_tree_model(spark: SparkSession, folder: str, depths: tuple[int, ...] = DEPTHS,
                     database: str = DATABASE) -> DataFrame:
    """Fit trees of each maximal depth and return their nodes, fitted on all labelled records.

    Which depth is best is judged on the validation split, by trees fitted on the train split.
    The best of these is stored under its run id. As stored, it scores the scoring manifest and
    has its predictions for a sample explained; both become tables of ``database``.
    """
    split = split_labelled(spark, folder)
    source = data_version(spark, folder)
    # Splits don't depend on what follows below them, so a deep tree holds all shallower ones.
    judged = fit_on(split.where(F.col("split") == "train"), max(depths))
    runs = {d: log_tree(spark, DT.pruned(judged, d), split, source, i, d)
            for i, d in enumerate(depths, start=1)}
    best = max(depths, key=lambda d: (runs[d][1], -d))
    path = tracking.model_path(spark, runs[best][0])
    DT.save_tree(spark, DT.pruned(judged, best), path)

    stored = DT.load_tree(spark, path)
    database_setup(spark, database)
    table_overwrite(DT.score_tree(stored, scoring_features(spark, folder, distinct=False)),
                    qualified(PREDICTIONS, database))
    table_overwrite(explain_tree(stored, split), qualified(ATTRIBUTIONS, database))

    published = fit_on(split, max(depths))
    return spark.createDataFrame(
        [(d, at.node, at.position, at.column, at.category, at.threshold, at.records, at.survivors,
          at.probability, runs[d][1], d == best) for d in depths for at in DT.pruned(published, d)], RULES)
