"""Judging the survival model on records that it wasn't trained on: later ones, and those of
other sailings.

Every year a challenger is fitted on all earlier records. It replaces the production model
if it does better on the new year. What was decided is stored after each round, so a later
session goes on where the last one stopped.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import metrics as M
from tabforge.operators import model as MD
from tabforge.operators.tracking import new_run_id
from tabforge.plans import passengers as P
from tabforge.plans.features import DATABASE, qualified
from tabforge.plans.survival_model import (model_spec, scoring_features, training_columns,
                                           training_rows)
from tabforge.session import fresh_folder, path_exists, store_rows
from tabforge.sources.tables import database_setup, table_overwrite, table_scan

FIRST_YEAR = 2020
CUT_OFF = datetime(2023, 1, 1)
PRODUCTION, ARCHIVED = "production", "archived"
ROUND = ("year int, n_train bigint, n_eval bigint, challenger_f1 double, production_f1 double, "
         "promoted boolean, production_year int")
VERSION = "version int, run_id string"
HELD_OUT, FOLD_METRICS = "held_out_predictions", "held_out_metrics"


def f1_score(scored: DataFrame) -> tuple[int, float]:
    """Number of rows and F1 of class 1, 0 without true positives."""
    label, predicted = F.col(P.LABEL) == 1, F.col(MD.PREDICTION) == 1
    n, hits, positives = scored.agg(
        F.count(F.lit(1)), F.count_if(label & predicted),
        F.count_if(label) + F.count_if(predicted)).first()
    return n, 2 * hits / positives if positives else 0.0


def rounds(spark: SparkSession, state: str) -> DataFrame:
    """All finished rounds, with the version and run id of each challenger."""
    path, schema = f"{state}/rounds", f"{ROUND}, {VERSION}"
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], schema))


def model_versions(spark: SparkSession, state: str) -> DataFrame:
    """(version, run_id, year, stage): the challenger promoted last is in production."""
    done = rounds(spark, state)
    current = done.where("promoted").agg(F.max("version")).first()[0]
    stage = F.when(F.col("version") == F.lit(current), PRODUCTION).otherwise(ARCHIVED)
    return done.select("version", "run_id", "year", stage.alias("stage"))


def staged_model(spark: SparkSession, state: str, stage: str = PRODUCTION):
    """(row of ``model_versions``, pipeline, inputs) of the model that holds ``stage``, or None."""
    row = model_versions(spark, state).where(F.col("stage") == stage).orderBy(F.desc("version")).first()
    return row and (row, *MD.load_model(spark, f"{state}/models/{row['run_id']}"))


def judge_year(spark: SparkSession, labelled: DataFrame, year: int, state: str) -> None:
    """One round: fit a challenger on the records before ``year``, compare it with the production
    model on those of ``year``, and store the model and then the decision."""
    challenger = MD.fit_model(labelled.where(F.col("year") < year), model_spec())
    new = labelled.where(F.col("year") == year)
    n_eval, challenger_f1 = f1_score(MD.score(challenger, new))
    champion = staged_model(spark, state)
    production_f1 = f1_score(MD.score(champion[1], new, champion[2]))[1] if champion else None
    promoted = champion is None or challenger_f1 > production_f1
    run_id = new_run_id()
    MD.save_model(challenger, f"{state}/models/{run_id}", last_year=year - 1)
    row = (year, challenger.n_train, n_eval, challenger_f1, production_f1, promoted,
           year if promoted else champion[0]["year"], rounds(spark, state).count() + 1, run_id)
    (spark.createDataFrame([row], f"{ROUND}, {VERSION}").coalesce(1)
     .write.mode("append").parquet(f"{state}/rounds"))


def retrain_and_promote_yearly(spark: SparkSession, folder: str, state: str | None = None,
                               most_rounds: int | None = None) -> DataFrame:
    """Run all rounds that aren't finished yet and return every round's decision.

    ``state`` is a lasting folder with the models and decisions of earlier sessions; by default
    a new one is made. A year that has no earlier records to learn from has no round. With
    ``most_rounds`` the job stops after so many. When no year is left, the production model
    scores the scoring manifest; its predictions are stored under ``state`` with its version.
    """
    state = state or fresh_folder(spark, "retraining")
    labelled = store_rows(training_rows(spark, folder, "recorded_at")
                          .withColumn("year", F.year("recorded_at")).drop("recorded_at"))
    years = [r["year"] for r in labelled.select("year").distinct().orderBy("year").collect()]
    done = {r["year"] for r in rounds(spark, state).select("year").collect()}
    waiting = [y for y in years if y >= FIRST_YEAR and y > years[0] and y not in done]
    for year in waiting[:most_rounds]:
        judge_year(spark, labelled, year, state)
    champion = staged_model(spark, state)
    if champion and (most_rounds is None or len(waiting) <= most_rounds):
        version, pipeline, inputs = champion
        scored = MD.score(pipeline, scoring_features(spark, folder, distinct=False), inputs)
        (scored.select(P.KEY, "voyage_id", "recorded_at", MD.PREDICTION)
         .withColumn("version", F.lit(version["version"])).write.parquet(
             f"{state}/predictions/{new_run_id()}"))
    return rounds(spark, state).drop("version", "run_id")


def model_drift_by_voyage(spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF,
                          model_folder: str | None = None) -> DataFrame:
    """Per sailing, predicted and observed survival of the labelled records entered from
    ``cut_off`` on, by a model fitted on the earlier ones and stored with its cut-off."""
    labelled = store_rows(training_rows(spark, folder, "voyage_id", "recorded_at"))
    early = F.col("recorded_at") < F.lit(cut_off).cast("timestamp_ntz")
    model = MD.fit_model(labelled.where(early), model_spec())
    MD.save_model(model, model_folder or fresh_folder(spark, "models"), cut_off=cut_off.isoformat())
    scored = MD.score(model, labelled.where(~early), with_probability=True)
    per = scored.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col(P.LABEL) == 1).alias("observed_survivors"),
        F.count_if(F.col("probability") > 0.5).alias("predicted_survivors"),
        F.avg("probability").alias("predicted_rate"))
    observed = F.col("observed_survivors") / F.col("records")
    return per.select("voyage_id", "records", "observed_survivors", "predicted_survivors",
                      observed.alias("observed_rate"), "predicted_rate",
                      (F.col("predicted_rate") - observed).alias("drift"))


def cross_validated(labelled: DataFrame, folds: int) -> DataFrame:
    """(PassengerId, voyage_id, fold, Survived, probability) for every labelled feature row.

    A fold holds the sailings whose id leaves the same rest when divided by ``folds``. Its model
    is fitted on all other folds. A fold without others to learn from gets null probabilities.
    """
    fold_of = F.pmod("voyage_id", F.lit(folds)).cast("int")
    rows = store_rows(training_columns(labelled.withColumn("fold", fold_of), "voyage_id", "fold"))
    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    columns, parts = [P.KEY, "voyage_id", "fold", P.LABEL], []
    if len(present) < 2:
        return rows.select(*columns, F.lit(None).cast("double").alias("probability"))
    models = MD.fit_on_parts(rows, [F.col("fold") != fold for fold in present], model_spec())
    for fold, model in zip(present, models):
        own = rows.where(F.col("fold") == fold)
        parts.append(MD.score(model, own, with_probability=True).select(*columns, "probability"))
    return reduce(DataFrame.unionByName, parts)


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """Classification metrics per fold, and over all records with a null fold."""
    per_fold = M.evaluate(predictions, P.LABEL, "probability", ["fold"])
    whole = M.evaluate(predictions, P.LABEL, "probability")
    return per_fold.unionByName(whole.withColumn("fold", F.lit(None).cast("int")))


def cross_validate_by_voyage(spark: SparkSession, folder: str, folds: int = 5,
                             database: str = DATABASE) -> DataFrame:
    """Store a prediction for every labelled record by a model that saw none of its sailing, and
    the metrics of these predictions; return the predictions."""
    database_setup(spark, database)
    found = table_scan(spark, table_overwrite(cross_validated(training_rows(spark, folder, "voyage_id"), folds),
                                              qualified(HELD_OUT, database)))
    table_overwrite(fold_metrics(found), qualified(FOLD_METRICS, database))
    return found
