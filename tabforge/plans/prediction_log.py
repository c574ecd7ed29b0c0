"""A log of predictions with all that they were based on, and its replay through another model.

Before a new model is promoted, the replay shows which past decisions it would have changed. It
reads nothing but the log, so later changes to the data don't matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import pack_struct
from tabforge.operators import model as MD
from tabforge.operators.tracking import model_path, new_run_id
from tabforge.plans import passengers as P
from tabforge.plans.survival_model import model_spec, scoring_features, training_rows
from tabforge.session import fresh_folder, store_rows

OLD_CUT_OFF, NEW_CUT_OFF = datetime(2020, 1, 1), datetime(2023, 1, 1)


def models_before(labelled: DataFrame, *cut_offs: datetime) -> list[str]:
    """Fit a model on the records entered before each of ``cut_offs``, store them and return their
    run ids."""
    early = [F.col("recorded_at") < F.lit(cut_off).cast("timestamp_ntz") for cut_off in cut_offs]
    run_ids = [new_run_id() for _ in cut_offs]
    for run_id, cut_off, model in zip(run_ids, cut_offs, MD.fit_on_parts(labelled, early, model_spec())):
        MD.save_model(model, model_path(labelled.sparkSession, run_id), cut_off=cut_off.isoformat())
    return run_ids


def log_predictions(features: DataFrame, run_id: str, log: str) -> None:
    """Score ``features`` with a stored model and append the predictions to the folder ``log``.

    An entry has the model's run id, the probability, and the whole feature row as one struct,
    which keeps its names, types and nulls.
    """
    spark = features.sparkSession
    pipeline, inputs = MD.load_model(spark, model_path(spark, run_id))
    scored = MD.score(pipeline, features, inputs, with_probability=True).drop(MD.PREDICTION)
    entries = pack_struct(scored.withColumn("run_id", F.lit(run_id)), beside=("run_id", "probability"))
    entries.write.mode("append").parquet(log)


def replay(spark: SparkSession, log: str, run_id: str) -> DataFrame:
    """(PassengerId, logged_probability, replayed_probability, flipped) for each entry of a log."""
    pipeline, inputs = MD.load_model(spark, model_path(spark, run_id))
    rows = spark.read.parquet(log).select(F.col("probability").alias("logged_probability"), "row.*")
    again = MD.score(pipeline, rows, inputs, with_probability=True)
    old, new = F.col("logged_probability"), F.col("probability")
    return again.select(P.KEY, old, new.alias("replayed_probability"),
                        ((old > 0.5) != (new > 0.5)).alias("flipped"))


def replay_prediction_log(spark: SparkSession, folder: str, old: datetime = OLD_CUT_OFF,
                          new: datetime = NEW_CUT_OFF, log: str | None = None) -> DataFrame:
    """Log the scoring manifest's predictions by a model of the records before ``old``, then
    replay the log through one of the records before ``new``. ``log`` is a folder to log to."""
    log = log or fresh_folder(spark, "prediction-log")
    labelled = store_rows(training_rows(spark, folder, "recorded_at"))
    old_run, new_run = models_before(labelled, old, new)
    log_predictions(scoring_features(spark, folder), old_run, log)
    return replay(spark, log, new_run)
