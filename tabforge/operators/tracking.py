"""Run tracking and a model registry kept as append-only Parquet tables.

Each trial is a *run*: a row in ``runs`` (parameters, data source, model path, an
input example) and one row per metric in ``run_metrics``. Registered models get
increasing version numbers in ``registry``; the production stage is derived, not
stored, as the version with the best validation F1 (ties to the lowest version), so a
later, better registration takes over without rewriting earlier rows. All tables live
below the shared workspace, so any executor or a later session can read them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.session import path_exists, workspace

RUNS_SCHEMA = ("run_id string, experiment string, data_source string, trial int, "
               "params string, model_path string, input_example string, created_at double")
METRICS_SCHEMA = "run_id string, trial int, metric string, value double"
REGISTRY_SCHEMA = "version bigint, run_id string, model_name string, validation_f1 double"


def _folder(spark: SparkSession, table: str) -> str:
    return f"{workspace(spark)}/tracking/{table}"


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    path = _folder(spark, table)
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def new_run_id() -> str:
    return uuid.uuid4().hex


def model_path(spark: SparkSession, run_id: str) -> str:
    return f"{workspace(spark)}/models/{run_id}"


def log_run(spark: SparkSession, run_id: str, experiment: str, data_source: str, trial: int,
            params: dict, metrics: DataFrame, input_example: dict | None = None) -> None:
    """Append one run and its metrics (a DataFrame of ``metric, value``)."""
    row = [(run_id, experiment, data_source, trial, json.dumps(params, sort_keys=True),
            model_path(spark, run_id), json.dumps(input_example, default=str), time.time())]
    spark.createDataFrame(row, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(
        _folder(spark, "runs"))
    (metrics.select(F.lit(run_id).alias("run_id"), F.lit(trial).alias("trial"),
                    F.col("metric"), F.col("value").cast("double"))
     .coalesce(1).write.mode("append").parquet(_folder(spark, "run_metrics")))


def runs(spark: SparkSession) -> DataFrame:
    return _read(spark, "runs", RUNS_SCHEMA)


def run_metrics(spark: SparkSession) -> DataFrame:
    return _read(spark, "run_metrics", METRICS_SCHEMA)


def register(spark: SparkSession, model_name: str, run_id: str, validation_f1: float) -> int:
    """Register a run's model as the next version of ``model_name``; versions are never reused."""
    current = _read(spark, "registry", REGISTRY_SCHEMA).where(F.col("model_name") == model_name)
    last = current.agg(F.max("version")).first()[0] or 0
    version = int(last) + 1
    spark.createDataFrame([(version, run_id, model_name, float(validation_f1))],
                          REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(
        _folder(spark, "registry"))
    return version


def registry(spark: SparkSession, model_name: str) -> DataFrame:
    """Registered versions with their stage: exactly one 'production', others 'archived'."""
    versions = _read(spark, "registry", REGISTRY_SCHEMA).where(F.col("model_name") == model_name)
    best = Window.partitionBy("model_name").orderBy(F.col("validation_f1").desc(),
                                                     F.col("version").asc())
    return versions.select(
        "version", "run_id", "validation_f1",
        F.when(F.row_number().over(best) == 1, F.lit("production"))
        .otherwise(F.lit("archived")).alias("stage"))


def production_run_id(spark: SparkSession, model_name: str) -> str | None:
    row = registry(spark, model_name).where(F.col("stage") == "production").first()
    return row["run_id"] if row else None
