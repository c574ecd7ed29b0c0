"""Batch scoring with the stored survival model, and the stored-table jobs around it.

Scoring applies the stored pipeline's projections and indexers and adds up the weights of
what they find, all JVM-side, so a prediction needs no Python worker and no shuffle; it is
a per-row map and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import model as MD
from tabforge.plans import passengers as P
from tabforge.plans.features import DATABASE, qualified
from tabforge.plans.survival_model import split_rows, stored_model, training_rows
from tabforge.session import fresh_folder, path_exists, read_table, store_rows
from tabforge.sources.merged_table import merge_rows, merged_rows
from tabforge.sources.tables import database_setup, publish_view, write_partitions

PREDICTIONS_VIEW = "survival_predictions"
SCORE_COLUMNS = ["PassengerId", "PassengerClass", "Name", "Sex", "Age", "Fare", "Cabin",
                 "Embarked", "Title", "HasCabin", "FamilySize", "voyage_id", "recorded_at"]
PREDICTIONS = "PassengerId bigint, voyage_id bigint, recorded_at timestamp_ntz, prediction double"


def score_features(pipeline, inputs: list[str], features: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Feature rows unchanged (restricted to ``columns`` when given) plus ``prediction``."""
    rows = features.select(*columns) if columns else features
    return MD.score(pipeline, rows, inputs)


def score_manifest_batch(spark: SparkSession, folder: str,
                         stage: str | None = None) -> DataFrame:
    """Predict every scoring feature row (repeats kept) and publish the session view.

    Uses the model that training stored, or the registered model with the given ``stage``.
    """
    pipeline, inputs, _ = stored_model(spark, folder, stage)
    features = P.add_features(read_table(spark, folder, "manifest_score"), "score")
    scored = score_features(pipeline, inputs, features, SCORE_COLUMNS)
    return publish_view(scored, PREDICTIONS_VIEW)


def predicted_survival_by_title(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_manifest_batch(spark, folder)
    return scored.groupBy("Title").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.avg("prediction").alias("predicted_rate"))


def accuracy_by_voyage(spark: SparkSession, folder: str) -> DataFrame:
    pipeline, inputs, _ = stored_model(spark, folder)
    feats = P.add_features(P.distinct_records(read_table(spark, folder, "manifest_train")))
    scored = MD.score(pipeline, feats, inputs)
    survived = F.col("Survived") == 1
    predicted = F.col("prediction") == 1.0
    per = scored.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(survived).alias("survivors"),
        F.count_if(predicted).alias("predicted_survivors"),
        F.count_if(F.col("prediction") == F.col("Survived").cast("double")).alias("correct"))
    return per.withColumn("accuracy", F.col("correct") / F.col("records"))


def lookup_features_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Serve stored scoring features for a list of requested ids.

    The store is the scoring feature table written bucketed by PassengerId, one row
    per record; the requested ids are deduplicated and joined to it, so a lookup of
    many ids is a bucketed join and unknown ids simply find nothing.
    """
    store = feature_store(spark, folder)
    requested = (read_table(spark, folder, "manifest_score").select(P.KEY)
                 .unionByName(spark.createDataFrame([(0,), (-1,)], f"{P.KEY} bigint")))
    return lookup(store, requested)


def feature_store(spark: SparkSession, folder: str, bucket_rows: int = 250_000,
                  database: str = DATABASE) -> DataFrame:
    """The scoring features, bucketed by id into buckets of about ``bucket_rows`` rows."""
    database_setup(spark, database)
    buckets = read_table(spark, folder, "manifest_score").count() // bucket_rows + 1
    name = qualified("score_feature_store", database)
    rows = P.add_features(P.distinct_records(read_table(spark, folder, "manifest_score")),
                          "score").select(*SCORE_COLUMNS)
    (rows.write.mode("overwrite").option("overwriteSchema", "true")
     .bucketBy(buckets, P.KEY).sortBy(P.KEY).saveAsTable(name))
    return spark.table(name)


def lookup(store: DataFrame, requested: DataFrame) -> DataFrame:
    ids = requested.select(P.KEY).distinct()
    return store.join(ids, P.KEY, "left_semi")


# ---------------------------------------------------------------- incremental jobs

def upsert_manifest_records(spark: SparkSession, folder: str,
                            table: str | None = None) -> DataFrame:
    """Merge the labelled records into a stored table keyed by PassengerId.

    All days are merged at once, with the same result as day after day. ``table`` is the
    folder of a lasting table, which may hold earlier batches; by default a new one is made.
    """
    train = read_table(spark, folder, "manifest_train")
    table = table or fresh_folder(spark, "merged-records")
    merge_rows(train, table, P.KEY, "recorded_at")
    return merged_rows(spark, table, train.schema)


def incremental_score_new_records(spark: SparkSession, folder: str,
                                  table: str | None = None) -> DataFrame:
    """Append predictions for the records whose id is not yet in the predictions table.

    All waiting days are scored in one pass, each record with the first day it occurs on;
    the result is the same as for a run per day. ``table`` is the folder of a lasting
    predictions table; by default a new one is made.
    """
    pipeline, inputs, _ = stored_model(spark, folder)
    score = read_table(spark, folder, "manifest_score")
    table = table or fresh_folder(spark, "predictions")
    waiting = score
    if path_exists(spark, table):
        done = spark.read.schema(PREDICTIONS).parquet(table).select(P.KEY)
        waiting = score.join(done, P.KEY, "left_anti")
    first = F.min_by(F.struct(*score.columns), "recorded_at").alias("row")
    records = waiting.groupBy(P.KEY).agg(first).select("row.*")
    scored = MD.score(pipeline, P.add_features(records, "score"), inputs)
    scored.select(P.KEY, "voyage_id", "recorded_at", "prediction").write.mode("append").parquet(table)
    return spark.read.schema(PREDICTIONS).parquet(table)


def write_features_by_voyage(spark: SparkSession, folder: str, hot_voyage: int = 1000) -> DataFrame:
    """Write the training feature rows partitioned by sailing, then rewrite one sailing
    with dynamic partition overwrite; the other sailings stay untouched."""
    train = read_table(spark, folder, "manifest_train")
    out = fresh_folder(spark, "features_by_voyage")
    feats = P.add_features(train, "train")
    write_partitions(feats, out, ["voyage_id"])
    write_partitions(feats.where(F.col("voyage_id") == hot_voyage), out, ["voyage_id"])
    # Reading with the written schema keeps the partition column's type (inference
    # would make small sailing ids int).
    return spark.read.schema(feats.schema).parquet(out).select(*feats.columns)


def calibration_by_band(spark: SparkSession, folder: str, bands: int = 10) -> DataFrame:
    """How well the stored model's probabilities match outcomes on held-out rows.

    The test split (never used for fitting) is scored with probabilities, cut into
    ``bands`` equal-width probability bands, and each band reports its rows, mean
    predicted probability and observed survival rate: one grouped aggregation.
    """
    pipeline, inputs, _ = stored_model(spark, folder)
    test = split_rows(store_rows(training_rows(spark, folder))).where(F.col("split") == "test")
    scored = MD.score(pipeline, test, inputs, with_probability=True)
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return (scored.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg(F.col(P.LABEL).cast("double")).alias("observed_rate"))
            .select((F.col("band") / bands).alias("band_start"),
                    ((F.col("band") + 1) / bands).alias("band_end"),
                    "n_rows", "mean_probability", "observed_rate"))
