"""Tables that batches are merged into by key, in buckets of keys.

A merge reads and rewrites only the buckets that its batch touches. They go to new folders,
and one small file then makes them current. So readers see a merge whole or not at all, and
what was read before stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import path_exists

BUCKETS = 64
BUCKET = "_bucket"
STATE = "merge long, buckets int, bucket int, folder string"


def _state(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table}/state"
    return (spark.read.schema(STATE).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], STATE))


def current_buckets(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder that holds each bucket now."""
    rows = _state(spark, table).groupBy("bucket").agg(F.max_by("folder", "merge").alias("folder"))
    return {r["bucket"]: r["folder"] for r in rows.collect()}


def merge_rows(rows: DataFrame, table: str, key: str, order: str, buckets: int = BUCKETS) -> None:
    """Merge a batch into the table in folder ``table``, which need not exist yet.

    A row replaces the stored row with its key unless its ``order`` is lower. Of rows with the
    same key inside a batch, the one with the highest ``order`` counts. Merging a batch again
    changes nothing. The first merge fixes the number of ``buckets``: choose it so that one
    bucket is a fair amount of work for a task. One merge may run at a time.
    """
    spark = rows.sparkSession
    last = _state(spark, table).agg(F.max("merge"), F.max("buckets")).first()
    number, buckets = (last[0] or 0) + 1, last[1] or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    batch = rows.withColumn(BUCKET, bucket)
    touched = {r[0] for r in batch.select(BUCKET).distinct().collect()}
    stored = [path for b, path in current_buckets(spark, table).items() if b in touched]
    every = batch.withColumn("_new", F.lit(1))
    if stored:
        every = every.unionByName(spark.read.schema(rows.schema).parquet(*stored)
                                  .withColumn(BUCKET, bucket).withColumn("_new", F.lit(0)))
    latest = F.max_by(F.struct(*rows.columns), F.struct(order, "_new", F.xxhash64(*rows.columns)))
    folder = f"{table}/data/{uuid.uuid4().hex}"
    (every.groupBy(BUCKET, key).agg(latest.alias("row")).select(BUCKET, "row.*")
     .repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder))
    state = [(number, buckets, b, f"{folder}/{BUCKET}={b}") for b in sorted(touched)]
    spark.createDataFrame(state, STATE).coalesce(1).write.mode("append").parquet(f"{table}/state")


def merged_rows(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """The table as it is now: one row per key."""
    folders = list(current_buckets(spark, table).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
