"""Manifest records read as streams: scoring, features, deduplication, counts, alerts.

Every job is a Structured Streaming query over a file source, written to a stored
Parquet table (the file sink, or ``foreachBatch`` where a batch must replace a table)
with its progress in a checkpoint folder. Running a job again with the same
checkpoint resumes from the recorded progress: processed files are not read again,
the file sink never commits a batch twice, and state (seen record ids, running
counts) is restored, so a stop at any point loses and repeats nothing.

Jobs run with ``availableNow``: they process all input present at start, in batches
bounded by ``max_files_per_trigger``, and stop, which suits scheduled runs; the same
plans run continuously with a processing-time trigger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import passengers as P
from tabforge.plans.manifest_reports import late_records
from tabforge.session import workspace

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")


LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one streaming job over one source folder, below the shared
    workspace: same job, same source, same folder, so a rerun resumes where the last
    run stopped."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{workspace(spark)}/streams/{job}/{digest}"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, backed up to the checkpoint)
    unless the session chose a state store already: the set of seen record ids grows
    with the data and must not live on the executor heap."""
    if not spark.conf.get(STATE_STORE_SETTING, None) or \
            spark.conf.get(STATE_STORE_SETTING).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def list_in_few_tasks(spark: SparkSession) -> None:
    """List landing folders with one task per core, unless the session chose a number already.

    By default each folder and each file of a batch is looked up by a task of its own. With many
    small files these tasks take longer than reading the files, and each reports to the driver.
    """
    if not spark.conf.get(LISTING_TASKS_SETTING, None):
        spark.conf.set(LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism))


def stream_table(spark: SparkSession, path: str, schema: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in folder ``path`` as a stream. The schema is declared up
    front (``schema``), or taken from the files present when the stream starts."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, name: str) -> None:
    """Append a stream to Parquet files exactly once; process what is available, stop."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None],
                checkpoint: str, name: str, mode: str = "append") -> None:
    """Hand each micro-batch to ``write``; process what is available, stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def score_stream(records: DataFrame, pipeline, inputs: list[str],
                 columns: list[str]) -> DataFrame:
    """Features and prediction of each arriving record: a per-row map, no state."""
    from tabforge.operators import model as MD

    features = P.add_features(records, "score").select(*columns)
    return MD.score(pipeline, features, inputs)


def score_arrivals(spark: SparkSession, source: str, base: str, pipeline, inputs: list[str],
                   columns: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Score scoring-manifest records arriving in ``source``; append predictions to
    ``base``/predictions and return that table. Late records are scored like others."""
    stream = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_to_files(score_stream(stream, pipeline, inputs, columns), f"{base}/predictions",
                 f"{base}/checkpoint", "score_arrivals")
    return spark.read.parquet(f"{base}/predictions")


def feature_arrivals(spark: SparkSession, sources: dict[str, str], base: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append feature rows of manifest records arriving in each source folder (keyed
    by split name) to ``base``/<split>; return all feature rows stored so far."""
    out = None
    for split, source in sources.items():
        rows = P.add_features(stream_table(spark, source,
                                           max_files_per_trigger=max_files_per_trigger), split)
        run_to_files(rows, f"{base}/{split}", f"{base}/checkpoint-{split}", f"features_{split}")
        stored = spark.read.parquet(f"{base}/{split}")
        out = stored if out is None else out.unionByName(stored)
    return out


def distinct_stream(records: DataFrame, key: str = P.KEY) -> DataFrame:
    """First copy of each record id, however late a repeat arrives.

    Without a watermark the state keeps every id seen: it grows with the number of
    distinct records, is partitioned by id over the state store's tasks, and lives in
    RocksDB, so it spills to disk rather than filling memory.
    """
    return records.dropDuplicates([key])


def dedupe_arrivals(spark: SparkSession, source: str, base: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the first copy of each record arriving in ``source`` to ``base``/records."""
    use_disk_state(spark)
    stream = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_to_files(distinct_stream(stream), f"{base}/records", f"{base}/checkpoint",
                 "dedupe_arrivals")
    return spark.read.parquet(f"{base}/records")


def voyage_daily_counts(spark: SparkSession, source: str, base: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per sailing and day of entry: distinct records and survivors among them.

    Repeats are dropped by record id first (state across batches), then counts are
    kept as streaming aggregation state; each batch replaces the stored table with
    the complete, small result (one row per sailing and day).
    """
    use_disk_state(spark)
    target = f"{base}/counts"
    stream = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = (distinct_stream(stream)
              .groupBy("voyage_id", F.to_date("recorded_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("Survived") == 1).alias("survivors")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_batches(counts, replace, f"{base}/checkpoint", "voyage_daily_counts", mode="complete")
    return spark.read.parquet(target)


def late_record_alerts(spark: SparkSession, sources: dict[str, str], voyages: DataFrame,
                       base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per late record arriving in any source folder (keyed by source
    name), against the fixed sailings table; return all alerts stored so far."""
    use_disk_state(spark)
    streams = [stream_table(spark, path, max_files_per_trigger=max_files_per_trigger)
               .select(P.KEY, "voyage_id", "recorded_at").withColumn("source", F.lit(name))
               for name, path in sources.items()]
    records = streams[0]
    for s in streams[1:]:
        records = records.unionByName(s)
    run_to_files(late_records(distinct_stream(records), voyages), f"{base}/alerts",
                 f"{base}/checkpoint", "late_record_alerts")
    return spark.read.parquet(f"{base}/alerts")
