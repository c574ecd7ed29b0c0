"""Manifest CSV export files ingested as they land in a folder.

Training and scoring exports have different headers, so each kind is its own file
stream with its CSV schema declared up front (every field read as text, plus a column
for malformed records). Spark's CSV reader skips each file's header and blank lines,
drops trailing carriage returns, undoes quoting, and in permissive mode puts a record
whose field count differs from the schema into the malformed-record column.

Each micro-batch is typed as the batch ingest types parsed lines, and written under
``<table>/batch_id=<id>``, replacing that folder: a batch replayed after a failure
rewrites its own folder instead of appending twice, so with the checkpoint's record
of processed files every file's records are stored exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import passengers as P
from tabforge.plans.exports import typed_columns
from tabforge.sources import csv_lines as L
from tabforge.sources.text_lines import numbered_lines
from tabforge.streaming.manifest_streams import list_in_few_tasks, run_batches
from tabforge.session import path_exists

MALFORMED = "_malformed"
KINDS = {"train": P.TRAIN_HEADER, "score": P.SCORE_HEADER}


def csv_schema(header: str) -> str:
    """All header fields as text, plus the malformed-record column."""
    return ", ".join([f"`{c}` string" for c in header.split(",")] + [f"`{MALFORMED}` string"])


def export_file_stream(spark: SparkSession, landing: str, kind: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files of one kind ('train' or 'score') arriving anywhere below
    ``landing``, one row per record with ``file_name`` relative to ``landing``."""
    reader = (spark.readStream.schema(csv_schema(KINDS[kind]))
              .option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", MALFORMED)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", f"*-{kind}.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing).withColumn("file_name", name_below(landing, "_metadata.file_path"))


def name_below(landing: str, path: str) -> Column:
    """A file's path relative to the landing folder."""
    root = re.escape(landing.rstrip("/").removeprefix("file:"))
    return F.regexp_extract(F.col(path), f"^(?:file:/*(?=/))?{root}/(.*)$", 1)


def prepared_batch(batch: DataFrame, kind: str) -> DataFrame:
    present = set(batch.columns)

    def value_of(name: str):
        return F.col(f"`{name}`") if name in present else F.lit(None).cast("string")

    return (batch.where(F.col(MALFORMED).isNull())
            .select(*typed_columns(value_of), F.lit(kind).alias("kind"), "file_name"))


def quarantined_batch(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col(MALFORMED).isNotNull())
            .select("file_name", F.col(MALFORMED).alias("line")))


def ingest_export_files(spark: SparkSession, landing: str, base: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest export files that arrived in ``landing`` since the last run into the
    prepared tables ``base``/prepared_<kind> (malformed records into
    ``base``/quarantine_<kind>); return both prepared tables."""
    list_in_few_tasks(spark)
    out = None
    for kind in KINDS:
        stream = export_file_stream(spark, landing, kind, max_files_per_trigger)

        def write(batch: DataFrame, batch_id: int, kind: str = kind) -> None:
            batch = batch.persist()
            (prepared_batch(batch, kind).write.mode("overwrite")
             .parquet(f"{base}/prepared_{kind}/batch_id={batch_id}"))
            (quarantined_batch(batch).write.mode("overwrite")
             .parquet(f"{base}/quarantine_{kind}/batch_id={batch_id}"))
            batch.unpersist()

        run_batches(stream, write, f"{base}/checkpoint_{kind}", f"ingest_exports_{kind}")
        table = prepared_table(spark, base, kind)
        if table is not None:
            out = table if out is None else out.unionByName(table)
    return out


def prepared_table(spark: SparkSession, base: str, kind: str) -> DataFrame | None:
    """The stored prepared rows of one kind (without the batch folder column)."""
    path = f"{base}/prepared_{kind}"
    return spark.read.parquet(path).drop("batch_id") if path_exists(spark, path) else None


def quarantine_export_lines(spark: SparkSession, landing: str, base: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the malformed lines of all files that arrived in ``landing`` since the last run to
    the quarantine table below ``base``; return the table.

    A malformed line has another number of fields than its file's header. It is stored with its
    file, its number and its full text, so that it can be found and mended. Files must land
    whole. A batch that is repeated after a stop replaces its own rows, so no line is lost or
    stored twice.
    """
    list_in_few_tasks(spark)
    reader = (spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
              .option("lineSep", "\n"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.text(landing).select("value", "_metadata")
    table = f"{base}/quarantined_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).withColumn("file_name", name_below(landing, "file")).drop("file")
        (L.malformed(L.classify_lines(lines)).write.mode("overwrite")
         .parquet(f"{table}/batch_id={batch_id}"))

    run_batches(stream, write, f"{base}/checkpoint_quarantine", "quarantine_export_lines")
    columns = "file_name string, line_no int, line string, n_fields int, expected_fields int"
    return (spark.read.schema(columns).parquet(table).drop("batch_id") if path_exists(spark, table)
            else spark.createDataFrame([], columns))
