"""Session helpers: where a job keeps the tables, models and stream progress it stores.

A job stores its outputs below a *workspace*: the shared folder named by the
session setting ``spark.checkpoint.dir`` (on a cluster this must be a folder every
executor sees, such as an object-store or HDFS path). The setting is read from the
session; only when it is unset (a local run or a test) does ``workspace`` create a
private folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """Return the shared root folder for stored tables, models and stream state.

    A cluster's executors don't share a local folder, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tabforge-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a store that can't be reached is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, never used folder below the workspace, for one run of one job."""
    return f"{workspace(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and restart lineage there.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Store ``df`` in the workspace and read it back.

    For rows that several jobs read: each of them reads only the columns it needs, compressed,
    and nothing is computed again.
    """
    folder = fresh_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def build_session(master: str = "local[*]", app: str = "tabforge") -> SparkSession:
    """Session with the settings the jobs are tuned for (adaptive execution on)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python code inside tasks need the package on every executor. When
    the application was submitted with the package in ``--py-files`` this is already
    so; otherwise the package is zipped and added to the context, which copies it to
    each executor.
    """
    import os
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tabforge-pkg-"), "tabforge.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
