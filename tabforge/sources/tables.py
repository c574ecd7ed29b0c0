"""Catalog databases, managed tables, session views and partitioned folders."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import fresh_folder

VERSIONS = "tabforge.versions"


def database_setup(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` if absent, at a fresh shared location, and make it current."""
    if location is None:
        location = fresh_folder(spark, "warehouse") + f"/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(name)
    return name


def table_overwrite(df: DataFrame, qualified_name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> str:
    """Create a table or replace its contents and schema.

    The rows go into a folder of their own, and then the table is pointed to it. Earlier
    versions stay in their folders, so results that were read from the table before stay
    readable, and ``df`` may itself read the table. ``table_versions`` lists them.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "tables")
    df.write.format(fmt).partitionBy(*(partition_by or [])).save(folder)
    return _switch_table(spark, qualified_name, folder, fmt)


def _switch_table(spark: SparkSession, qualified_name: str, folder: str, fmt: str) -> str:
    """Make the rows in ``folder`` the table's current version."""
    earlier = (table_versions(spark, qualified_name)
               if spark.catalog.tableExists(qualified_name.replace("`", "")) else [])
    versions = json.dumps([*earlier, folder])
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(f"CREATE TABLE {qualified_name} USING {fmt} LOCATION '{folder}' "
              f"TBLPROPERTIES ('{VERSIONS}' = '{versions}')")
    if spark.sql(f"SHOW CREATE TABLE {qualified_name}").first()[0].find("PARTITIONED BY") >= 0:
        spark.sql(f"MSCK REPAIR TABLE {qualified_name}")
    return qualified_name


def restore_version(spark: SparkSession, qualified_name: str, folder: str, fmt: str = "parquet") -> str:
    """Make an earlier version, one of ``table_versions``, current again; it becomes the last."""
    if folder not in table_versions(spark, qualified_name):
        raise ValueError(f"{folder} holds no version of {qualified_name}")
    return _switch_table(spark, qualified_name, folder, fmt)


def table_versions(spark: SparkSession, qualified_name: str) -> list[str]:
    """Folders of all versions of a table, the current one last."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").where(F.col("key") == VERSIONS).collect()
    return json.loads(rows[0]["value"]) if rows else []


def table_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    return spark.read.table(qualified_name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view and return the view queried through SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM `{name}`")


def write_partitions(df: DataFrame, folder: str, partition_by: list[str],
                     replace_all: bool = False, rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by columns; by default only the partitions present in
    ``df`` are replaced and every other partition of the folder stays untouched.

    Rows are dealt out by partition and rebalanced by size: tasks share a very large
    partition (a hot key), and small ones are written together.
    """
    mode = "static" if replace_all else "dynamic"
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", mode)
       .option("maxRecordsPerFile", rows_per_file)
       .partitionBy(*partition_by)
       .parquet(folder))
