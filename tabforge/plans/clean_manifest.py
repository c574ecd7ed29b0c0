"""One clean table of all manifest records, and a quarantine for those beyond simple repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import passengers as P
from tabforge.plans.manifest_reports import check_domains
from tabforge.session import cut_lineage, read_table
from tabforge.sources.tables import database_setup, table_overwrite, table_scan

DATABASE = "clean_manifests"
PUBLISHED, QUARANTINED = "records", "quarantined_records"

# How a value that breaks its rule is brought to the form of the allowed ones.
REPAIRS = {"Sex": ("sex", F.lower), "Embarked": ("embarked", F.upper)}


def repaired_records(records: DataFrame, voyages: DataFrame, ports: DataFrame) -> DataFrame:
    """``records`` with ``stored`` (the repaired columns as they were), ``repaired`` (whether
    one was changed) and ``rules``, those still broken after the repair."""
    checked = check_domains(records, voyages, ports)
    stored = F.struct(*REPAIRS).alias("stored")
    values = {c: F.when(F.array_contains("rules", rule), fold(F.trim(c))).otherwise(F.col(c)).alias(c)
              for c, (rule, fold) in REPAIRS.items()}
    changed = checked.select(*[values.get(c, F.col(c)) for c in records.columns], stored)
    same = F.struct(*REPAIRS).eqNullSafe(F.col("stored"))
    return check_domains(changed.withColumn("repaired", ~same), voyages, ports)


def publish_records(records: DataFrame, voyages: DataFrame, ports: DataFrame,
                    database: str = DATABASE) -> tuple[DataFrame, DataFrame]:
    """Replace the clean table and the quarantine table; return both.

    Every distinct record goes to exactly one of them: to the clean table with its repaired
    values, or to quarantine with its values as stored and the rules that it still breaks.
    """
    database_setup(records.sparkSession, database)
    checked = cut_lineage(repaired_records(records.distinct(), voyages, ports))
    valid = F.size("rules") == 0
    as_stored = [F.col(f"stored.{c}").alias(c) if c in REPAIRS else F.col(c) for c in records.columns]
    tables = {PUBLISHED: checked.where(valid).select(*records.columns, "repaired"),
              QUARANTINED: checked.where(~valid).select(*as_stored, "rules")}
    clean, quarantined = (
        table_scan(df.sparkSession, table_overwrite(df, f"`{database}`.`{name}`"))
        for name, df in tables.items())
    return clean, quarantined


def publish_clean_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and publish the records of both manifests as one table."""
    train, score = (read_table(spark, folder, t).withColumn("source", F.lit(source)) for t, source in
                    (("manifest_train", "train"), ("manifest_score", "score")))
    records = train.unionByName(score, allowMissingColumns=True)
    records = records.select("source", *[c for c in records.columns if c != "source"])
    clean, _ = publish_records(records, read_table(spark, folder, "voyages"),
                               read_table(spark, folder, "ports"))
    return clean
