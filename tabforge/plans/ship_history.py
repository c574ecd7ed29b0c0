"""What was known about survival on a ship when a record was entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.history import totals_before
from tabforge.operators.joins import join_bounded
from tabforge.plans import passengers as P
from tabforge.plans.features import DATABASE, qualified
from tabforge.session import read_table
from tabforge.sources.tables import database_setup, table_overwrite, table_scan

SHIP_HISTORY = "ship_history"


def ship_history(train: DataFrame, score: DataFrame, voyages: DataFrame) -> DataFrame:
    """Per record of both manifests: how many labelled records of its ship had a known outcome
    before the record was entered (ship_records), and how many of them survived.

    An outcome is known once the record is entered and its sailing has departed. Names that
    differ in case or outer spaces only are one ship. A record without a sailing in ``voyages``
    has no history and adds to none. Repeated records count once.
    """
    columns = [P.KEY, "voyage_id", "recorded_at"]
    labelled = P.distinct_records(train, [*columns, P.LABEL])
    ships = voyages.select("voyage_id", F.lower(F.trim("ship_name")).alias("ship"), "departed_at")
    outcomes = join_bounded(labelled, ships, ["voyage_id"]).select(
        "ship", F.greatest("recorded_at", "departed_at").alias("recorded_at"),
        F.lit(1).alias("ship_records"),
        F.when(F.col(P.LABEL) == 1, 1).otherwise(0).alias("ship_survivors"))
    records = (labelled.select(F.lit("train").alias("source"), *columns).unionByName(
        P.distinct_records(score, columns).select(F.lit("score").alias("source"), *columns)))
    rows = join_bounded(records, ships.drop("departed_at"), ["voyage_id"], how="left")
    found = totals_before(rows, outcomes, "ship", "recorded_at", ["ship_records", "ship_survivors"])
    n, survivors = (F.col(c).cast("bigint") for c in ("ship_records", "ship_survivors"))
    return found.select("source", *columns, n.alias("ship_records"), survivors.alias("ship_survivors"),
                        F.when(n > 0, survivors / n).alias("ship_survival_rate"))


def ship_history_features(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Store every record's ship history in a table, one row per source and PassengerId."""
    database_setup(spark, database)
    rows = ship_history(*(read_table(spark, folder, t) for t in
                          ("manifest_train", "manifest_score", "voyages")))
    return table_scan(spark, table_overwrite(rows, qualified(SHIP_HISTORY, database)))
