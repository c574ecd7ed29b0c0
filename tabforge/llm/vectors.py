"""What the vector operators share: which rows take part, and as what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, *others: str) -> DataFrame:
    """(vec_id, vector as array<double>, others) of the rows with a whole, finite vector.

    A vec_id that occurs more than once counts once, with the smallest of its rows.
    """
    vector = F.col("embedding").cast("array<double>")
    # Comparisons with null are null, so a null component also fails this test.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                      & ~F.isnan(x))
    row = F.struct(vector.alias("vector"), *others)
    return (table.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
            .groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*"))
