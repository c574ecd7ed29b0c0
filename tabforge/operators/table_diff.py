"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, column, old_value, new_value) for all that differs between two tables
    with one row per ``key``.

    ``change`` is 'added' or 'removed' for a row that only one of them has, with nulls beside
    it. For a row in both there is one 'changed' row per column whose values differ, with both
    values as text. Null equals only null. A column that only one table has counts as null in
    the other.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c != key]

    def packed(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast("string").alias(c)
                  for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    both = packed(old, "_old").join(packed(new, "_new"), key, "full")
    text = F.lit(None).cast("string")
    one_sided = F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
    changes = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.struct(
        F.lit("changed").alias("change"), F.lit(c).alias("column"),
        F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value"))) for c in columns]
    whole = F.array(F.struct(one_sided.alias("change"), text.alias("column"), text.alias("old_value"),
                             text.alias("new_value")))
    return both.select(key, F.inline(F.when(one_sided.isNotNull(), whole)
                                     .otherwise(F.array_compact(F.array(*changes)))))
