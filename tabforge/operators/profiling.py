"""Column summaries: profiles, modes, cheap distinct counts, quantiles and hot keys.

Every summary is a distributed aggregation whose result is model-sized (one row per
column, or a bounded candidate list); no row-level data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import value_text

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, distinct non-null values, empty strings,
    and min/max/mean/sample stddev for numeric columns.

    One pass without a shuffle gives all but the distinct values. Those are counted over
    narrow (column, value) pairs, which tasks deduplicate before they are shuffled.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    rows, pairs = [], []
    none = F.lit(None).cast("double")
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        text, numeric = isinstance(f.dataType, T.StringType), _is_numeric(f.dataType)
        aggs += [F.count(c).alias(f"n{i}"),
                 (F.count_if(c == "") if text else F.lit(0).cast("bigint")).alias(f"e{i}")]
        if numeric:
            x = c.cast("double")
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                     F.avg(x).alias(f"mu{i}"), F.stddev_samp(x).alias(f"sd{i}")]
        # Adding zero makes one value of -0.0 and 0.0, which compare as equal.
        fraction = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        pairs.append(F.struct(F.lit(i).alias("place"),
                              (c + F.lit(0.0) if fraction else c).cast("string").alias("value")))
        rows.append(F.struct(
            F.lit(i).alias("place"), F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("n_rows"), (F.col("__rows") - F.col(f"n{i}")).alias("n_null"),
            F.col(f"e{i}").alias("n_empty"),
            *[(F.col(f"{part}{i}") if numeric else none).alias(name) for part, name in
              (("lo", "min_num"), ("hi", "max_num"), ("mu", "mean"), ("sd", "stddev"))]))
    summary = df.agg(*aggs).select(F.inline(F.array(*rows)))
    distinct = (df.select(F.inline(F.array(*pairs))).where("value is not null").distinct()
                .groupBy("place").agg(F.count(F.lit(1)).alias("n_distinct")))
    return summary.join(distinct, "place", "left").select(
        "column", "data_type", "n_rows", "n_null",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "n_empty",
        "min_num", "max_num", "mean", "stddev")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into (column, num, text): numbers as doubles, others as text."""
    structs = []
    for name in columns:
        dt = df.schema[name].dataType
        num = F.col(name).cast("double") if _is_numeric(dt) else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if _is_numeric(dt) else value_text(name, dt)
        structs.append(F.struct(F.lit(name).alias("column"), num.alias("num"),
                                text.alias("text")))
    return df.select(F.inline(F.array(*structs)))


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each column; ties go to the smallest value.

    Values are counted with a partially aggregated group-by, then the best value per
    column is a ``min`` over (missing, -count, value) structs, so no column's values are
    ever gathered in one place. An all-null column gets null modes and frequency 0.
    """
    counted = (_long_values(df, columns)
               .groupBy("column", "num", "text").agg(F.count(F.lit(1)).alias("n")))
    missing = F.col("num").isNull() & F.col("text").isNull()
    best = counted.groupBy("column").agg(
        F.min(F.struct(missing.alias("m"), (-F.col("n")).alias("neg"),
                       F.col("num").alias("num"), F.col("text").alias("text"))).alias("b"))
    return best.select(
        "column",
        F.when(~F.col("b.m"), F.col("b.text")).alias("mode_text"),
        F.when(~F.col("b.m"), F.col("b.num")).alias("mode_num"),
        F.when(~F.col("b.m"), -F.col("b.neg")).otherwise(F.lit(0)).cast("bigint")
        .alias("frequency"),
    )


def _sketch_input(df: DataFrame, name: str) -> Column:
    """Column in a type the HLL sketch accepts: ints, longs and text as they are,
    anything else as its text (distinct values keep distinct texts)."""
    dt = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    return c.cast("string")


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14,
                           merge_groups: int = 512) -> DataFrame:
    """Distinct non-null values per column from mergeable HyperLogLog sketches, in one pass.

    Sketches are built per input partition and merged in two levels: first into
    ``merge_groups`` groups (spread over many reducers), then into one, so the final
    task merges a bounded number of sketches however many tasks read the table. With
    ``lg_config_k = 14`` the relative standard error is about 0.8%. A sketch of up to a
    thousand values still lists their hashes, so small counts are exact.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(merge_groups)).alias("__g")
    partial = df.groupBy(group).agg(*[F.hll_sketch_agg(_sketch_input(df, c), lg_config_k)
                                      .alias(f"s{i}") for i, c in enumerate(df.columns)])
    merged = partial.agg(*[F.hll_sketch_estimate(F.hll_union_agg(f"s{i}")).alias(f"a{i}")
                           for i in range(len(df.columns))])
    return merged.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("bigint")
                 .alias("approx_distinct")) for i, c in enumerate(df.columns)])))


def approx_quantiles(df: DataFrame, group_col: str, value_cols: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Per group and column, quantiles with rank error at most 1/accuracy of the values."""
    aggs = [F.percentile_approx(F.col(c), list(probs), accuracy).alias(c) for c in value_cols]
    grouped = df.groupBy(group_col).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"),
                        F.col(c)[k].alias("value"))
               for c in value_cols for k, q in enumerate(probs)]
    return grouped.select(group_col, F.inline(F.array(*structs)))


def hot_keys(df: DataFrame, columns: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Values holding more than ``min_share`` of all rows, with estimated counts.

    Each column's most frequent values come from a mergeable sketch over all rows, in one
    pass. It tracks enough values to keep counts within a tenth of ``min_share``, so every
    value above ``min_share`` is found and none below half of it.
    """
    most, tracked = int(2 / min_share), int(100 / min_share)
    texts = df.select(*[value_text(c, df.schema[c].dataType).alias(f"v{i}")
                        for i, c in enumerate(columns)])
    found = texts.agg(F.count(F.lit(1)).alias("n"), *[
        F.expr(f"approx_top_k(v{i}, {most}, {tracked})").alias(f"t{i}")
        for i in range(len(columns))])
    tops = [found.select("n", F.lit(c).alias("column"), F.inline(f"t{i}").alias("value", "est_count"))
            for i, c in enumerate(columns)]
    every = tops[0]
    for top in tops[1:]:
        every = every.unionByName(top)
    return (every.where(F.col("value").isNotNull() & (F.col("est_count") > 0.75 * min_share * F.col("n")))
            .select("column", "value", "est_count"))
