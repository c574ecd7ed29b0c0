from pyspark.sql import functions as F

from tabforge.operators import profiling


def test_approx_distinct_within_five_percent_and_exact_when_small(spark):
    df = (spark.range(0, 60000).repartition(7)
          .select(F.col("id"), (F.col("id") % 37).alias("small"),
                  F.concat(F.lit("k"), (F.col("id") % 20011).cast("string")).alias("text"),
                  (F.col("id") / 3.0).alias("x"),
                  F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 11).alias("nulls")))
    got = {r.column: r.approx_distinct for r in profiling.approx_distinct_counts(df).collect()}
    exact = df.agg(*[F.countDistinct(c).alias(c) for c in df.columns]).first().asDict()
    for c in df.columns:
        if exact[c] < 100:
            assert got[c] == exact[c], c
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_profile_counts_values_exactly(spark):
    rows = [(1, "a", 0.0), (2, "", -0.0), (2, None, None), (None, "A", 2.5), (3, "a", 2.5)]
    got = {r.column: r for r in profiling.profile_table(
        spark.createDataFrame(rows, "i int, s string, x double")).collect()}
    assert [(c, got[c].n_rows, got[c].n_null, got[c].n_distinct, got[c].n_empty)
            for c in "isx"] == [("i", 5, 1, 3, 0), ("s", 5, 1, 3, 1), ("x", 5, 1, 2, 0)]
    assert (got["x"].min_num, got["x"].max_num, got["x"].mean) == (0.0, 2.5, 1.25)
    assert got["s"].mean is None and got["i"].data_type == "int"


def test_hot_keys_are_found_among_many_rows(spark):
    # In every thousand rows: twelve of one key, four of another, the rest all different.
    place = F.col("id") % 1000
    df = spark.range(0, 400_000).repartition(6).select(
        F.when(place < 12, "hot").when(place < 16, "warm")
        .otherwise(F.col("id").cast("string")).alias("k"),
        F.when(place < 500, F.lit(7)).alias("mostly_null"))
    got = {(r.column, r.value): r.est_count for r in profiling.hot_keys(df, ["k", "mostly_null"]).collect()}
    assert set(got) == {("k", "hot"), ("mostly_null", "7")}
    assert abs(got["k", "hot"] - 4800) <= 400 and abs(got["mostly_null", "7"] - 200_000) <= 400


def test_modes_prefer_the_smallest_of_equally_frequent_values(spark):
    df = spark.createDataFrame([(2, "b", None), (1, "a", None), (2, "a", None), (1, "b", None)],
                               "i int, s string, none string")
    got = {r.column: (r.mode_num, r.mode_text, r.frequency)
           for r in profiling.column_modes(df, df.columns).collect()}
    assert got == {"i": (1.0, None, 2), "s": (None, "a", 2), "none": (None, None, 0)}
