from pyspark.sql import functions as F

from tabforge.functions import columns as C


def test_title_extraction_rules(spark):
    names = [("Braund, Mr. Owen",), ("St. Clair, Mrs. Ann",), ("Nobody Without Title",),
             (None,), ("Smith, Countess. of X",)]
    df = spark.createDataFrame(names, "Name string")
    got = [r[0] for r in df.select(C.extract_title("Name")).collect()]
    assert got == ["Mr", "St", "", None, "Countess"]


def test_recoding_cascades_in_order(spark):
    composed = C.compose_recodings([{"a": "b"}, {"b": "c"}])
    assert composed == {"a": "c", "b": "c"}
    df = spark.createDataFrame([("Mme",), ("Dr",), ("Rev",), ("Lady",), ("Mr",), (None,)], "t string")
    got = [r[0] for r in df.select(C.recode_column("t", C.TITLE_RECODINGS)).collect()]
    assert got == ["Miss", "Mr", "Other", "Mrs", "Mr", None]


def test_recoding_a_pattern_match_names_it_few_times(spark):
    title = C.recode_column(C.extract_title("Name"), C.TITLE_RECODINGS)
    rows = spark.createDataFrame([("Roe, Mme. Ann",), ("Roe, Mr. Bo",), ("Roe",), (None,)], "Name string")
    found = rows.select("Name", title.alias("Title"))
    assert [r.Title for r in found.collect()] == ["Miss", "Mr", "", None]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") <= 2


def test_replace_values_touches_every_string_column(spark):
    df = spark.createDataFrame([("Dr", "Dr", 1)], "a string, b string, n int")
    row = C.replace_values(df, C.TITLE_RECODINGS).first()
    assert (row["a"], row["b"], row["n"]) == ("Mr", "Mr", 1)


def test_coerce_numeric(spark):
    cases = [("7", 7.0), ("1e3", 1000.0), (" 3.4e+01 ", 34.0), ("-0.5", -0.5), (".5", 0.5),
             ("NaN", None), ("unknown", None), ("", None), ("1d", None), ("1f", None),
             ("inf", float("inf")), ("-Infinity", float("-inf")), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "x string")
    got = [r[0] for r in df.select(C.coerce_numeric("x")).collect()]
    assert got == [want for _, want in cases]


def test_presence_and_sum(spark):
    df = spark.createDataFrame([("", 1, 2), (None, 1, None)], "c string, a int, b int")
    rows = df.select(C.presence_flag("c").alias("p"), C.sum_columns("a", "b").alias("s")).collect()
    assert [(r.p, r.s) for r in rows] == [(True, 3), (False, None)]


def test_rename_skips_absent_and_fill_missing(spark):
    df = spark.createDataFrame([(None, "x")], "a double, b string")
    out = C.rename_columns(df, {"a": "A", "zz": "ZZ"})
    assert out.columns == ["A", "b"]
    filled = C.fill_missing(out, {"A": 2.5, "b": None}).first()
    assert (filled.A, filled.b) == (2.5, "x")
