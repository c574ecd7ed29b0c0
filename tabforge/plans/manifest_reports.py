"""Reports over the passenger manifests: data quality, survival summaries, profiles.

Each job takes ``(spark, folder)`` where ``folder`` holds the manifest tables as
Parquet, reads whole tables, and returns a DataFrame. "Distinct rows" means one row
per PassengerId: rows sharing a PassengerId are exact copies, so deduplication is a
key-only ``dropDuplicates`` (a partially aggregated shuffle on the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import columns as C
from tabforge.operators import profiling
from tabforge.operators.joins import bounded_broadcast, join_bounded
from tabforge.operators.preprocess import category_counts
from tabforge.plans import passengers as P
from tabforge.session import read_table
from tabforge.sources.tables import database_setup, table_overwrite, table_scan

CHECKS_DATABASE = "manifest_checks"
QUARANTINED_RECORDS = "quarantined_records"


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_train")


def _score(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_score")


def _distinct_train(spark, folder, columns: list[str] | None = None) -> DataFrame:
    return P.distinct_records(_train(spark, folder), columns)


def _distinct_score(spark, folder, columns: list[str] | None = None) -> DataFrame:
    return P.distinct_records(_score(spark, folder), columns)


def _both_distinct(spark, folder, columns: list[str]) -> DataFrame:
    """Distinct records of both manifests with a ``source`` column; Survived null for score."""
    t = _distinct_train(spark, folder, columns).withColumn("source", F.lit("train"))
    score_cols = [c for c in columns if c != "Survived"]
    s = (_distinct_score(spark, folder, score_cols).withColumn("source", F.lit("score"))
         .withColumn("Survived", F.lit(None).cast("int")))
    return t.select(*columns, "source").unionByName(s.select(*columns, "source"))


def dedupe_manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with its number of copies.

    Copies are equal in every column, so grouping by the whole row is grouping by
    record; all grouping keys keep the aggregation hash-based with a partial step.
    """
    df = _train(spark, folder)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def with_share(counts: DataFrame, count_col: str = "n_rows", share_col: str = "share") -> DataFrame:
    """Append ``count / total count`` to a small grouped result.

    The total is one aggregated row joined by a constant key (a one-row broadcast),
    so no window has to gather the groups into one partition.
    """
    total = counts.agg(F.sum(count_col).alias("__total")).withColumn("__one", F.lit(1))
    joined = counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.withColumn(share_col, F.col(count_col) / F.col("__total")).drop(
        "__one", "__total")


def preview_manifest_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A handful of raw labelled rows, in no stated order."""
    return _train(spark, folder).limit(n)


def profile_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, missing, exact distinct, empty strings and numeric statistics per column."""
    return profiling.profile_table(_train(spark, folder))


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each feature column over distinct labelled records."""
    feats = P.add_features(_distinct_train(spark, folder))
    return profiling.column_modes(feats, P.PLAYERS)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors and non-survivors among distinct labelled records, with their shares."""
    df = _distinct_train(spark, folder, ["Survived"])
    counts = df.groupBy("Survived").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_share(counts).select("Survived", "n_rows", "share")


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw honorific of every distinct record of both manifests."""
    t = _distinct_train(spark, folder).select(P.KEY, "Name")
    s = _distinct_score(spark, folder).select(P.KEY, "Name")
    return t.unionByName(s).withColumn("raw_title", C.extract_title("Name"))


def title_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled records by raw and recoded title, with survival rate."""
    df = _distinct_train(spark, folder).withColumn("raw_title", C.extract_title("Name"))
    df = df.withColumn("title", C.recode_column("raw_title", C.TITLE_RECODINGS))
    return df.groupBy("raw_title", "title").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.avg("Survived").alias("survival_rate"))


def recode_values_any_string_column(spark: SparkSession, folder: str) -> DataFrame:
    """The four recoding dictionaries applied, in order, to every string column."""
    df = (_distinct_score(spark, folder).withColumn("raw_title", C.extract_title("Name"))
          .select(P.KEY, "Name", "Sex", "Ticket", "Cabin", "Embarked", "raw_title"))
    return C.replace_values(df, C.TITLE_RECODINGS)


def mode_values(feats: DataFrame, columns: list[str]) -> dict[str, object]:
    """Column → mode as a Python value (None when the column is all null)."""
    out = {}
    for r in profiling.column_modes(feats, columns).collect():
        dt = feats.schema[r["column"]].dataType.simpleString()
        if r["mode_num"] is not None:
            out[r["column"]] = int(r["mode_num"]) if dt in ("int", "bigint") else r["mode_num"]
        elif r["mode_text"] is not None:
            out[r["column"]] = (r["mode_text"] == "true") if dt == "boolean" else r["mode_text"]
        else:
            out[r["column"]] = None
    return out


def fill_missing_with_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring feature rows with every null replaced by the training mode of its column."""
    modes = mode_values(P.add_features(_distinct_train(spark, folder)), P.PLAYERS)
    feats = P.add_features(_distinct_score(spark, folder))
    filled = C.fill_missing(feats, modes)
    return filled.select(P.KEY, *P.PLAYERS)


UNSEEN_COLUMNS = ["HasCabin", "Cabin", "Embarked", "FamilySize", "PassengerClass", "Sex", "Title"]


def unseen_categories_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring category values never seen in training (null counts as a value)."""
    train = category_counts(P.add_features(_distinct_train(spark, folder)), UNSEEN_COLUMNS)
    score = category_counts(P.add_features(_distinct_score(spark, folder)), UNSEEN_COLUMNS)
    seen = train.select("column", "text")
    unseen = score.join(seen, (score["column"] == seen["column"])
                        & score["text"].eqNullSafe(seen["text"]), "left_anti")
    return unseen.select("column", F.col("text").alias("value"), "n_rows")


def survival_by_title_and_cabin(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate by recoded title and cabin ownership."""
    feats = P.add_features(_distinct_train(spark, folder))
    return feats.groupBy("Title", "HasCabin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("FamilySize").alias("mean_family_size"),
        F.avg("Survived").alias("survival_rate"))


def survival_by_class_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    df = _distinct_train(spark, folder, ["Pclass", "Sex", "Survived", "Age"])
    return df.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("Survived").cast("bigint").alias("survivors"),
        (F.sum("Survived") / F.count(F.lit(1))).alias("survival_rate"),
        F.avg("Age").alias("mean_age"))


def survival_by_voyage(spark: SparkSession, folder: str) -> DataFrame:
    """Per sailing: records, survival rate and load against its berths.

    Records are aggregated per voyage first, so the join is sailing-sized on both sides.
    """
    per = _distinct_train(spark, folder, ["voyage_id", "Survived"]).groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("Survived").alias("survival_rate"))
    voyages = read_table(spark, folder, "voyages").select("voyage_id", "ship_name",
                                                          "departed_at", "capacity")
    out = per.join(voyages, "voyage_id", "left")
    return out.select("voyage_id", "ship_name", "departed_at", "capacity", "n_records",
                      "survival_rate", F.try_divide("n_records", "capacity").alias("load"))


def survival_by_embarkation_port(spark: SparkSession, folder: str) -> DataFrame:
    per = _distinct_train(spark, folder, ["Embarked", "Survived", "Fare"]).groupBy("Embarked").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("Survived").alias("survival_rate"),
        F.avg("Fare").alias("mean_fare"))
    ports = read_table(spark, folder, "ports").select(F.col("port_code"), "port_name")
    out = per.join(ports, per["Embarked"] == ports["port_code"], "left")
    return out.select("Embarked", "port_name", "n_rows", "survival_rate", "mean_fare")


def fare_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    df = _both_distinct(spark, folder, ["Pclass", "Fare"])
    return df.groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Fare").isNull()).alias("n_fare_null"),
        F.count_if(F.col("Fare") == 0).alias("n_fare_zero"),
        F.min("Fare").alias("min_fare"), F.max("Fare").alias("max_fare"),
        F.avg("Fare").alias("mean_fare"), F.stddev_pop("Fare").alias("stddev_fare"))


def age_band_survival(spark: SparkSession, folder: str) -> DataFrame:
    df = _distinct_train(spark, folder, ["Age", "Survived"])
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    return df.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("Survived").alias("survival_rate"))


def family_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    feats = _distinct_train(spark, folder, ["SibSp", "Parch", "Survived"]).withColumn(
        "FamilySize", C.sum_columns("SibSp", "Parch"))
    counts = feats.groupBy("FamilySize").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.avg("Survived").alias("survival_rate"))
    return with_share(counts).select("FamilySize", "n_rows", "share", "survival_rate")


def ticket_party_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Travel parties: passengers sharing a ticket text, across both manifests."""
    df = _both_distinct(spark, folder, ["Ticket", "Fare", "voyage_id", "Survived"])
    return df.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("party_size"),
        F.count_if(F.col("source") == "train").alias("n_labelled"),
        F.coalesce(F.sum("Survived"), F.lit(0)).cast("bigint").alias("survivors"),
        F.countDistinct("Fare").alias("n_fares"),
        F.countDistinct("voyage_id").alias("n_voyages"))


def late_records(records: DataFrame, voyages: DataFrame) -> DataFrame:
    """Records entered after their sailing departed, with the delay in whole seconds
    (rounded down). Works on batch and streaming records alike."""
    v = bounded_broadcast(voyages.select("voyage_id", "departed_at"))
    joined = records.join(v, "voyage_id")
    delay = (F.unix_micros(F.col("recorded_at").cast("timestamp"))
             - F.unix_micros(F.col("departed_at").cast("timestamp")))
    return (joined.where(F.col("recorded_at") > F.col("departed_at"))
            .select(P.KEY, "source", "voyage_id", "recorded_at", "departed_at",
                    F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds")))


def late_manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records entered after their sailing departed, with the delay in whole seconds.

    The sailings table is small and joined by key; a hot sailing only means many rows
    meet the same voyage row, which a broadcast or skew-split join absorbs.
    """
    df = _both_distinct(spark, folder, [P.KEY, "voyage_id", "recorded_at"])
    return late_records(df, read_table(spark, folder, "voyages"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_counts(_train(spark, folder))


def approx_age_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    df = _both_distinct(spark, folder, ["Pclass", "Age", "Fare"])
    return profiling.approx_quantiles(df, "Pclass", ["Age", "Fare"])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["voyage_id", "Ticket"]
    df = _train(spark, folder).select(*cols).unionByName(_score(spark, folder).select(*cols))
    return profiling.hot_keys(df, cols)


def null_pattern_report(spark: SparkSession, folder: str) -> DataFrame:
    df = _both_distinct(spark, folder, ["Age", "Fare", "Cabin", "Embarked"])
    return df.groupBy(
        "source", F.col("Age").isNull().alias("age_missing"),
        F.col("Fare").isNull().alias("fare_missing"),
        F.col("Cabin").isNull().alias("cabin_missing"),
        F.col("Embarked").isNull().alias("embarked_missing"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def title_extraction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    df = _both_distinct(spark, folder, [P.KEY, "Name"]).withColumn(
        "raw_title", C.extract_title("Name"))
    bad = (F.col("raw_title") == "") | ~F.col("raw_title").isin(*P.KNOWN_TITLES)
    return df.where(bad).select(P.KEY, "source", "Name", "raw_title")


def train_score_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["Age", "Fare", "FamilySize", "PassengerClass"]
    t = P.add_features(_distinct_train(spark, folder)).withColumn("source", F.lit("train"))
    s = P.add_features(_distinct_score(spark, folder)).withColumn("source", F.lit("score"))
    both = t.select("source", *cols).unionByName(s.select("source", *cols))
    aggs = []
    for c in cols:
        for src in ("train", "score"):
            x = F.when(F.col("source") == src, F.col(c).cast("double"))
            n = F.count_if(F.col("source") == src)
            aggs += [F.avg(x).alias(f"{src}_mean_{c}"),
                     ((n - F.count(x)) / n).alias(f"{src}_null_{c}")]
    row = both.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"train_mean_{c}").alias("train_mean"),
                        F.col(f"score_mean_{c}").alias("score_mean"),
                        F.col(f"train_null_{c}").alias("train_null_share"),
                        F.col(f"score_null_{c}").alias("score_null_share"),
                        (F.col(f"score_mean_{c}") - F.col(f"train_mean_{c}")).alias("mean_diff"))
               for c in cols]
    return row.select(F.inline(F.array(*structs)))


def check_domains(records: DataFrame, voyages: DataFrame, ports: DataFrame) -> DataFrame:
    """``records`` with ``rules``, the names of the domain rules that each one breaks.

    Nulls break no rule. All rules are checked in one pass: known port codes and sailings
    are looked up in their tables, which are broadcast as long as they are small.
    """
    port_codes = ports.select(F.col("port_code").alias("Embarked"), F.lit(True).alias("_port"))
    sailings = voyages.select("voyage_id", F.lit(True).alias("_voyage"))
    looked_up = join_bounded(join_bounded(records, port_codes.distinct(), ["Embarked"], how="left"),
                             sailings.distinct(), ["voyage_id"], how="left")
    rules = {
        "pclass": ~F.col("Pclass").isin(1, 2, 3),
        "sex": ~F.col("Sex").isin("male", "female"),
        "age": (F.col("Age") < 0) | (F.col("Age") > 120),
        "fare": F.col("Fare") < 0,
        "sibsp": F.col("SibSp") < 0,
        "parch": F.col("Parch") < 0,
        "embarked": F.col("Embarked").isNotNull() & F.col("_port").isNull(),
        "voyage": F.col("voyage_id").isNotNull() & F.col("_voyage").isNull(),
        "survived": ~F.col("Survived").isin(0, 1),
    }
    broken = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))
    return looked_up.select(*records.columns, broken.alias("rules"))


def quarantine_invalid(records: DataFrame, voyages: DataFrame, ports: DataFrame,
                       database: str = CHECKS_DATABASE) -> tuple[DataFrame, DataFrame]:
    """Store the records that break a domain rule, once each and with their rules, in the
    quarantine table. Returns that table and the other records, unchanged."""
    spark = records.sparkSession
    checked = check_domains(records, voyages, ports)
    database_setup(spark, database)
    name = f"`{database}`.`{QUARANTINED_RECORDS}`"
    table_overwrite(checked.where(F.size("rules") > 0).dropDuplicates(["source", P.KEY]), name)
    return table_scan(spark, name), checked.where(F.size("rules") == 0).drop("rules")


def validate_manifest_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(source, PassengerId, rule) for every domain rule that a record of either manifest
    breaks, from the quarantine table that these records are moved to."""
    records = _train(spark, folder).withColumn("source", F.lit("train")).unionByName(
        _score(spark, folder).withColumn("source", F.lit("score")), allowMissingColumns=True)
    quarantined, _ = quarantine_invalid(records, read_table(spark, folder, "voyages"),
                                        read_table(spark, folder, "ports"))
    return quarantined.select("source", P.KEY, F.explode("rules").alias("rule"))


def voyage_load_vs_capacity(spark: SparkSession, folder: str) -> DataFrame:
    df = _both_distinct(spark, folder, [P.KEY, "voyage_id"])
    per = df.groupBy("voyage_id").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_if(F.col("source") == "train").alias("labelled"))
    voyages = read_table(spark, folder, "voyages")
    out = voyages.join(per, "voyage_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return out.select(
        "voyage_id", "ship_name", "departed_at", "capacity", records.alias("records"),
        F.coalesce(F.col("labelled"), F.lit(0)).cast("bigint").alias("labelled"),
        F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None))
        .otherwise(records / F.col("capacity")).alias("load_ratio"),
        F.when(F.col("capacity").isNull(), F.lit(None).cast("boolean"))
        .otherwise(records > F.col("capacity")).alias("over_capacity"))


def cabin_deck_survival(spark: SparkSession, folder: str) -> DataFrame:
    df = _distinct_train(spark, folder, ["Cabin", "Survived"])
    deck = F.when(F.col("Cabin").isNull() | (F.col("Cabin") == ""), F.lit("none")).otherwise(
        F.substring("Cabin", 1, 1))
    return df.groupBy(deck.alias("deck")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("Survived") == 1).alias("survivors")).withColumn(
        "survival_rate", F.col("survivors") / F.col("passengers"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL stating what several reports above return, over the tables as views
# under their own names; the tests run it in DuckDB and compare.

LABEL_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train)
SELECT Survived, count(*) AS n_rows, count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY Survived
"""

SURVIVAL_BY_CLASS_AND_SEX_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train)
SELECT Pclass, Sex, count(*) AS n_rows, sum(Survived) AS survivors,
       sum(Survived) / count(*) AS survival_rate, avg(Age) AS mean_age
FROM d GROUP BY Pclass, Sex
"""

NULL_PATTERN_REPORT_SQL = """
WITH d AS (
  SELECT 'train' AS source, Age, Fare, Cabin, Embarked FROM (SELECT DISTINCT * FROM manifest_train)
  UNION ALL
  SELECT 'score' AS source, Age, Fare, Cabin, Embarked FROM (SELECT DISTINCT * FROM manifest_score))
SELECT source, Age IS NULL AS age_missing, Fare IS NULL AS fare_missing,
       Cabin IS NULL AS cabin_missing, Embarked IS NULL AS embarked_missing, count(*) AS n_rows
FROM d GROUP BY ALL
"""

FAMILY_SIZE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train)
SELECT SibSp + Parch AS FamilySize, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM d) AS share, avg(Survived) AS survival_rate
FROM d GROUP BY 1
"""

DEDUPE_MANIFEST_RECORDS_SQL = """
SELECT *, count(*) AS copies FROM manifest_train GROUP BY ALL
"""

FARE_SUMMARY_BY_CLASS_SQL = """
WITH d AS (
  SELECT Pclass, Fare FROM (SELECT DISTINCT * FROM manifest_train)
  UNION ALL
  SELECT Pclass, Fare FROM (SELECT DISTINCT * FROM manifest_score))
SELECT Pclass, count(*) AS n_rows, count(*) FILTER (WHERE Fare IS NULL) AS n_fare_null,
       count(*) FILTER (WHERE Fare = 0) AS n_fare_zero, min(Fare) AS min_fare,
       max(Fare) AS max_fare, avg(Fare) AS mean_fare, stddev_pop(Fare) AS stddev_fare
FROM d GROUP BY Pclass
"""

AGE_BAND_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train)
SELECT CAST(10 * floor(Age / 10) AS INTEGER) AS band_start, count(*) AS n_rows,
       avg(Survived) AS survival_rate
FROM d GROUP BY 1
"""

CABIN_DECK_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train)
SELECT CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'none' ELSE substr(Cabin, 1, 1) END AS deck,
       count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS survival_rate
FROM d GROUP BY 1
"""

LATE_MANIFEST_RECORDS_SQL = """
WITH d AS (
  SELECT PassengerId, 'train' AS source, voyage_id, recorded_at
  FROM (SELECT DISTINCT * FROM manifest_train)
  UNION ALL
  SELECT PassengerId, 'score' AS source, voyage_id, recorded_at
  FROM (SELECT DISTINCT * FROM manifest_score))
SELECT d.PassengerId, d.source, d.voyage_id, d.recorded_at, v.departed_at,
       CAST(floor((epoch_us(d.recorded_at) - epoch_us(v.departed_at)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM d JOIN voyages v USING (voyage_id)
WHERE d.recorded_at > v.departed_at
"""

SURVIVAL_BY_VOYAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train),
per AS (SELECT voyage_id, count(*) AS n_records, avg(Survived) AS survival_rate
        FROM d GROUP BY voyage_id)
SELECT per.voyage_id, v.ship_name, v.departed_at, v.capacity, per.n_records, per.survival_rate,
       per.n_records / v.capacity AS load
FROM per LEFT JOIN voyages v USING (voyage_id)
"""

SURVIVAL_BY_EMBARKATION_PORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train),
per AS (SELECT Embarked, count(*) AS n_rows, avg(Survived) AS survival_rate,
               avg(Fare) AS mean_fare FROM d GROUP BY Embarked)
SELECT per.Embarked, p.port_name, per.n_rows, per.survival_rate, per.mean_fare
FROM per LEFT JOIN ports p ON p.port_code = per.Embarked
"""

TICKET_PARTY_SIZES_SQL = """
WITH d AS (
  SELECT Ticket, Fare, voyage_id, Survived, 1 AS labelled FROM (SELECT DISTINCT * FROM manifest_train)
  UNION ALL
  SELECT Ticket, Fare, voyage_id, NULL AS Survived, 0 AS labelled
  FROM (SELECT DISTINCT * FROM manifest_score))
SELECT Ticket, count(*) AS party_size, sum(labelled) AS n_labelled,
       coalesce(sum(Survived), 0) AS survivors, count(DISTINCT Fare) AS n_fares,
       count(DISTINCT voyage_id) AS n_voyages
FROM d GROUP BY Ticket
"""

VOYAGE_LOAD_VS_CAPACITY_SQL = """
WITH d AS (
  SELECT DISTINCT PassengerId, voyage_id, 1 AS labelled FROM manifest_train
  UNION ALL
  SELECT DISTINCT PassengerId, voyage_id, 0 AS labelled FROM manifest_score),
per AS (SELECT voyage_id, count(*) AS records, sum(labelled) AS labelled FROM d GROUP BY voyage_id)
SELECT v.voyage_id, v.ship_name, v.departed_at, v.capacity, coalesce(per.records, 0) AS records,
       coalesce(per.labelled, 0) AS labelled,
       CASE WHEN v.capacity IS NULL OR v.capacity = 0 THEN NULL
            ELSE coalesce(per.records, 0) / v.capacity END AS load_ratio,
       CASE WHEN v.capacity IS NULL THEN NULL ELSE coalesce(per.records, 0) > v.capacity END
         AS over_capacity
FROM voyages v LEFT JOIN per USING (voyage_id)
"""

TITLE_FREQUENCIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM manifest_train),
t AS (SELECT regexp_extract(Name, '([A-Za-z]+)\\.', 1) AS raw_title, Survived FROM d)
SELECT raw_title,
       CASE WHEN raw_title IN ('Mlle', 'Mme', 'Ms') THEN 'Miss'
            WHEN raw_title IN ('Lady', 'Dona', 'Countess') THEN 'Mrs'
            WHEN raw_title IN ('Dr', 'Master', 'Major', 'Capt', 'Sir', 'Don') THEN 'Mr'
            WHEN raw_title IN ('Jonkheer', 'Col', 'Rev') THEN 'Other'
            ELSE raw_title END AS title,
       count(*) AS n_rows, avg(Survived) AS survival_rate
FROM t GROUP BY ALL
"""

# Query name -> statement, for the queries above.
REPORT_SQL = {
    "label_balance": LABEL_BALANCE_SQL,
    "survival_by_class_and_sex": SURVIVAL_BY_CLASS_AND_SEX_SQL,
    "null_pattern_report": NULL_PATTERN_REPORT_SQL,
    "family_size_distribution": FAMILY_SIZE_DISTRIBUTION_SQL,
    "dedupe_manifest_records": DEDUPE_MANIFEST_RECORDS_SQL,
    "fare_summary_by_class": FARE_SUMMARY_BY_CLASS_SQL,
    "age_band_survival": AGE_BAND_SURVIVAL_SQL,
    "cabin_deck_survival": CABIN_DECK_SURVIVAL_SQL,
    "late_manifest_records": LATE_MANIFEST_RECORDS_SQL,
    "survival_by_voyage": SURVIVAL_BY_VOYAGE_SQL,
    "survival_by_embarkation_port": SURVIVAL_BY_EMBARKATION_PORT_SQL,
    "ticket_party_sizes": TICKET_PARTY_SIZES_SQL,
    "voyage_load_vs_capacity": VOYAGE_LOAD_VS_CAPACITY_SQL,
    "title_frequencies": TITLE_FREQUENCIES_SQL,
}
