from datetime import datetime

from pyspark.sql import functions as F

from tabforge.plans import manifest_reports as MR
from tabforge.plans import scoring as SC
from tabforge.session import fresh_folder, read_table
from tabforge.sources.merged_table import current_buckets, merge_rows, merged_rows


def _day(n, hour=0):
    return datetime(2024, 1, n, hour)


def test_merging_survives_stops_repeats_and_other_cuts(spark):
    rows = spark.createDataFrame(
        [(1, "old", _day(1)), (2, "two", _day(1)), (1, "new", _day(3)), (3, "three", _day(3)),
         (3, "three", _day(3)), (2, "late", _day(1, 5))], "k long, v string, at timestamp")
    by_day = F.to_date("at")

    def merged(table):
        found = merged_rows(spark, table, rows.schema).collect()
        return sorted((r.k, r.v) for r in found)

    whole, daily = fresh_folder(spark, "merge"), fresh_folder(spark, "merge")
    merge_rows(rows, whole, "k", "at")
    merge_rows(rows.where(by_day == "2024-01-01"), daily, "k", "at")
    assert merged(daily) == [(1, "old"), (2, "late")]  # as after a stop
    for _ in range(2):
        merge_rows(rows.where(by_day == "2024-01-03"), daily, "k", "at")
        assert merged(daily) == merged(whole) == [(1, "new"), (2, "late"), (3, "three")]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    table, schema = fresh_folder(spark, "merge"), "k long, v string, at long"
    merge_rows(spark.createDataFrame([(k, "old", 1) for k in range(200)], schema), table, "k", "at", 16)
    before, first = current_buckets(spark, table), merged_rows(spark, table, schema)
    batch = spark.createDataFrame([(7, "new", 1), (8, "stale", 0), (900, "new", 5)], schema)
    for _ in range(2):
        merge_rows(batch, table, "k", "at")
        after = current_buckets(spark, table)
        assert 1 <= sum(before[b] != after[b] for b in before) <= 3
        stored = {r.k: r.v for r in spark.read.schema(schema).parquet(*after.values()).collect()}
        assert len(stored) == merged_rows(spark, table, schema).count() == 201
        assert (stored[7], stored[8], stored[900]) == ("new", "old", "new")
    assert first.count() == 200 and first.where("v != 'old'").count() == 0  # still readable


def test_stored_manifest_keeps_one_row_per_record(spark, small):
    train = read_table(spark, small, "manifest_train")
    got = SC.upsert_manifest_records(spark, small)
    assert got.schema.simpleString() == train.schema.simpleString()
    assert got.count() == train.distinct().count() and got.exceptAll(train.distinct()).count() == 0


def test_scored_records_are_not_scored_again(spark, small):
    table = fresh_folder(spark, "scored")
    first = SC.incremental_score_new_records(spark, small, table).count()
    again = SC.incremental_score_new_records(spark, small, table)
    batch = SC.score_manifest_batch(spark, small).select(*again.columns).distinct()
    assert first == again.count() == batch.count()
    assert again.exceptAll(batch).count() == 0


def test_each_domain_rule_sends_its_record_to_quarantine(spark):
    # Made-up records, one for each rule; the first breaks none and the last has only nulls.
    good = dict(source="train", PassengerId=0, Survived=1, Pclass=1, Sex="male", Age=30.0, Fare=1.0,
                SibSp=0, Parch=0, Embarked="S", voyage_id=1)
    broken = {"pclass": dict(Pclass=4), "sex": dict(Sex=" male"), "age": dict(Age=121.0),
              "fare": dict(Fare=-1.0), "sibsp": dict(SibSp=-1), "parch": dict(Parch=-1),
              "embarked": dict(Embarked="s"), "voyage": dict(voyage_id=9), "survived": dict(Survived=2)}
    rows = [good, *[good | change | {"PassengerId": i} for i, change in enumerate(broken.values(), 1)],
            dict.fromkeys(good) | {"source": "score", "PassengerId": 99}]
    records = spark.createDataFrame(
        [tuple(r.values()) for r in rows + rows[1:3]],
        "source string, PassengerId long, Survived int, Pclass int, Sex string, Age double, "
        "Fare double, SibSp int, Parch int, Embarked string, voyage_id long")
    quarantined, valid = MR.quarantine_invalid(
        records, spark.createDataFrame([(1,)], "voyage_id long"),
        spark.createDataFrame([("S",)], "port_code string"), "domain_tests")
    assert sorted((r.PassengerId, r.rules) for r in quarantined.collect()) == [
        (i, [rule]) for i, rule in enumerate(broken, 1)]
    assert sorted(r.PassengerId for r in valid.collect()) == [0, 99]
    assert valid.columns == records.columns
