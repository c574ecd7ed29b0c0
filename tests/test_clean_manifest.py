"""Publishing clean records, and tables whose earlier versions stay readable."""

from tabforge.operators.table_diff import table_diff
from tabforge.plans.clean_manifest import publish_records
from tabforge.sources.tables import (database_setup, restore_version, table_overwrite, table_scan,
                                     table_versions)

SCHEMA = ("source string, PassengerId long, Survived int, Pclass int, Sex string, Age double, Fare double, "
          "SibSp int, Parch int, Embarked string, voyage_id long")


def record(key, sex="male", port="S", pclass=1):
    return ("train", key, 1, pclass, sex, 30.0, 1.0, 0, 0, port, 1)


def test_records_are_repaired_or_quarantined(spark):
    # Made-up records: clean, to be repaired, beyond repair, and with missing values.
    rows = [record(1), record(2, " Male"), record(3, port="s "), record(4, "MALE", "X"), record(5, "m"),
            record(6, None, None), record(7, " FEMALE ", pclass=9), record(1)]
    voyages = spark.createDataFrame([(1,)], "voyage_id long")
    ports = spark.createDataFrame([("S",)], "port_code string")
    clean, bad = publish_records(spark.createDataFrame(rows, SCHEMA), voyages, ports, "clean_tests")
    assert sorted((r.PassengerId, r.Sex, r.Embarked, r.repaired) for r in clean.collect()) == [
        (1, "male", "S", False), (2, "male", "S", True), (3, "male", "S", True), (6, None, None, False)]
    assert sorted((r.PassengerId, r.Sex, r.Embarked, r.rules) for r in bad.collect()) == [
        (4, "MALE", "X", ["embarked"]), (5, "m", "S", ["sex"]), (7, " FEMALE ", "S", ["pclass"])]
    # The first result stays readable after publishing again, which changes nothing.
    again, none = publish_records(clean.drop("repaired"), voyages, ports, "clean_tests")
    assert none.count() == 0 and again.where("repaired").count() == 0
    assert again.drop("repaired").exceptAll(clean.drop("repaired")).count() == 0 and clean.count() == 4


def test_earlier_versions_stay_readable(spark):
    database_setup(spark, "version_tests")
    name = "`version_tests`.`numbers`"
    first = table_scan(spark, table_overwrite(spark.range(5), name))
    second = table_scan(spark, table_overwrite(first.selectExpr("id * 2 as twice"), name))
    assert first.count() == 5 and [r.twice for r in second.orderBy("twice").collect()] == [0, 2, 4, 6, 8]
    parts = table_scan(spark, table_overwrite(spark.range(4).selectExpr("id", "id % 2 as odd"), name,
                                              partition_by=["odd"]))
    assert parts.where("odd = 1").count() == 2 and second.count() == 5
    versions = table_versions(spark, name)
    assert len(versions) == 3 and spark.read.parquet(versions[0]).count() == 5
    assert table_scan(spark, restore_version(spark, name, versions[0])).count() == 5
    assert table_versions(spark, name) == [*versions, versions[0]]


def test_differences_between_versions(spark):
    schema = "id long, name string, size double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, "", None), (3, "c", 3.0), (4, "d", 4.0)], schema)
    new = spark.createDataFrame([(1, "A ", 1.5), (2, None, None), (4, "d", 4.0), (5, None, None)], schema)
    want = {(1, "changed", "name", "a", "A "), (1, "changed", "size", "1.0", "1.5"),
            (2, "changed", "name", "", None), (3, "removed", None, None, None),
            (5, "added", None, None, None)}
    assert {tuple(r) for r in table_diff(old, new, "id").collect()} == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in table_diff(new, old, "id").collect()} == {
        (i, swapped[change], column, b, a) for i, change, column, a, b in want}
    assert table_diff(old, old, "id").count() == 0
