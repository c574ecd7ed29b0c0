import datetime as dt
import os
import tempfile

from tabforge.streaming import manifest_streams as S

SCHEMA = ("PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
          "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string, "
          "voyage_id bigint, recorded_at timestamp_ntz")


def _record(pid, day, survived=1, voyage=1):
    # Made-up manifest record for the test.
    return (pid, survived, 3, f"Person{pid}, Mr. Test", "male", 30.0, 0, 0, "T1", 7.0, None,
            "S", voyage, dt.datetime(2020, 1, day, 12, 0))


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_and_daily_counts_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    first = [_record(1, 1), _record(2, 1, 0), _record(2, 1, 0), _record(3, 2)]
    # A late copy of record 1 and new records arrive after the first run stopped.
    second = [_record(1, 1), _record(4, 2, 0), _record(5, 3, 1, voyage=2)]
    _land(spark, landing, first)
    dedupe_base, counts_base = os.path.join(root, "dedupe"), os.path.join(root, "counts")
    assert S.dedupe_arrivals(spark, landing, dedupe_base, 1).count() == 3
    S.voyage_daily_counts(spark, landing, counts_base, 1)
    _land(spark, landing, second)
    records = S.dedupe_arrivals(spark, landing, dedupe_base, 1)
    assert sorted(r.PassengerId for r in records.collect()) == [1, 2, 3, 4, 5]
    counts = {(r.voyage_id, str(r.day)): (r.records, r.survivors)
              for r in S.voyage_daily_counts(spark, landing, counts_base, 1).collect()}
    assert counts == {(1, "2020-01-01"): (2, 1), (1, "2020-01-02"): (2, 1),
                      (2, "2020-01-03"): (1, 1)}
    # A run with nothing new changes nothing.
    assert S.dedupe_arrivals(spark, landing, dedupe_base, 1).count() == 5


def test_late_alerts_once_per_record(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    train, score = os.path.join(root, "train"), os.path.join(root, "score")
    _land(spark, train, [_record(1, 5), _record(2, 1)])
    _land(spark, score, [_record(3, 9)])
    voyages = spark.createDataFrame([(1, dt.datetime(2020, 1, 3))],
                                    "voyage_id bigint, departed_at timestamp_ntz")
    base = os.path.join(root, "alerts")
    sources = {"train": train, "score": score}
    S.late_record_alerts(spark, sources, voyages, base, 1)
    _land(spark, train, [_record(1, 5)])
    alerts = S.late_record_alerts(spark, sources, voyages, base, 1)
    got = sorted((r.PassengerId, r.source, r.delay_seconds) for r in alerts.collect())
    assert got == [(1, "train", 2 * 86400 + 12 * 3600), (3, "score", 6 * 86400 + 12 * 3600)]
