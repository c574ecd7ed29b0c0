"""Yearly retraining in several sessions, and drift after a cut-off."""

import subprocess
import sys
from datetime import datetime

from pyspark.sql import functions as F

from tabforge.operators import model as MD
from tabforge.plans import retraining as R
from tabforge.plans.survival_model import labelled_features, scoring_features

NEW_SESSION = """
import sys
from tabforge.plans.retraining import retrain_and_promote_yearly, staged_model
from tabforge.plans.survival_model import scoring_features
from tabforge.operators import model
from tabforge.session import build_session
folder, state, scratch = sys.argv[1:]
spark = build_session("local[4]")
spark.conf.set("spark.sql.shuffle.partitions", 8)
spark.sparkContext.setCheckpointDir(scratch)
_, pipeline, inputs = staged_model(spark, state)
model.score(pipeline, scoring_features(spark, folder), inputs).write.parquet(f"{scratch}/scored")
retrain_and_promote_yearly(spark, folder, state)
"""


def test_a_new_session_goes_on_where_the_last_one_stopped(spark, small, tmp_path):
    whole = R.retrain_and_promote_yearly(spark, small).orderBy("year").collect()
    state, scratch = str(tmp_path / "state"), str(tmp_path / "scratch")
    first = R.retrain_and_promote_yearly(spark, small, state, most_rounds=1).collect()
    assert first == whole[:1]
    _, pipeline, inputs = R.staged_model(spark, state)
    here = MD.score(pipeline, scoring_features(spark, small), inputs)
    subprocess.run([sys.executable, "-c", NEW_SESSION, small, state, scratch], check=True)
    there = spark.read.parquet(f"{scratch}/scored")
    assert here.exceptAll(there).count() == there.exceptAll(here).count() == 0
    assert R.rounds(spark, state).drop("version", "run_id").orderBy("year").collect() == whole

    champion = whole[0].year
    for row in whole:  # each decision follows from the figures beside it
        assert row.promoted == (row.production_f1 is None or row.challenger_f1 > row.production_f1)
        champion = row.year if row.promoted else champion
        assert row.production_year == champion
    stages = [(r.year, r.stage) for r in R.model_versions(spark, state).collect()]
    assert [y for y, stage in stages if stage == R.PRODUCTION] == [champion]
    predictions = spark.read.parquet(f"{state}/predictions/*")
    assert predictions.count() == spark.read.parquet(f"{small}/manifest_score.parquet").count()


def test_drift_counts_every_later_record(spark, small, tmp_path):
    cut_off = datetime(2022, 7, 1)
    got = R.model_drift_by_voyage(spark, small, cut_off, str(tmp_path / "model"))
    later = labelled_features(spark, small).where(F.col("recorded_at") >= F.lit(cut_off)).collect()
    rows = {r.voyage_id: r for r in got.collect()}
    assert set(rows) == {r.voyage_id for r in later}
    pipeline, inputs = MD.load_model(spark, str(tmp_path / "model"))
    assert MD.load_meta(spark, str(tmp_path / "model"))["cut_off"] == cut_off.isoformat()
    chance = {r.PassengerId: r.probability for r in MD.score(
        pipeline, labelled_features(spark, small), inputs, with_probability=True).collect()}
    for voyage, row in rows.items():
        own = [r for r in later if r.voyage_id == voyage]
        rate = sum(chance[r.PassengerId] for r in own) / len(own)
        assert (row.records, row.observed_survivors) == (len(own), sum(r.Survived for r in own))
        assert row.predicted_survivors == sum(chance[r.PassengerId] > 0.5 for r in own)
        assert abs(row.predicted_rate - rate) < 1e-9
        assert abs(row.drift - (rate - row.observed_survivors / len(own))) < 1e-9


def test_a_sailings_own_labels_change_no_prediction_in_its_fold(spark, small):
    labelled = labelled_features(spark, small).where("voyage_id % 5 in (0, 2)")
    first = R.cross_validated(labelled, 5)
    other = labelled.withColumn("Survived", F.when(F.col("voyage_id") % 5 == 0, 1 - F.col("Survived"))
                                .otherwise(F.col("Survived")))
    again = {r.PassengerId: r.probability for r in R.cross_validated(other, 5).collect()}
    rows = first.collect()
    assert len(rows) == labelled.count() and {r.fold for r in rows} == {0, 2}
    assert all(r.fold == r.voyage_id % 5 for r in rows)
    assert all(abs(again[r.PassengerId] - r.probability) < 1e-9 for r in rows if r.fold == 0)
    metrics = {r.fold: r.n_rows for r in R.fold_metrics(first).collect()}
    assert metrics == {0: sum(r.fold == 0 for r in rows), 2: sum(r.fold == 2 for r in rows), None: len(rows)}
