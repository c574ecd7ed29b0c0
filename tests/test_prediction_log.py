from pyspark.sql import functions as F

from tabforge.plans import prediction_log as LG
from tabforge.plans import survival_model as SM


def test_log_keeps_whole_rows_and_replays_through_both_models(spark, small, tmp_path):
    log = str(tmp_path / "log")
    out = LG.replay_prediction_log(spark, small, log=log)
    features = SM.scoring_features(spark, small)
    entries = spark.read.parquet(log)
    logged = entries.select("row.*")
    assert logged.dtypes == features.dtypes
    assert logged.exceptAll(features).count() == features.exceptAll(logged).count() == 0

    run_id, = (r.run_id for r in entries.select("run_id").distinct().collect())
    same = LG.replay(spark, log, run_id)
    assert same.where("flipped or logged_probability <> replayed_probability").count() == 0
    changed = out.where((F.col("logged_probability") > 0.5) != (F.col("replayed_probability") > 0.5))
    assert out.count() == features.count()
    assert 0 < changed.count() == out.where("flipped").count() < out.count()
