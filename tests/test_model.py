import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.operators import model as MD
from tabforge.operators import preprocess as PP


def _rows(n=300, seed=0):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        x = float(rng.normal()) if rng.random() > 0.1 else None
        cat = ["a", "b", "c", None][int(rng.integers(0, 4))]
        flag = bool(rng.random() > 0.5)
        z = (x or 0.0) * 1.2 + (0.8 if cat == "a" else -0.3) + (0.5 if flag else 0.0)
        y = int(rng.random() < 1 / (1 + np.exp(-z)))
        out.append((i, y, x, cat, flag))
    return out


def _newton(X, y, C):
    """Minimise C*sum(logloss) + 0.5*|w|^2 (intercept unpenalised) by Newton steps."""
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = C * Xb.T @ (p - y) + reg @ w
        H = C * (Xb * (p * (1 - p))[:, None]).T @ Xb + reg
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_fit_matches_exact_ridge_minimiser(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, y int, x double, cat string, flag boolean")
    spec = PP.ModelSpec(key="k", label="y", inputs=["x", "cat", "flag"], boolean=["flag"],
                        numeric=["x"], categorical=["cat"], reg_c=0.7, l1_ratio=0.0)
    model = MD.fit_model(df, spec)
    # Our own encoding of the same rows: flag one-hot, x imputed and standardised, cat one-hot.
    xs = np.array([r[2] for r in rows if r[2] is not None])
    mean = xs.mean()
    filled = np.array([r[2] if r[2] is not None else mean for r in rows])
    sd = filled.std()
    cats = ["a", "b", "c", None]
    X = np.array([[1.0 if not r[4] else 0.0, 1.0 if r[4] else 0.0, (f - mean) / sd]
                  + [1.0 if r[3] == c else 0.0 for c in cats] for r, f in zip(rows, filled)])
    y = np.array([r[1] for r in rows], dtype=float)
    w = _newton(X, y, 0.7)
    got = np.append(model.classifier.coefficients.toArray(), model.classifier.intercept)
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6)


def test_scoring_keeps_columns_and_ignores_unseen(spark):
    rows = _rows(120, seed=1)
    df = spark.createDataFrame(rows, "k long, y int, x double, cat string, flag boolean")
    spec = PP.ModelSpec(key="k", label="y", inputs=["x", "cat", "flag"], boolean=["flag"],
                        numeric=["x"], categorical=["cat"])
    model = MD.fit_model(df, spec)
    new = spark.createDataFrame([(1000, None, "zzz", True, "extra")],
                                "k long, x double, cat string, flag boolean, note string")
    out = MD.score(model, new)
    assert out.columns == ["k", "x", "cat", "flag", "note", "prediction"]
    assert out.first().prediction in (0.0, 1.0)
    with_extra = MD.score(model, df.withColumn("junk", F.lit(1))).select("k", "prediction")
    plain = MD.score(model, df).select("k", "prediction")
    assert with_extra.exceptAll(plain).count() == 0


def test_scores_are_those_of_the_stored_pipeline_without_its_vectors(spark):
    schema = "k long, y int, x double, cat string, flag boolean"
    spec = PP.ModelSpec(key="k", label="y", inputs=["x", "cat", "flag"], boolean=["flag"],
                        numeric=["x"], categorical=["cat"])
    model = MD.fit_model(spark.createDataFrame(_rows(120, seed=1), schema), spec)
    new = spark.createDataFrame([*_rows(50, seed=2), (1000, 0, None, "zzz", None)], schema)
    scored = MD.score(model, new, with_probability=True)
    want = {r.k: (r[MD.PROBABILITY][1], r.prediction) for r in model.pipeline.transform(new).collect()}
    got = {r.k: (r.probability, r.prediction) for r in scored.collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], atol=1e-12) for k in want)
    assert PP.FEATURES not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_fit_is_exact_on_the_whole_manifest(spark, small):
    from tabforge.plans import survival_model as SM

    rows = SM.labelled_features(spark, small)
    spec = SM.model_spec()
    model = MD.fit_model(rows, spec)
    prepared = PipelineModel(stages=model.pipeline.stages[:-1]).transform(rows)
    vectors = prepared.select(PP.FEATURES, spec.label).collect()
    X = np.array([r[0].toArray() for r in vectors])
    w = _newton(X, np.array([r[1] for r in vectors]), spec.reg_c)
    got = np.append(model.classifier.coefficients.toArray(), model.classifier.intercept)
    assert len(w) > 300 and np.allclose(got, w, rtol=1e-4, atol=1e-6)


def test_l1_term_meets_its_optimality_conditions(spark):
    from pyspark.ml.linalg import Vectors

    from tabforge.operators import newton

    rng = np.random.default_rng(4)
    X = rng.normal(size=(200, 12)) * (rng.random((200, 12)) < 0.6)
    y = (rng.random(200) < 1 / (1 + np.exp(-X[:, 0] + X[:, 1]))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(x) if i % 2 else Vectors.sparse(
        12, np.flatnonzero(x), x[x != 0]), float(t)) for i, (x, t) in enumerate(zip(X, y))],
        ["f", "y"])
    r, c = 0.9, 0.2
    # Candidates that are fitted together don't influence each other.
    (alone,), (_, together) = (newton.fit(newton.sparse_rows(df, "f", "y"), 12, some)
                               for some in ([(c, r)], [(5.0, 0.0), (c, r)]))
    w, b = together
    assert np.allclose(w, alone[0], atol=1e-9) and np.isclose(b, alone[1], atol=1e-9)
    error = 1 / (1 + np.exp(-X @ w - b)) - y
    slope = c * X.T @ error + (1 - r) * w
    assert abs(error.sum()) < 1e-6 and 0 < (w == 0).sum() < 12
    assert np.allclose(slope[w != 0], -r * np.sign(w[w != 0]), atol=1e-6)
    assert (np.abs(slope[w == 0]) <= r + 1e-6).all()


def test_scoring_uses_what_training_stored(spark, small):
    from tabforge.plans import scoring as SC
    from tabforge.plans import survival_model as SM

    SM.train_survival_model(spark, small)
    _, _, trained = SM.stored_model(spark, small)
    versions = SM.register_and_promote_model(spark, small).collect()
    SM.tune_logistic_regression(spark, small)
    assert SM.stored_model(spark, small)[2] == trained
    best, = (v.run_id for v in versions if v.stage == "production")
    pipeline, inputs, run_id = SM.stored_model(spark, small, "production")
    assert run_id == best
    by_stage = SC.score_manifest_batch(spark, small, "production").select("PassengerId", "prediction")
    direct = MD.score(pipeline, SM.scoring_features(spark, small, distinct=False), inputs)
    assert by_stage.exceptAll(direct.select("PassengerId", "prediction")).count() == 0


def test_scoring_shuffles_only_what_the_model_reads(spark, small):
    from tabforge.plans import survival_model as SM

    plan = SM.fit_full_model(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Fare" in plan and "recorded_at" not in plan


def test_a_reloaded_model_scores_the_same_rows_in_one_pass(spark, small):
    from tabforge.plans import survival_model as SM

    both = SM.save_and_reload_model(spark, small)
    assert both.where("prediction_before = prediction_after").count() == both.count() > 0
    assert "Join" not in both._jdf.queryExecution().optimizedPlan().toString()


def test_trials_have_the_metrics_of_their_own_models(spark, small):
    from tabforge.operators import metrics as M
    from tabforge.plans import survival_model as SM

    rows = SM.labelled_features(spark, small)
    trials = SM.run_trials_on(spark, rows, "test", SM.TUNING_CANDIDATES, log=False)
    split = SM.split_rows(rows)
    for t, (c, ratio) in zip(trials, SM.TUNING_CANDIDATES):
        alone = MD.fit_model(split.where("split = 'train'"), SM.model_spec(c, ratio))
        assert np.allclose(t.model.classifier.coefficients.toArray(),
                           alone.classifier.coefficients.toArray(), rtol=1e-6, atol=1e-9)
        scored = MD.score(alone, split.where("split = 'validation'"), with_probability=True)
        want = M.evaluate(scored, "Survived", "probability").first()
        assert np.isclose(t.metric("validation", "f1"), want.f1)
        assert np.isclose(t.metric("validation", "roc_auc"), want.roc_auc)


def test_equal_trials_leave_the_first_in_front():
    from tabforge.plans import survival_model as SM

    trials = [SM.Trial(i, 1.0, 0.0, None, [{"split": "validation", "f1": f1}], "")
              for i, f1 in enumerate([0.5, 0.7, 0.7], start=1)]
    assert SM.best_trial(trials).trial == 2


def test_models_of_overlapping_parts_share_their_passes(spark, monkeypatch):
    df = spark.createDataFrame(_rows(600), "id long, y int, x double, cat string, flag boolean")
    df = df.where("not (id % 3 = 0 and cat = 'b')")  # one part never shows a category
    spec = PP.ModelSpec(key="id", label="y", inputs=["x", "cat", "flag"], boolean=["flag"],
                        numeric=["x"], categorical=["cat"], reg_c=0.7)
    parts = [F.col("id") % 3 == 0, F.col("id") < 400, F.col("id") >= 300]
    alone = [MD.fit_model(df.where(part), spec) for part in parts]
    passes, sums = [], MD.newton._sums
    monkeypatch.setattr(MD.newton, "_sums", lambda points, *more: passes.append(len(points)) or sums(points, *more))
    together = MD.fit_on_parts(df, parts, spec)
    assert passes[0] == 3 and len(passes) <= 8
    for one, other, part in zip(alone, together, parts):
        assert one.n_train == other.n_train == df.where(part).count()
        assert one.layout() == other.layout()
        assert np.allclose(one.classifier.coefficients.toArray(), other.classifier.coefficients.toArray(), atol=1e-8)
        assert np.isclose(one.classifier.intercept, other.classifier.intercept, atol=1e-8)
        assert [vars(s) for s in other.state.numeric.values()] == [
            {k: v if isinstance(v, str) else pytest.approx(v) for k, v in vars(s).items()}
            for s in one.state.numeric.values()]
