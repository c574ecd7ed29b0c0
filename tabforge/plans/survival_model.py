"""Training, evaluating, tuning and storing the survival classifier.

Everything row-level stays in DataFrames: the split is a seeded hash rank, the
preprocessing is fitted by a few aggregations, the logistic regression by a few more passes,
and metrics are grouped aggregations. Only model-sized state
(means, vocabularies, coefficients, metric rows) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import columns as C
from tabforge.functions.columns import value_text
from tabforge.operators import metrics as M
from tabforge.operators import model as MD
from tabforge.operators import preprocess as PP
from tabforge.operators import tracking
from tabforge.operators.newton import vector_entries
from tabforge.operators.sampling import sample_rows, split_dataset
from tabforge.plans import passengers as P
from tabforge.session import read_table, store_rows

EXPERIMENT = "survival"
MODEL_NAME = "survival"
CANDIDATES_NAME = "survival-candidates"  # followed by the folder of the training data
SPLITS = ["train", "validation", "test"]
SPLIT_PREFIX = {"train": "training_", "validation": "val_", "test": "test_"}
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"]

# The classifier's parameters: C scales the summed log loss, l1_ratio mixes L1 into L2.
DEFAULT_CANDIDATES = [(P.REG_C, P.L1_RATIO)]
# Candidates the tuning job compares, in trial order.
TUNING_CANDIDATES = [(0.01, P.L1_RATIO), (P.REG_C, P.L1_RATIO), (10.0, P.L1_RATIO)]


def model_spec(reg_c: float = P.REG_C, l1_ratio: float = P.L1_RATIO) -> PP.ModelSpec:
    return PP.ModelSpec(key=P.KEY, label=P.LABEL, inputs=list(P.MODEL_INPUTS),
                        boolean=list(P.BOOLEAN_INPUTS), numeric=list(P.NUMERIC_INPUTS),
                        categorical=list(P.CATEGORICAL_INPUTS), reg_c=reg_c, l1_ratio=l1_ratio)


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the distinct labelled records."""
    return P.add_features(P.distinct_records(read_table(spark, folder, "manifest_train")))


def scoring_features(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    score = read_table(spark, folder, "manifest_score")
    return P.add_features(P.distinct_records(score) if distinct else score, "score")


def split_rows(labelled: DataFrame) -> DataFrame:
    """Labelled feature rows (one per record) with their exact-size, seeded split."""
    return split_dataset(labelled.drop("split"), P.KEY, P.SPLIT_SEED)


def split_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled feature rows with their exact-size, seeded split."""
    return split_rows(store_rows(labelled_features(spark, folder)))


def training_columns(labelled: DataFrame, *more: str) -> DataFrame:
    """Key, label and model inputs of feature rows, and the columns ``more``."""
    return labelled.select(*dict.fromkeys([P.KEY, P.LABEL, *P.MODEL_INPUTS, *more]))


def training_rows(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """``training_columns`` of the distinct labelled records.

    Rows with the same key are copies, so they can be dropped after all other columns are gone,
    which leaves little to shuffle.
    """
    features = P.add_features(read_table(spark, folder, "manifest_train"))
    return P.distinct_records(training_columns(features, *more))


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Key and model inputs of the distinct scoring records, see ``training_rows``."""
    features = scoring_features(spark, folder, distinct=False)
    return P.distinct_records(features, P.MODEL_INPUTS)


# ---------------------------------------------------------------- split and samples

def split_train_validation_test(spark: SparkSession, folder: str) -> DataFrame:
    return split_labelled(spark, folder).select(P.KEY, "split")


def background_sample(split: DataFrame, n: int = P.SAMPLE_SIZE,
                      seed: int = P.SAMPLE_SEED, which: str = "train") -> DataFrame:
    return sample_rows(split.where(F.col("split") == which), P.KEY, n, seed)


def sample_background_rows(spark: SparkSession, folder: str) -> DataFrame:
    return background_sample(split_labelled(spark, folder)).select(P.KEY)


# ---------------------------------------------------------------- preprocessing views

def _fitted_state(spark: SparkSession, folder: str) -> tuple[PP.ModelSpec, PP.PreprocessState]:
    spec = model_spec()
    return spec, PP.fit_preprocess_state(labelled_features(spark, folder), spec)


def impute_mean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    spec, state = _fitted_state(spark, folder)
    score = scoring_features(spark, folder)
    return score.select(P.KEY, *[PP.imputed_expr(c, state.numeric[c]).alias(c)
                                 for c in spec.numeric])


def standardize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    spec, state = _fitted_state(spark, folder)
    score = scoring_features(spark, folder)
    return score.select(P.KEY, *[PP.standardized_expr(c, state.numeric[c]).alias(c)
                                 for c in spec.numeric])


def preprocessing_state(spark: SparkSession, folder: str) -> DataFrame:
    spec, state = _fitted_state(spark, folder)
    rows = [(s.column, s.n_missing, s.fill_value, s.centre, s.scale)
            for s in (state.numeric[c] for c in spec.numeric)]
    return spark.createDataFrame(rows, "column string, n_missing bigint, fill_value double, "
                                       "centre double, scale double")


VOCABULARY_COLUMNS = ["HasCabin", "Cabin", "Embarked", "FamilySize", "PassengerClass", "Sex",
                      "Title"]


def vocabulary_table(spark: SparkSession, state: PP.PreprocessState,
                     columns: list[str]) -> DataFrame:
    """(column, slot, value, token, n_rows): the fitted vocabulary as a small table."""
    rows = [(c, k, cat.text, cat.token, cat.n_rows)
            for c in columns for k, cat in enumerate(state.vocabulary[c])]
    return spark.createDataFrame(
        rows, "column string, slot int, value string, token string, n_rows bigint")


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    spec, state = _fitted_state(spark, folder)
    return vocabulary_table(spark, state, VOCABULARY_COLUMNS).drop("token")


def _long_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(P.KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), PP.token_expr(c).alias("token")) for c in columns])))


def one_hot_encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form indicators: the vocabulary is model state of bounded size, so the
    join broadcasts it and the scoring rows are never shuffled."""
    spec, state = _fitted_state(spark, folder)
    vocab = vocabulary_table(spark, state, spec.categorical)
    long = _long_tokens(scoring_features(spark, folder), spec.categorical)
    return (long.join(F.broadcast(vocab.select("column", "token", "slot")), ["column", "token"])
            .select(P.KEY, "column", "slot", F.lit(1.0).alias("value")))


def encode_boolean_flag(spark: SparkSession, folder: str) -> DataFrame:
    spec, state = _fitted_state(spark, folder)
    vocab = vocabulary_table(spark, state, ["HasCabin"]).select("token", "slot")
    score = scoring_features(spark, folder).withColumn("token", PP.token_expr("HasCabin"))
    return score.join(F.broadcast(vocab), "token", "left").select(P.KEY, "HasCabin", "slot")


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of each scoring row's model input vector, in long form.

    Built from the slot layout directly (numeric entries plus a broadcast join of
    indicator tokens to positions), so the wide sparse vector is never densified.
    """
    spec, state = _fitted_state(spark, folder)
    layout = PP.vector_layout(spec, state)
    score = scoring_features(spark, folder)
    numeric_pos = {s["column"]: s["position"] for s in layout if s["block"] == "numeric"}
    numeric = score.select(P.KEY, F.inline(F.array(*[
        F.struct(F.lit(numeric_pos[c]).alias("position"), F.lit("numeric").alias("block"),
                 F.lit(c).alias("column"),
                 PP.standardized_expr(c, state.numeric[c]).alias("value"))
        for c in spec.numeric]))).where(F.col("value") != 0)
    slots = [(s["position"], s["block"], s["column"], state.vocabulary[s["column"]][s["slot"]].token)
             for s in layout if s["block"] != "numeric"]
    slot_table = spark.createDataFrame(slots, "position int, block string, column string, "
                                              "token string")
    cats = list(dict.fromkeys(spec.boolean + spec.categorical))
    indicators = (_long_tokens(score, cats).join(F.broadcast(slot_table), ["column", "token"])
                  .select(P.KEY, "position", "block", "column", F.lit(1.0).alias("value")))
    return numeric.unionByName(indicators)


# ---------------------------------------------------------------- fitting and trials

def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the penalised logistic regression fitted on all distinct labelled rows."""
    rows = store_rows(training_rows(spark, folder))
    return MD.coefficients(MD.fit_model(rows, model_spec()))


def with_probability(model: MD.FittedModel, df: DataFrame) -> DataFrame:
    return MD.score(model, df, with_probability=True)


@dataclass
class Trial:
    trial: int
    reg_c: float
    l1_ratio: float
    model: MD.FittedModel
    metrics: list[dict]
    run_id: str

    def metric(self, split: str, name: str) -> float:
        return next(m[name] for m in self.metrics if m["split"] == split)


def run_trials(spark: SparkSession, folder: str, candidates: list[tuple[float, float]],
               log: bool = True) -> list[Trial]:
    """Trials on the distinct labelled records of ``folder``'s training manifest."""
    return run_trials_on(spark, training_rows(spark, folder), data_version(spark, folder),
                         candidates, log)


def data_version(spark: SparkSession, folder: str) -> str:
    """Names the training manifest as it is now: changed files are another data source."""
    files = read_table(spark, folder, "manifest_train").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("changed")).distinct()
    digest = files.agg(F.sum(F.xxhash64("path", "size", "changed").cast("decimal(38,0)")))
    return f"{folder}#{digest.first()[0]}"


def run_trials_on(spark: SparkSession, labelled: DataFrame, source: str,
                  candidates: list[tuple[float, float]], log: bool = True) -> list[Trial]:
    """Fit one model per (C, l1_ratio) on the train split and evaluate every split.

    All trials share the split, the preprocessing and every pass of fitting and evaluating, so
    more candidates don't read the data more often. Trials are numbered, logged and compared
    in candidate order.
    """
    # Stored in the shared workspace, so a lost executor costs a re-read, not a recompute.
    split = split_rows(store_rows(training_columns(labelled)))
    train = split.where(F.col("split") == "train")
    models = MD.fit_models(train, [model_spec(*candidate) for candidate in candidates])
    inputs = models[0].spec.inputs
    scored = store_rows(MD.score_all(models, split.select(P.LABEL, "split", *inputs), [P.LABEL, "split"]))
    found = M.evaluate(scored, P.LABEL, "probability", ["model", "split"]).collect()
    example = train.select(*inputs).limit(1).collect()
    trials = []
    for i, ((reg_c, l1_ratio), model) in enumerate(zip(candidates, models), start=1):
        run_id = tracking.new_run_id()
        trial = Trial(i, reg_c, l1_ratio, model, [r.asDict() for r in found if r["model"] == i - 1], run_id)
        if log:
            MD.save_model(model, tracking.model_path(spark, run_id))
            tracking.log_run(spark, run_id, EXPERIMENT, source, i, {"C": reg_c, "l1_ratio": l1_ratio},
                             _metric_rows(spark, trial), example[0].asDict() if example else None)
        trials.append(trial)
    return trials


def _metric_rows(spark: SparkSession, trial: Trial) -> DataFrame:
    rows = [(SPLIT_PREFIX[m["split"]] + name, None if m[name] is None else float(m[name]))
            for m in trial.metrics for name in METRIC_NAMES]
    return spark.createDataFrame(rows, "metric string, value double")


def best_trial(trials: list[Trial]) -> Trial:
    """Highest validation F1; ties go to the earliest trial. No refit."""
    return max(trials, key=lambda t: (t.metric("validation", "f1"), -t.trial))


def train_and_register(spark: SparkSession, folder: str) -> list[Trial]:
    trials = run_trials(spark, folder, DEFAULT_CANDIDATES)
    best = best_trial(trials)
    tracking.register(spark, MODEL_NAME, best.run_id, best.metric("validation", "f1"))
    return trials


def _split_metrics_frame(spark: SparkSession, trial: Trial) -> DataFrame:
    cols = ["split", "n_rows", "tp", "fp", "tn", "fn"] + METRIC_NAMES
    order = {s: i for i, s in enumerate(SPLITS)}
    rows = [tuple(m[c] for c in cols) for m in sorted(trial.metrics, key=lambda m: order[m["split"]])]
    return spark.createDataFrame(
        rows, "split string, n_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
              "accuracy double, precision double, recall double, f1 double, roc_auc double, "
              "log_loss double")


def train_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Split, fit, evaluate and store the model; one metrics row per split."""
    trials = train_and_register(spark, folder)
    return _split_metrics_frame(spark, best_trial(trials))


def stored_model(spark: SparkSession, folder: str, stage: str | None = None):
    """(pipeline, inputs, run_id) of the model that scoring uses for ``folder``'s data.

    By default that is the last one ``train_survival_model`` stored for the data as it is
    now, trained first when there is none. With a ``stage``, such as ``production``, it is
    the registered candidate that holds that stage.
    """
    if stage is None:
        run_id = last_trained_run(spark, folder)
        if run_id is None:
            train_and_register(spark, folder)
            run_id = last_trained_run(spark, folder)
    else:
        row = (tracking.registry(spark, f"{CANDIDATES_NAME}:{folder}")
               .where(F.col("stage") == stage).first())
        if row is None:
            raise ValueError(f"no registered model has the stage {stage!r}")
        run_id = row["run_id"]
    pipeline, inputs = MD.load_model(spark, tracking.model_path(spark, run_id))
    return pipeline, inputs, run_id


def last_trained_run(spark: SparkSession, folder: str) -> str | None:
    """The newest run that training, not tuning, registered for the data as it is now."""
    ours = tracking.runs(spark).where(F.col("data_source") == data_version(spark, folder))
    last = (tracking.registry(spark, MODEL_NAME).join(ours.select("run_id"), "run_id")
            .orderBy(F.desc("version")).first())
    return last["run_id"] if last else None


def fit_full_model(spark: SparkSession, folder: str) -> DataFrame:
    split = split_rows(store_rows(training_rows(spark, folder)))
    model = MD.fit_model(split.where(F.col("split") == "train"), model_spec())
    scored = with_probability(model, scoring_rows(spark, folder))
    return scored.select(P.KEY, "probability", "prediction")


def tune_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    trials = run_trials(spark, folder, TUNING_CANDIDATES)
    best = best_trial(trials)
    rows = [(t.trial, t.reg_c, t.l1_ratio, float(t.metric("validation", "f1")),
             float(t.metric("test", "f1")), t is best) for t in trials]
    return spark.createDataFrame(rows, "trial int, C double, l1_ratio double, val_f1 double, "
                                       "test_f1 double, is_best boolean")


def log_trial_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning trials as recorded in the run tables, one row per trial and metric."""
    trials = run_trials(spark, folder, TUNING_CANDIDATES)
    ids = spark.createDataFrame([(t.run_id,) for t in trials], "run_id string")
    return (tracking.run_metrics(spark).join(F.broadcast(ids), "run_id")
            .select("run_id", "trial", "metric", "value"))


def register_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Register every tuning trial as a version; the best validation F1 is production.

    Versions persist, so a later call competes with the models of earlier ones.
    """
    name = f"{CANDIDATES_NAME}:{folder}"
    for t in run_trials(spark, folder, TUNING_CANDIDATES):
        tracking.register(spark, name, t.run_id, t.metric("validation", "f1"))
    return tracking.registry(spark, name).select("version", "run_id", "validation_f1", "stage")


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the model that training stored, and of the same model after it was stored
    once more under a run id of its own and loaded in a new session."""
    pipeline, inputs, _ = stored_model(spark, folder)
    path = f"{tracking.model_path(spark, tracking.new_run_id())}/pipeline"
    pipeline.write().session(spark).save(path)
    again = PipelineModel.read().session(spark.newSession()).load(path)
    before = MD.score(pipeline, scoring_rows(spark, folder), inputs).withColumnRenamed(
        MD.PREDICTION, "prediction_before")
    return MD.score(again, before, inputs).select(
        P.KEY, "prediction_before", F.col(MD.PREDICTION).alias("prediction_after"))


# ---------------------------------------------------------------- stand-in scores

def stand_in_score() -> "F.Column":
    """A fixed rule score in [0, 1]: (1 + 2[female] + (3 - class) + [child]) / 7."""
    female = F.coalesce((F.col("Sex") == "female").cast("int"), F.lit(0))
    child = F.coalesce((F.col("Age") < 12).cast("int"), F.lit(0))
    return (F.lit(1) + 2 * female + (F.lit(3) - F.col("Pclass")) + child) / F.lit(7.0)


def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    df = P.distinct_records(read_table(spark, folder, "manifest_train"))
    return df.select(P.LABEL, stand_in_score().alias("p"))


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return M.evaluate(_stand_in(spark, folder), P.LABEL, "p")


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_curve(_stand_in(spark, folder), P.LABEL, "p")


def precision_recall_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return M.precision_recall_curve(_stand_in(spark, folder), P.LABEL, "p")


def value_as_text(df: DataFrame, column: str) -> "F.Column":
    return value_text(column, df.schema[column].dataType)


def numeric_text_to_double(columns: list[str]):
    """A stateless table function: the named columns as numbers, unparseable text null."""
    def convert(df: DataFrame) -> DataFrame:
        return df.withColumns({c: C.coerce_numeric(c) for c in columns if c in df.columns})
    return convert


def apply_function_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run a caller's table function (numeric coercion of the numeric inputs) as the
    first stage of a pipeline whose later stages are the fitted preprocessing; return
    each labelled record's numeric inputs and assembled model input vector.

    The vector is given as its entries other than zero: a place per known category would make
    each row as long as the vocabularies."""
    from pyspark.ml import Pipeline

    spec = model_spec()
    rows = store_rows(training_rows(spark, folder))
    stage = PP.FunctionStage(numeric_text_to_double(spec.numeric))
    prepared = stage.transform(rows)
    state = PP.fit_preprocess_state(prepared, spec)
    # The encoder reads its sizes from the indexers' metadata, so fitting needs no rows.
    pipeline = Pipeline(stages=[stage, *PP.preprocess_stages(spec, state)]).fit(rows.limit(0))
    out = pipeline.transform(rows)
    places, values = vector_entries(PP.FEATURES)
    entries = F.filter(F.arrays_zip(places.alias("position"), values.alias("value")),
                       lambda entry: entry["value"] != 0)
    return out.select(P.KEY, *spec.numeric, entries.alias("features"))
