"""Penalised logistic regression as one fitted pipeline; saving, loading and scoring.

The objective is ``C * sum(log loss) + (1 - r)/2 * |w|^2 + r * |w|_1`` with an
unpenalised intercept, solved exactly by Newton steps. The result is stored and applied as
an MLlib pipeline.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import newton
from tabforge.operators.preprocess import (
    FEATURES, ModelSpec, PreprocessState, fit_partial_states, fit_preprocessing, part_entries,
    vector_layout, vector_parts, weighted_sum)
from tabforge.session import store_rows

PROBABILITY = "__probability"
RAW = "__raw"
PREDICTION = "prediction"


@dataclass
class FittedModel:
    pipeline: PipelineModel
    spec: ModelSpec
    state: PreprocessState | None
    n_train: int

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    def layout(self) -> list[dict]:
        return vector_layout(self.spec, self.state)


def check_inputs(df: DataFrame, inputs: list[str]) -> None:
    """Fail, naming the column, when a declared model input is missing."""
    missing = [c for c in inputs if c not in df.columns]
    if missing:
        raise ValueError(f"model input column {missing[0]!r} is missing from the input")


def logistic_regression(spark: SparkSession, weights: Sequence[float],
                        intercept: float) -> LogisticRegressionModel:
    """MLlib's model with these coefficients."""
    java_model = getattr(spark._jvm, "org.apache.spark.ml.classification.LogisticRegressionModel")
    return (LogisticRegressionModel(java_model(f"LogisticRegression_{uuid.uuid4().hex[:12]}",
                                               _py2java(spark.sparkContext, Vectors.dense(weights)), intercept))
            .setFeaturesCol(FEATURES).setPredictionCol(PREDICTION)
            .setProbabilityCol(PROBABILITY).setRawPredictionCol(RAW))


def encoded_rows(rows: DataFrame, prep: PipelineModel, label: str, *more: str) -> DataFrame:
    """The columns of ``newton.sparse_rows`` and ``more``, stored, for rows as ``prep`` encodes them.

    Stored, the few entries of a row take much less room than a cached vector.
    """
    *indexing, encoder, assembler = prep.stages
    places, weights = part_entries(vector_parts(encoder, assembler))
    return store_rows(PipelineModel(stages=indexing).transform(rows).select(
        places.alias("places"), weights.alias("weights"), F.col(label).cast("double").alias("label"), *more))


def fit_models(train: DataFrame, specs: list[ModelSpec]) -> list[FittedModel]:
    """Fit preprocessing and classifiers on ``train`` only; return each as one pipeline.

    ``specs`` differ in the classifier's parameters alone. They share the preprocessing and every
    pass over the rows. Only the declared inputs (plus key and label) are read, so extra columns
    never change the fit.
    """
    spec = specs[0]
    check_inputs(train, spec.inputs)
    rows = train.select(spec.key, spec.label, *spec.inputs)
    prep, state = fit_preprocessing(rows, spec)
    entries = encoded_rows(rows, prep, spec.label)
    n_train = entries.count()
    fitted = newton.fit(entries, len(vector_layout(spec, state)), [(s.reg_c, s.l1_ratio) for s in specs])
    classifiers = [logistic_regression(train.sparkSession, *found) for found in fitted]
    return [FittedModel(PipelineModel(stages=[*prep.stages, classifier]), own, state, n_train)
            for own, classifier in zip(specs, classifiers)]


def fit_model(train: DataFrame, spec: ModelSpec) -> FittedModel:
    """One model, see ``fit_models``."""
    return fit_models(train, [spec])[0]


def fit_on_parts(df: DataFrame, parts: Sequence[Column], spec: ModelSpec) -> list[FittedModel]:
    """For each condition of ``parts`` the model that ``fit_model`` fits on the rows that meet it.

    The parts may overlap, as they do in cross-validation. All models share every pass over ``df``,
    so it is read, encoded and handed to Python no more often than for one of them.
    """
    check_inputs(df, spec.inputs)
    bits = [F.when(part, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, part in enumerate(parts)]
    rows = (df.select(spec.key, spec.label, *spec.inputs, reduce(Column.bitwiseOR, bits).alias("members"))
            .where("members <> 0"))
    shared, states = fit_partial_states(rows, spec, "members", len(parts))
    entries = encoded_rows(rows, fit_preprocessing(rows, spec, shared)[0], spec.label, "members")
    n_train = entries.agg(*[F.count_if(F.getbit("members", F.lit(k)) == 1) for k in range(len(parts))]).first()
    slots = {slot_name(s, shared): s["position"] for s in vector_layout(spec, shared)}
    found = newton.fit(entries, len(slots), [(spec.reg_c, spec.l1_ratio)] * len(parts),
                       shares=[part_share(k, slots, state) for k, state in enumerate(states)])
    models = []
    for state, n, (weights, intercept) in zip(states, n_train, found):
        own = [weights[slots[slot_name(s, state)]] for s in vector_layout(spec, state)]
        prep, _ = fit_preprocessing(rows, spec, state)
        classifier = logistic_regression(df.sparkSession, own, intercept)
        models.append(FittedModel(PipelineModel(stages=[*prep.stages, classifier]), spec, state, n))
    return models


def slot_name(slot: dict, state: PreprocessState) -> tuple:
    """What a slot of ``vector_layout`` stands for, whatever the vocabulary."""
    number = slot["slot"] is None
    return slot["block"], slot["column"], None if number else state.vocabulary[slot["column"]][slot["slot"]].token


def part_share(bit: int, slots: dict[tuple, int], state: PreprocessState) -> newton.Share:
    """How a model with ``state`` scales the numbers among the places ``slots``."""
    share = newton.Share(bit, np.zeros(len(slots)), np.zeros(len(slots)), np.ones(len(slots)))
    for (block, column, _), place in slots.items():
        if block == "numeric":
            own = state.numeric[column]
            share.fill[place], share.centre[place], share.scale[place] = own.fill_value, own.centre, own.scale
    return share


def class_probability(pipeline: PipelineModel) -> Column:
    """P(class 1) by a pipeline of ``fit_models``, for rows that its indexers have transformed."""
    encoder, assembler, classifier = pipeline.stages[-3:]
    total = weighted_sum(vector_parts(encoder, assembler), classifier.coefficients.toArray())
    return 1 / (1 + F.exp(-(total + float(classifier.intercept))))


def score(model: FittedModel | PipelineModel, df: DataFrame, inputs: list[str] | None = None,
          with_probability: bool = False) -> DataFrame:
    """All input columns unchanged plus ``prediction`` (1.0 when P(class 1) > 0.5), by a model of
    ``fit_models`` or its pipeline."""
    pipeline = model.pipeline if isinstance(model, FittedModel) else model
    if inputs is None and isinstance(model, FittedModel):
        inputs = model.spec.inputs
    check_inputs(df, inputs or [])
    base = df.drop(PREDICTION) if PREDICTION in df.columns else df
    out = PipelineModel(stages=pipeline.stages[:-3]).transform(base)
    cols = [F.col(f"`{c}`") for c in base.columns]
    probability = class_probability(pipeline)
    if with_probability:
        cols.append(probability.alias("probability"))
    cols.append((probability > 0.5).cast("double").alias(PREDICTION))
    return out.select(*cols)


def score_all(models: list[FittedModel], df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row with ``model`` (from 0) and ``probability``, for all of
    ``models`` from one ``fit_models``, in one pass."""
    out = PipelineModel(stages=models[0].pipeline.stages[:-3]).transform(df)
    found = [F.struct(F.lit(i).alias("model"), class_probability(model.pipeline).alias("probability"))
             for i, model in enumerate(models)]
    return out.select(*keep, F.inline(F.array(*found)))


def save_model(model: FittedModel, path: str, **facts) -> str:
    """Store the fitted pipeline, its declared inputs and other ``facts`` under ``path``."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    meta = {"inputs": model.spec.inputs, "key": model.spec.key, "label": model.spec.label,
            "n_train": model.n_train, "boolean": model.spec.boolean,
            "numeric": model.spec.numeric, "categorical": model.spec.categorical,
            "numeric_state": {c: [st.fill_value, st.centre, st.scale]
                              for c, st in model.state.numeric.items()},
            "vocabulary": {c: [[cat.token, cat.text] for cat in cats]
                           for c, cats in model.state.vocabulary.items()}} | facts
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    pipeline = PipelineModel.load(f"{path}/pipeline")
    return pipeline, load_meta(spark, path)["inputs"]


def load_meta(spark: SparkSession, path: str) -> dict:
    """Declared inputs, encoding branches and fitted preprocessing state of a stored model."""
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def coefficients(model: FittedModel) -> DataFrame:
    """(position, block, column, category, coefficient) rows, intercept at position -1."""
    lr = model.classifier
    weights = lr.coefficients.toArray().tolist()
    rows = [(-1, "intercept", None, None, float(lr.intercept))]
    for slot, w in zip(model.layout(), weights):
        rows.append((slot["position"], slot["block"], slot["column"], slot["category"], float(w)))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        rows, "position int, block string, column string, category string, coefficient double")
