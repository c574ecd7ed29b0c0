"""Fitted preprocessing: mean imputation, standardisation, one-hot vocabularies, assembly.

Fitting is a handful of aggregations over the training rows; the fitted state
(means, deviations, vocabularies) is small and becomes literals in JVM-side pipeline
stages (``SQLTransformer``, ``StringIndexerModel``, ``OneHotEncoder``,
``VectorAssembler``), so transforming and scoring never leave the JVM and a fitted
pipeline saves and loads with MLlib's own readers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import (OneHotEncoder, OneHotEncoderModel, SQLTransformer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import nan_to_null, value_text

NULL_TOKEN = "missing"
VALUE_PREFIX = "v:"
FEATURES = "__features"


@dataclass
class ModelSpec:
    """Which columns a model reads and how each is encoded."""

    key: str
    label: str
    inputs: list[str]
    boolean: list[str]
    numeric: list[str]
    categorical: list[str]
    reg_c: float = 1.0
    l1_ratio: float = 0.0
    max_categories: int | None = None


@dataclass
class NumericState:
    column: str
    n_missing: int
    fill_value: float
    centre: float
    scale: float


@dataclass
class Category:
    value: object
    text: str | None
    n_rows: int
    raw: str | None = None

    @property
    def token(self) -> str:
        """Encoder token: the value cast to string, as the scoring SQL computes it."""
        return NULL_TOKEN if self.raw is None else VALUE_PREFIX + self.raw


@dataclass
class PreprocessState:
    numeric: dict[str, NumericState] = field(default_factory=dict)
    vocabulary: dict[str, list[Category]] = field(default_factory=dict)


def numeric_value(col: str) -> Column:
    """A numeric input as double, NaN treated as missing."""
    return nan_to_null(F.col(col).cast("double"))


def numeric_moments(columns: Sequence[str], part: Column | None = None) -> Column:
    """Number of rows, and of each column's values their number, mean and variance; only of the rows
    that meet the condition ``part``, if given."""
    own = (lambda x: x) if part is None else (lambda x: F.when(part, x))
    aggs = [F.count(own(F.lit(1))).alias("n")]
    for i, c in enumerate(columns):
        x = own(numeric_value(c))
        aggs += [F.count(x).alias(f"k{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    return F.struct(*aggs)


def fit_numeric_state(df: DataFrame, columns: Sequence[str]) -> dict[str, NumericState]:
    """Mean of non-null values as fill value; centre and population deviation of the
    filled column (derived from the non-null moments, so one aggregation suffices).

    A column without any value cannot be filled, and the job fails naming it.
    """
    return numeric_state(df.agg(numeric_moments(columns)).first()[0], columns)


def numeric_state(row: Row, columns: Sequence[str]) -> dict[str, NumericState]:
    """The state that follows from ``numeric_moments``, see ``fit_numeric_state``."""
    n = row["n"]
    out = {}
    for i, c in enumerate(columns):
        k = row[f"k{i}"]
        if not k:
            raise ValueError(f"column {c!r} has no non-null training value to impute with")
        mean = float(row[f"m{i}"])
        var_filled = float(row[f"v{i}"]) * k / n
        scale = math.sqrt(var_filled) if var_filled > 0 else 0.0
        out[c] = NumericState(c, n - k, mean, mean, scale if scale > 0 else 1.0)
    return out


def _category_sort_key(cat: Category, data_type: T.DataType):
    if cat.text is None:
        return (1, 0, b"")
    if isinstance(data_type, T.StringType):
        return (0, 0, cat.text.encode("utf-8"))
    return (0, cat.value, b"")


def category_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(column, value, text, n_rows) for every distinct value of each column, null included, counted
    apart for each value of the columns ``by``."""
    types = {c: df.schema[c].dataType for c in columns}
    # Equal rows are counted first, which leaves few. Grouping takes -0.0 for 0.0, whose texts differ.
    if any(isinstance(dt, T.FractionalType) for dt in types.values()):
        rows = df.withColumn("__n", F.lit(1))
    else:
        rows = df.groupBy(*by, *types).agg(F.count(F.lit(1)).alias("__n"))
    structs = []
    for c, dt in types.items():
        num = (F.col(c).cast("double") if not isinstance(dt, (T.StringType, T.BooleanType))
               else F.lit(None).cast("double"))
        flag = F.col(c).cast("boolean") if isinstance(dt, T.BooleanType) else F.lit(None).cast("boolean")
        structs.append(F.struct(F.lit(c).alias("column"), num.alias("num"),
                                flag.alias("flag"), value_text(c, dt).alias("text"),
                                F.col(c).cast("string").alias("raw")))
    return (rows.select(*by, "__n", F.inline(F.array(*structs)))
            .groupBy(*by, "column", "num", "flag", "text", "raw")
            .agg(F.sum("__n").alias("n_rows")))


def fit_vocabulary(df: DataFrame, columns: Sequence[str],
                   max_categories: int | None = None) -> dict[str, list[Category]]:
    """Distinct training values of each column, ordered by their own type, null last.

    The vocabulary is model state and is collected. A caller may set ``max_categories``
    to refuse columns with more values.
    """
    counts = category_counts(df, columns)
    if max_categories is not None:
        for r in counts.groupBy("column").count().where(F.col("count") > max_categories).collect():
            raise ValueError(f"column {r['column']!r} has {r['count']} categories, above "
                             f"max_categories={max_categories}")
    return vocabulary(counts.collect(), {c: df.schema[c].dataType for c in columns})


def vocabulary(counts: Iterable[Row], types: dict[str, T.DataType]) -> dict[str, list[Category]]:
    """The vocabulary that follows from rows of ``category_counts``; a value's counts are added up."""
    found: dict[str, dict[str | None, Category]] = {c: {} for c in types}
    for r in counts:
        value = r["flag"] if r["flag"] is not None else (r["num"] if r["num"] is not None
                                                        else r["text"])
        found[r["column"]].setdefault(r["raw"], Category(value, r["text"], 0, r["raw"])).n_rows += r["n_rows"]
    return {c: sorted(found[c].values(), key=lambda cat, dt=dt: _category_sort_key(cat, dt))
            for c, dt in types.items()}


def fit_preprocess_state(df: DataFrame, spec: ModelSpec) -> PreprocessState:
    cats = list(dict.fromkeys(spec.boolean + spec.categorical))
    return PreprocessState(fit_numeric_state(df, spec.numeric),
                           fit_vocabulary(df, cats, spec.max_categories))


def fit_partial_states(df: DataFrame, spec: ModelSpec, members: str,
                       n_parts: int) -> tuple[PreprocessState, list[PreprocessState]]:
    """The states fitted on each of ``n_parts`` overlapping parts of ``df``, in one pass for all.

    A row is in part ``k`` if the number ``members`` has the bit ``k``. The first state returned has
    the vocabulary of all parts together, and leaves numbers as they are, NaN where they are missing.
    """
    cats = list(dict.fromkeys(spec.boolean + spec.categorical))
    types = {c: df.schema[c].dataType for c in cats}
    moments = df.agg(*[numeric_moments(spec.numeric, F.getbit(members, F.lit(k)) == 1)
                       for k in range(n_parts)]).first()
    counts = category_counts(df, cats, [members]).collect()
    plain = {c: NumericState(c, 0, math.nan, 0.0, 1.0) for c in spec.numeric}
    return PreprocessState(plain, vocabulary(counts, types)), [
        PreprocessState(numeric_state(moments[k], spec.numeric),
                        vocabulary([r for r in counts if r[members] >> k & 1], types))
        for k in range(n_parts)]


def token_expr(col: str) -> Column:
    """Null-safe category token: null cannot collide with any real value."""
    return F.when(F.col(col).isNull(), F.lit(NULL_TOKEN)).otherwise(
        F.concat(F.lit(VALUE_PREFIX), F.col(col).cast("string")))


def _sql_literal(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def _sql_token(col: str) -> str:
    return (f"CASE WHEN `{col}` IS NULL THEN '{NULL_TOKEN}' "
            f"ELSE concat('{VALUE_PREFIX}', CAST(`{col}` AS STRING)) END")


def imputed_expr_sql(col: str, st: NumericState) -> str:
    x = f"CAST(`{col}` AS DOUBLE)"
    return f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {_sql_literal(st.fill_value)})"


def standardized_expr_sql(col: str, st: NumericState) -> str:
    return (f"(({imputed_expr_sql(col, st)}) - {_sql_literal(st.centre)}) / "
            f"{_sql_literal(st.scale)}")


def imputed_expr(col: str, st: NumericState) -> Column:
    return F.coalesce(numeric_value(col), F.lit(st.fill_value))


def standardized_expr(col: str, st: NumericState) -> Column:
    return (imputed_expr(col, st) - F.lit(st.centre)) / F.lit(st.scale)


def vector_layout(spec: ModelSpec, state: PreprocessState) -> list[dict]:
    """Slot layout of the assembled vector: boolean, numeric, then categorical blocks."""
    slots = []
    for c in spec.boolean:
        for k, cat in enumerate(state.vocabulary[c]):
            slots.append({"block": "boolean", "column": c, "slot": k, "category": cat.text})
    for c in spec.numeric:
        slots.append({"block": "numeric", "column": c, "slot": None, "category": None})
    for c in spec.categorical:
        for k, cat in enumerate(state.vocabulary[c]):
            slots.append({"block": "categorical", "column": c, "slot": k, "category": cat.text})
    for i, s in enumerate(slots):
        s["position"] = i
    return slots


def preprocess_stages(spec: ModelSpec, state: PreprocessState) -> list[Transformer]:
    """Unfitted-free list of JVM stages that turn input columns into ``__features``."""
    cats = list(dict.fromkeys(spec.boolean + spec.categorical))
    exprs = [f"{standardized_expr_sql(c, state.numeric[c])} AS `__num_{c}`" for c in spec.numeric]
    exprs += [f"{_sql_token(c)} AS `__tok_{c}`" for c in cats]
    prep = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    # One indexer per column: the multi-column form built from label arrays writes
    # attribute metadata the encoder cannot read.
    indexers = [StringIndexerModel.from_labels(
        [cat.token for cat in state.vocabulary[c]], inputCol=f"__tok_{c}",
        outputCol=f"__idx_{c}", handleInvalid="keep") for c in cats]
    # The indexer's extra slot for unseen values is the one dropped, so unseen values
    # (and nulls never seen in training) encode as all zeros.
    encoder = OneHotEncoder(inputCols=[f"__idx_{c}" for c in cats],
                            outputCols=[f"__vec_{c}" for c in cats], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"__vec_{c}" for c in spec.boolean] + [f"__num_{c}" for c in spec.numeric]
        + [f"__vec_{c}" for c in spec.categorical], outputCol=FEATURES)
    return [prep, *indexers, encoder, assembler]


def fit_preprocessing(df: DataFrame, spec: ModelSpec,
                      state: PreprocessState | None = None):
    """Fit the preprocessing on ``df`` and return (PipelineModel, state)."""
    from pyspark.ml import Pipeline

    state = state or fit_preprocess_state(df, spec)
    stages = preprocess_stages(spec, state)
    # The encoder reads category counts from the indexer's metadata: no data pass.
    model = Pipeline(stages=stages).fit(df.limit(0))
    return model, state


@dataclass
class VectorPart:
    """Where an input of the feature vector has its places: a number the one at ``start``, an index
    of ``size`` categories the one so far behind it."""

    column: str
    start: int
    size: int | None = None


def vector_parts(encoder: OneHotEncoderModel, assembler: VectorAssembler) -> list[VectorPart]:
    """The parts of the vectors that the last two preprocessing stages make.

    With them, jobs over many rows go from indexes and numbers straight to what they need, which
    takes a fraction of the time of making each row's vectors.
    """
    indexes = {vector: (index, size - 1) for vector, index, size in zip(
        encoder.getOutputCols(), encoder.getInputCols(), encoder.categorySizes)}
    parts, start = [], 0
    for c in assembler.getInputCols():
        column, size = indexes.get(c, (c, None))
        parts.append(VectorPart(column, start, size))
        start += 1 if size is None else size
    return parts


def part_entries(parts: Sequence[VectorPart]) -> tuple[Column, Column]:
    """The places and values of a row's vector; an unseen category has the value 0."""
    places, values = [], []
    for part in parts:
        if part.size is None:
            places.append(F.lit(part.start))
            values.append(F.col(part.column))
        else:
            index = F.col(part.column).cast("int")
            places.append(F.lit(part.start) + F.least(index, F.lit(part.size - 1)))
            values.append((index < part.size).cast("double"))
    return F.array(*places), F.array(*values)


def weighted_sum(parts: Sequence[VectorPart], weights: Sequence[float]) -> Column:
    """The product of a row's vector and ``weights``."""
    total = F.lit(0.0)
    for part in parts:
        if part.size is None:
            total += F.col(part.column) * float(weights[part.start])
        else:
            # One text is planned faster than thousands of literals, and is turned into numbers once.
            own = ",".join(repr(float(w)) for w in weights[part.start:part.start + part.size])
            known = F.get(F.split(F.lit(own), ",").cast("array<double>"), F.col(part.column).cast("int"))
            total += F.coalesce(known, F.lit(0.0))
    return total


class FunctionStage(Transformer):
    """A caller's stateless table function used as one pipeline step (not saveable)."""

    def __init__(self, fn: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.fn = fn

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.fn)
