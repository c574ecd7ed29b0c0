"""Exact Shapley attributions of a thresholded additive model.

The logistic model's margin is a sum of one term per raw column (each model input is
derived from one column), so a coalition's prediction for a mixed row is
``[intercept + sum of the explained row's terms in S + the background row's terms
outside S > 0]``. Terms are computed by Spark expressions and fixed to an integer grid
of 2**-40, so coalition sums are exact and a player equal to every background row
gets exactly 0. Per explained row, ``v(S)`` for every coalition is a count of background
sums above a threshold: a binary search in the background's sorted coalition sums,
which are small (coalitions x background rows) and shipped to every task. The rows
themselves are processed batch-wise by ``mapInPandas`` in their own partitions.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null, value_text
from tabforge.operators.preprocess import NULL_TOKEN, VALUE_PREFIX
from tabforge.session import ship_package

SCALE = float(2 ** 40)
MAX_EXACT_PLAYERS = 16


def _token(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit(NULL_TOKEN)).otherwise(
        F.concat(F.lit(VALUE_PREFIX), F.col(col).cast("string")))


def weight_of(token: Column, weights: dict[str, float]) -> Column:
    """The weight of ``token``, 0 if it has none.

    A map is searched from its start, so the weights are dealt out by checksum to maps of a few
    entries, of which each row searches one.
    """
    parts: list[list[str]] = [[] for _ in range(len(weights) // 4 + 1)]
    for known in weights:
        parts[zlib.crc32(known.encode()) % len(parts)].append(known)
    maps = [F.map_from_arrays(F.array(*map(F.lit, part)).cast("array<string>"),
                              F.array(*[F.lit(weights[t]) for t in part]).cast("array<double>"))
            for part in parts]
    own = F.get(F.array(*maps), (F.crc32(token) % len(parts)).cast("int"))
    return F.coalesce(F.try_element_at(own, token), F.lit(0.0))


def column_terms(meta: dict, weights: Sequence[float]) -> dict[str, Column]:
    """Per raw column, the model margin's term as a double expression.

    Slot order follows the assembled vector: boolean blocks, numeric slots, then
    categorical blocks.
    """
    terms: dict[str, list[Column]] = {}
    pos = 0
    vocab = meta["vocabulary"]

    def block(col: str) -> None:
        nonlocal pos
        tokens = [t for t, _ in vocab[col]]
        w = [float(x) for x in weights[pos:pos + len(tokens)]]
        pos += len(tokens)
        terms.setdefault(col, []).append(weight_of(_token(col), dict(zip(tokens, w))))

    for c in meta["boolean"]:
        block(c)
    for c in meta["numeric"]:
        fill, centre, scale = meta["numeric_state"][c]
        x = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(fill))
        terms.setdefault(c, []).append(F.lit(float(weights[pos])) * (x - F.lit(centre))
                                       / F.lit(scale))
        pos += 1
    for c in meta["categorical"]:
        block(c)
    out = {}
    for c, parts in terms.items():
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        out[c] = total
    return out


def to_grid(x: Column) -> Column:
    return F.round(x * F.lit(SCALE)).cast("long")


def shapley_weights(k: int) -> np.ndarray:
    """Weight of a coalition of size s not containing the player: s!(k-s-1)!/k!."""
    return np.array([math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k)
                     for s in range(k)])


def coalition_tables(background: np.ndarray) -> np.ndarray:
    """For every coalition mask S, the sorted sums of the background's terms outside S."""
    n_bg, k = background.shape
    masks = np.arange(2 ** k)
    inside = ((masks[:, None] >> np.arange(k)[None, :]) & 1).astype(bool)
    outside_sums = (~inside).astype(np.int64) @ background.T
    return np.sort(outside_sums, axis=1)


def exact_phi(terms: np.ndarray, intercept: int, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(phi, prediction) for explained rows given their integer terms (rows x k)."""
    n, k = terms.shape
    n_bg = tables.shape[1]
    masks = np.arange(2 ** k)
    inside = ((masks[:, None] >> np.arange(k)[None, :]) & 1).astype(np.int64)
    row_sums = terms @ inside.T
    v = np.empty((n, 2 ** k))
    for s in range(2 ** k):
        threshold = -(intercept + row_sums[:, s])
        v[:, s] = (n_bg - np.searchsorted(tables[s], threshold, side="right")) / n_bg
    weights = shapley_weights(k)
    sizes = inside.sum(axis=1)
    phi = np.zeros((n, k))
    for j in range(k):
        without = masks[(masks >> j) & 1 == 0]
        phi[:, j] = (v[:, without | (1 << j)] - v[:, without]) @ weights[sizes[without]]
    prediction = (intercept + terms.sum(axis=1) > 0).astype(float)
    return phi, prediction


def explain_additive(rows: DataFrame, background: DataFrame, key: str, players: list[str],
                     terms: dict[str, Column], intercept: float) -> DataFrame:
    """Long table (key, feature, value, phi, prediction) of exact Shapley values.

    ``players`` without a term get 0. ``background`` must be small: its rows are
    collected (its size bounds the work per explained row).
    """
    used = [p for p in players if p in terms]
    k = len(used)
    if k > MAX_EXACT_PLAYERS:
        raise ValueError(f"exact Shapley values over {k} players are too costly; "
                         f"at most {MAX_EXACT_PLAYERS} are supported")
    grid = {p: to_grid(terms[p]) for p in used}
    bg = np.array([[r[p] for p in used]
                   for r in background.select(*[grid[p].alias(p) for p in used]).collect()],
                  dtype=np.int64).reshape(-1, k)
    if len(bg) == 0:
        raise ValueError("the background sample is empty")
    tables = coalition_tables(bg)
    b0 = int(round(intercept * SCALE))
    schema = rows.schema
    texts = [value_text(p, schema[p].dataType).alias(f"__v{i}") for i, p in enumerate(players)]
    prepared = rows.select(F.col(key).alias("__key"), *texts,
                           *[grid[p].alias(f"__t{i}") for i, p in enumerate(used)])
    index_of = {p: i for i, p in enumerate(used)}
    n_players = len(players)

    def attribute(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            t = pdf[[f"__t{i}" for i in range(k)]].to_numpy(dtype=np.int64).reshape(-1, k)
            phi, pred = exact_phi(t, b0, tables)
            n = len(pdf)
            full = np.zeros((n, n_players))
            for p, i in index_of.items():
                full[:, players.index(p)] = phi[:, i]
            yield pd.DataFrame({
                key: np.repeat(pdf["__key"].to_numpy(), n_players),
                "feature": np.tile(np.array(players, dtype=object), n),
                "value": pdf[[f"__v{i}" for i in range(n_players)]].to_numpy(dtype=object).reshape(-1),
                "phi": full.reshape(-1),
                "prediction": np.repeat(pred, n_players),
            })

    out_schema = (f"`{key}` {schema[key].dataType.simpleString()}, feature string, "
                  "value string, phi double, prediction double")
    ship_package(prepared.sparkSession)
    return prepared.mapInPandas(attribute, out_schema)


def mean_abs_ranking(attributions: DataFrame) -> DataFrame:
    """Players by mean |phi|, rank 1 the largest; ties by feature name."""
    from pyspark.sql import Window

    per = attributions.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    # ``per`` has one row per player, so ranking it in one partition is cheap.
    order = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    return per.select("feature", "mean_abs_phi", F.row_number().over(order).cast("int")
                      .alias("rank"))
