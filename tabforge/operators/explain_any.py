"""Shapley values of any model's predictions, through the model's own scoring function.

A coalition's value is the mean prediction over a background sample whose rows take the
coalition's columns from the explained row. The mixed rows are made and scored by Spark, all at
once. Few columns are explained exactly, over all coalitions; many by sampled permutations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import value_text
from tabforge.operators.explain import shapley_weights

MAX_BACKGROUND = 1000


def _coalitions(pairs: DataFrame, k: int) -> DataFrame:
    """Every subset of k players, with its weight in each player's value."""
    weights = F.array(*[F.lit(float(w)) for w in shapley_weights(k)])
    mask = pairs.withColumn("_mask", F.explode(F.sequence(F.lit(0), F.lit(2 ** k - 1))))
    size = F.bit_count("_mask")
    inside = F.array(*[F.getbit("_mask", F.lit(j)) == 1 for j in range(k)])
    return mask.withColumn("_in", inside).withColumn("_share", F.transform(
        "_in", lambda i: F.when(i, F.get(weights, size - 1)).otherwise(-F.get(weights, size))))


def _permutations(pairs: DataFrame, k: int, draws: int, seed: int) -> DataFrame:
    """The k + 1 growing coalitions of ``draws`` permutations for each pair of rows.

    A player's contribution is the prediction with it less the one just before it joined.
    """
    drawn = pairs.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    keys = F.array(*[F.struct(F.xxhash64(F.lit(seed), "_row", "_other", "_draw", F.lit(j)), F.lit(j))
                     for j in range(k)])
    ordered = drawn.withColumn("_order", F.sort_array(keys)["col2"])
    places = F.array(*[F.array_position("_order", F.lit(j)) for j in range(k)])
    steps = (ordered.withColumn("_place", places)
             .withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(k)))))
    return steps.withColumn("_in", F.transform("_place", lambda p: p <= F.col("_step"))).withColumn(
        "_share", F.transform("_place", lambda p: F.when(p == F.col("_step"), 1.0 / draws)
                              .when(p == F.col("_step") + 1, -1.0 / draws).otherwise(0.0)))


def explain_predictions(predict: Callable[[DataFrame], DataFrame], rows: DataFrame, background: DataFrame,
                        key: str, players: Sequence[str], used: Sequence[str] | None = None,
                        permutations: int | None = None, seed: int = 0) -> DataFrame:
    """Long table (key, feature, value, phi, prediction) for each row and player.

    ``predict`` adds a column ``prediction`` to rows with the columns ``players``. Players that
    it doesn't read can be left out of ``used``; they get 0. With ``permutations``, so many are
    drawn for each explained row and each background row instead of trying all coalitions. In
    both cases a row's values sum to its prediction less the background's mean prediction.
    ``key`` is unique in ``rows``. ``background`` may have up to ``MAX_BACKGROUND`` rows.
    """
    players, used = list(players), list(players if used is None else used)
    used = used or players[:1]  # if nothing is read, any player shows it
    k = len(used)
    sample = background.select(*used).limit(MAX_BACKGROUND + 1).collect()
    if not 0 < len(sample) <= MAX_BACKGROUND:
        raise ValueError(f"the background has no rows, or more than {MAX_BACKGROUND}")
    schema = T.StructType([T.StructField("_other", T.IntegerType())] + [
        T.StructField(f"_b{j}", background.schema[p].dataType) for j, p in enumerate(used)])
    others = rows.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(sample)], schema)
    texts = F.array(*[value_text(p, rows.schema[p].dataType) for p in players])
    scored = predict(rows).select(F.col(key).alias("_row"), F.col("prediction").alias("_whole"),
                                  texts.alias("_texts"), *[F.col(p).alias(f"_x{j}") for j, p in enumerate(used)],
                                  *[p for p in players if p not in used])
    pairs = (scored.drop("_texts", "_whole")
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(len(sample) - 1))))
             .join(F.broadcast(others), "_other"))
    mixed = _coalitions(pairs, k) if permutations is None else _permutations(pairs, k, permutations, seed)
    mixed = mixed.withColumns({p: F.when(F.get("_in", F.lit(j)), F.col(f"_x{j}")).otherwise(F.col(f"_b{j}"))
                               for j, p in enumerate(used)})
    sums = predict(mixed.select("_row", "_share", *players)).groupBy("_row").agg(*[
        (F.sum(F.get("_share", F.lit(j)) * F.col("prediction")) / len(sample)).alias(f"_phi{j}")
        for j in range(k)])
    phi = {p: F.col(f"_phi{j}") for j, p in enumerate(used)}
    parts = F.array(*[F.struct(F.lit(p).alias("feature"), F.get("_texts", F.lit(i)).alias("value"),
                               phi.get(p, F.lit(0.0)).alias("phi")) for i, p in enumerate(players)])
    return scored.select("_row", "_whole", "_texts").join(sums, "_row").select(
        F.col("_row").alias(key), F.inline(parts), F.col("_whole").alias("prediction")).select(
        key, "feature", "value", "phi", "prediction")
