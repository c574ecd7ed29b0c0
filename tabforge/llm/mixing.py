"""Mixing the documents of several sources so that each fills its share of the words.

A source's target is its weighted share of all words, but at most ``most_repeats`` times
its own; what it can't fill goes to the others by weight. Target over size is the source's
repetition rate: each document is taken floor(rate) times, and once more with a
probability of the rate's fraction, drawn from a seeded hash of its id.

One draw over few, uneven documents can miss a target by a lot. So every source tries
``SEEDS`` seeds, all summed in one pass, and uses the one that comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded
from tabforge.session import cut_lineage

SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): ``weights`` in turn, for the sources by code point, null last.

    The ordering window sees a row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.select("source").distinct().select("source", F.element_at(
        F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1).alias("weight"))


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, weight, source_size), a row per source.

    By ascending ceiling per weight, a source is at its ceiling as long as the rest of the
    words, shared by weight among it and those after it, would give it more than that.
    """
    ceiling = F.col("source_size") * most_repeats
    order = Window.orderBy(ceiling / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(ceiling).over(before), F.lit(0))
    after = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sizes.select("*", (left / after).alias("level"),
                         (left * F.col("weight") >= ceiling * after).alias("full"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return level.select(*sizes.columns, F.when(F.col("full"), ceiling.cast("double"))
                        .otherwise(F.col("weight") * common).alias("target"))


def _copies(rate: Column, seed: Column | int) -> Column:
    """How often a document is taken: the whole part of the rate, and one more by chance."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_plan(docs: DataFrame, weights: DataFrame | None = None,
                most_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents (doc_id, source, size), and the plan: a row per source with
    source_size, target, rate and seed. ``weights`` (source, weight) defaults to 1, 2, 3
    in turn; weights are positive whole numbers, and a source without one isn't taken."""
    sizes = cut_lineage(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")))
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = cycled_weights(totals) if weights is None else weights
    weighted = totals.join(weights.withColumnRenamed("source", "_source"),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = cut_lineage(source_targets(weighted, most_repeats).withColumn("rate", rate))
    taken = [F.sum(_copies(F.col("rate"), s) * F.col("size")).alias(f"s{s}") for s in range(SEEDS)]
    tried = with_plan(sizes, plan).groupBy("source", "target").agg(*taken)
    misses = F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"),
                                F.lit(s).alias("seed")) for s in range(SEEDS)])
    seeds = tried.select(F.col("source").alias("_source"), F.array_min(misses)["seed"].alias("seed"))
    return sizes, cut_lineage(
        plan.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the columns of each row's source; a null source has its own."""
    keys = [F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_none")]
    return join_bounded(rows.select("*", *keys), plan.select(*keys, *[
        c for c in plan.columns if c != "source"]), ["_name", "_none"]).drop("_name", "_none")


def mixed_sizes(docs: DataFrame, weights: DataFrame | None = None,
                most_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size (words), source_size and
    target of its source, copies, and taken (words, repeats counted).

    A null or empty text has size 0; a source of no words has target 0 and isn't taken; an
    empty table gives no rows. Rows with equal doc_id are taken equally often.
    """
    sizes, plan = mixing_plan(docs, weights, most_repeats)
    copies = _copies(F.col("rate"), F.col("seed"))
    return with_plan(sizes, plan).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None,
                  most_repeats: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    _, plan = mixing_plan(docs, weights, most_repeats)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    copies = F.array_repeat(F.lit(0), _copies(F.col("rate"), F.col("seed")))
    return (with_plan(rows, plan).select("row", F.explode(copies))
            .select([F.col("row")[c].alias(c) for c in docs.columns]))
