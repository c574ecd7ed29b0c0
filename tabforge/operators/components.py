"""Connected components of an edge table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so a node with very many edges is combined
inside the tasks first and its join partition can be split. Edges never leave Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) of integer nodes -> (node, component), the smallest node reachable.

    Self-loops, repeated edges and either direction are fine; rows with a null end are
    no edges. Nodes without an edge to another node are absent from the result.
    """
    stars = cut_lineage(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(stars)
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges: equal when a step changed nothing."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), "m")
    return lower.union(smallest).toDF("a", "b").distinct()
