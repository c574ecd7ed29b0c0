"""Near-duplicate vectors: learned binary codes, multi-index Hamming tables, exact rerank.

Iterative quantisation learns, on a bounded sample, the rotation under which the signs of
unit vectors lose least. Each vector's signs are its code. The code is cut into bytes
and every byte is a table of its own, so two codes that differ in fewer bits than there
are tables share at least one byte. Vectors that share one are compared by their cosine.

Signs are taken around the origin, as cosines are, and not around the sample's mean: copies
would draw that into their midst and part their codes. Rotations are added until nearly all
partners at the very limit of the cosine, made for the sample's vectors, share a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.buckets import column, members, roots, tiles
from tabforge.operators.components import connected_components
from tabforge.llm.vectors import usable_vectors
from tabforge.session import cut_lineage, ship_package


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> np.ndarray:
    """Square rotation that brings the signs of the rows of ``sample`` closest to the rows."""
    size = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    projected = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def learn_rotations(sample: np.ndarray, min_cosine: float, min_recall: float,
                    most: int = 16) -> list[np.ndarray]:
    """As many rotations as it takes to find ``min_recall`` of all partners at the limit."""
    rng = np.random.default_rng(11)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partner = min_cosine * sample + np.sqrt(1 - min_cosine ** 2) * aside
    found, rotations = np.zeros(len(sample), dtype=bool), []
    while len(rotations) < most and (not rotations or found.mean() < min_recall):
        rotations.append(learn_rotation(sample, seed=7 + len(rotations)))
        found |= (codes(sample, rotations[-1:]) == codes(partner, rotations[-1:])).any(1)
    return rotations


def codes(units: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
    """A row of bytes per vector: the signs of its components after each rotation."""
    return np.concatenate([np.packbits(units @ turn >= 0, axis=1) for turn in rotations], axis=1)


def _links(min_cosine: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, crossing = (batch.column(c).to_numpy(zero_copy_only=False)
                                for c in ("table", "crossing"))
            for i, rows in members(batch):
                ids, copies, chunk = (column(rows, c) for c in ("id", "copies", "chunk"))
                unit, code = (np.stack(column(rows, c)) for c in ("unit", "code"))
                near = unit @ unit.T >= min_cosine
                np.fill_diagonal(near, False)
                if crossing[i]:
                    near &= chunk[:, None] != chunk[None, :]
                for earlier in range(tables[i]):  # a pair counts in its first table only
                    near &= code[:, None, earlier] != code[None, :, earlier]
                linked = np.flatnonzero(near.any(1))
                if len(linked):
                    near = near[np.ix_(linked, linked)]
                    yield pa.record_batch(
                        [ids[linked], ids[linked][roots(near)], near @ copies[linked]],
                        names=["a", "b", "n"])
    return links


def near_duplicate_vectors(table: DataFrame, min_cosine: float = 0.93,
                           sample_rows: int = 10_000, tile_rows: int = 1024,
                           min_recall: float = 0.97) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of ``table``.

    Vectors with equal labels link at a cosine of at least ``min_cosine``. ``n_links``
    counts a vector's direct links, ``component_id`` is the smallest vec_id reachable over
    links and ``kept`` says whether that is the vector itself. A vector that is null, zero,
    has null or non-finite components, no label or another length than most links with
    nothing. A repeated vec_id gives one row and counts with the smallest of its vectors.
    Rotations are learned on the ``sample_rows`` vectors with the smallest hashed ids, as many
    as it takes to find ``min_recall`` of the partners at the cosine's limit; closer partners
    are found more surely, and every vector is indexed.
    """
    spark = table.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    labelled = cut_lineage(
        usable_vectors(table, "label").where("label is not null")
        .withColumn("length", length).where("length > 0")
        .select("vec_id", "label",
                F.transform("vector", lambda x: x / F.col("length")).alias("unit")))
    # Equal vectors are one node of the search, however many rows share them.
    nodes = cut_lineage(labelled.groupBy("label", "unit").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sizes = nodes.groupBy(F.size("unit").alias("n")).count().orderBy(F.desc("count"), "n").first()
    everyone = table.select("vec_id").distinct()
    if sizes is None:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    nodes = nodes.where(F.size("unit") == sizes["n"])
    sample = np.array([r["unit"] for r in nodes.orderBy(F.xxhash64("id")).limit(sample_rows)
                       .select("unit").collect()])
    rotations = learn_rotations(sample, min_cosine, min_recall)

    @F.pandas_udf("array<int>")
    def code(units: pd.Series) -> pd.Series:
        return pd.Series(list(codes(np.stack(units), rotations).astype(np.int32)))

    coded = nodes.select("label", "id", "copies", "unit", code("unit").alias("code"))
    dealt = coded.select("*", F.posexplode("code").alias("table", "key"))
    links = cut_lineage(tiles(dealt, ["label", "table", "key"], "id", tile_rows)
                        .mapInArrow(_links(min_cosine), "a long, b long, n long"))
    groups = connected_components(links.select("a", "b"))
    found = (nodes.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id",
                        "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("component")))
    known = labelled.join(found, ["label", "unit"]).select("vec_id", "n", "component")
    return everyone.join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
