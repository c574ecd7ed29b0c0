"""Near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A fingerprint has one bit per column of its shingles' 64-bit hashes: set where more than
half of the hashes have it set. Fingerprints within ``max_bits`` differing bits link.

Covering tables: bit i gets the non-zero vector 1 + i mod (2^(r+1) - 1) over r + 1 binary
digits, and table v (every non-zero vector) keeps the bits whose vector is orthogonal to
v. Any r positions leave some v orthogonal to all their vectors, so two fingerprints that
differ in at most r bits agree on everything that table keeps: no such pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.buckets import column, members, roots, tiles
from tabforge.operators.components import connected_components
from tabforge.operators.joins import join_bounded
from tabforge.session import cut_lineage, ship_package

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit fingerprint of the whole text; 0 for a text without words."""
    # Of bytes, lower() changes A-Z only and split() parts at ASCII white space only.
    words = (text or "").encode().lower().split()
    runs = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*runs)),
                         dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_of(t, words_per_shingle)).astype("int64")

    return fingerprints(text)


def covering_masks(max_bits: int) -> list[int]:
    """The bits each table keeps, as signed 64-bit masks."""
    vectors = (1 << (max_bits + 1)) - 1
    masks = [sum(1 << i for i in range(64) if ((1 + i % vectors) & v).bit_count() % 2 == 0)
             for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in members(batch):
                bits, ids = column(rows, "fingerprint").view(np.uint64), column(rows, "id")
                near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
                np.fill_diagonal(near, False)
                root = roots(near)
                own = root != np.arange(len(root))
                if own.any():
                    yield pa.record_batch([ids[own], ids[root[own]]], names=["a", "b"])
    return links


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2,
                          tile_rows: int = 1024) -> DataFrame:
    """(doc_id, fingerprint as long, component_id) for every document.

    ``component_id`` is the smallest doc_id reachable over links, itself included. A null
    or wordless text has fingerprint 0 and links like any other; fewer words than a shingle
    form one shingle. A repeated doc_id gives one row per distinct fingerprint of it. Other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(
        "doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")))
    # Equal fingerprints are one node, however many documents share it.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    keys = F.array(*[F.struct(F.lit(t).alias("table"),
                              F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for t, m in enumerate(covering_masks(max_bits))])
    dealt = nodes.select("id", "fingerprint", F.inline(keys))
    near = (tiles(dealt, ["table", "key"], "id", tile_rows)
            .mapInArrow(_links(max_bits), "a long, b long"))
    groups = connected_components(near)
    found = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.distinct().join(found, "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest doc_id."""
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    dropped = cut_lineage(groups.where("doc_id != component_id").select("doc_id").distinct())
    return join_bounded(docs, dropped, ["doc_id"], how="left_anti").select(docs.columns)
