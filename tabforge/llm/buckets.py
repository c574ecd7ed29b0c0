"""Comparing the rows that share a bucket, whatever the bucket's size.

A bucket with more than ``tile_rows`` rows is cut into chunks, and every pair of chunks
becomes a tile of its own. Each pair of rows still meets exactly once per bucket, no task
holds more than about two chunks, and pairs are compared inside a task, never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded


def tiles(rows: DataFrame, bucket: list[str], row_id: str, tile_rows: int) -> DataFrame:
    """One row per tile of at least two rows: the bucket columns, ``crossing`` (true when
    only pairs from different chunks count) and ``members``, a list of structs with the
    other columns of ``rows`` and ``chunk``."""
    large = (rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > tile_rows))
    chunks = F.ceil(F.coalesce("_rows", F.lit(1)) / tile_rows).cast("int")
    chunk = F.pmod(F.xxhash64(row_id), chunks).cast("int")
    other = [c for c in rows.columns if c not in bucket]
    dealt = (join_bounded(rows, large, bucket, how="left")
             .withColumn("chunk", chunk)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .withColumn("_low", F.least("chunk", "_with"))
             .withColumn("_high", F.greatest("chunk", "_with")))
    return (dealt.groupBy(*bucket, "_low", "_high")
            .agg(F.collect_list(F.struct("chunk", *other)).alias("members"))
            .where(F.size("members") > 1)
            .select(*bucket, (F.col("_low") != F.col("_high")).alias("crossing"), "members"))


def members(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray]]:
    """Each row's number and its members."""
    lists = batch.column("members")
    flat, ends = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
    for i in range(batch.num_rows):
        yield i, flat.slice(ends[i], ends[i + 1] - ends[i])


def column(structs: pa.StructArray, name: str) -> np.ndarray:
    # field() ignores the slice of a struct array, flatten() applies it.
    return structs.flatten()[structs.type.get_field_index(name)].to_numpy(zero_copy_only=False)


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the lowest position each position is connected to."""
    root = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(1)):
        if root[start] >= 0:
            continue
        front = np.array([start])
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(0) & (root < 0))
    return np.where(root < 0, np.arange(len(linked)), root)
