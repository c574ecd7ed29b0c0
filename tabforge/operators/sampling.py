"""Repeatable previews, samples and exact-size splits.

Membership depends only on a seeded hash of the row key, never on partitioning or
row order. Exact split sizes come from finding the cut keys with a few small
histogram passes instead of a global ``row_number`` (which would put every row in one
partition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH = "__h"
BUCKET_BITS = 16


def seeded_hash(seed: int, key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k)


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` order when given, else any)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded key hash.

    Planned as a distributed top-k (each task keeps ``n`` rows), not a sort.
    """
    return (df.withColumn(HASH, seeded_hash(seed, key))
              .orderBy(F.col(HASH), F.col(key)).limit(n).drop(HASH))


def _histogram(keyed: DataFrame, shift: int) -> tuple[Column, list]:
    """The hash without its last ``shift`` bits, and the number ``n`` of rows for each value ``b``."""
    bucket = F.shiftright(F.col(HASH), shift) if shift > 0 else F.col(HASH)
    return bucket, (keyed.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
                    .orderBy("b").collect())


def _kth_keys(keyed: DataFrame, key: str, ranks: Sequence[int], first: tuple[Column, list],
              direct_limit: int = 100_000) -> dict[int, tuple[int, object]]:
    """(hash, key) of the rows at 1-based ``ranks`` in (hash, key) order. ``first`` is the histogram
    of the top bits, which all ranks share.

    Narrows each rank down level by level: a histogram of the top ``BUCKET_BITS`` bits,
    then of the next bits inside the chosen bucket, and so on; each histogram has at
    most 2**BUCKET_BITS rows. Once the chosen bucket holds at most ``direct_limit``
    rows, the rank is read off a bounded top-k of that bucket alone.
    """
    result: dict[int, tuple[int, object]] = {}
    for rank in ranks:
        remaining = rank
        scope = keyed
        shift = 64 - BUCKET_BITS
        bucket, hist = first
        while True:
            acc = 0
            chosen = hist[-1]
            for row in hist:
                if acc + row["n"] >= remaining:
                    chosen = row
                    break
                acc += row["n"]
            remaining -= acc
            scope = scope.where(bucket == F.lit(chosen["b"]))
            if chosen["n"] <= direct_limit or shift == 0:
                break
            shift = max(0, shift - BUCKET_BITS)
            bucket, hist = _histogram(scope, shift)
        last = scope.orderBy(HASH, key).limit(remaining).collect()[-1]
        result[rank] = (last[HASH], last[key])
    return result


def _at_or_below(cut: tuple[int, object], key: str) -> Column:
    h, k = cut
    return (F.col(HASH) < F.lit(h)) | ((F.col(HASH) == F.lit(h)) & (F.col(key) <= F.lit(k)))


def split_sizes(n: int, test_fraction: float = 0.2, validation_fraction: float = 0.25) -> dict:
    """Test takes ceil(n*test_fraction); validation ceil of its fraction of the rest."""
    test = math.ceil(n * test_fraction)
    validation = math.ceil((n - test) * validation_fraction)
    return {"test": test, "validation": validation, "train": n - test - validation}


def split_dataset(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2,
                  validation_fraction: float = 0.25, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('test', 'validation', 'train') with exact sizes.

    Rows are ranked by (seeded hash of key, key): the lowest ranks form the test set,
    the next ones the validation set. ``key`` must be unique and not null. The keys of ``df``
    are read a few times, so store it first.
    """
    keyed = df.withColumn(HASH, seeded_hash(seed, key))
    pairs = keyed.select(HASH, key)
    first = _histogram(pairs, 64 - BUCKET_BITS)
    sizes = split_sizes(sum(row["n"] for row in first[1]), test_fraction, validation_fraction)
    ranks = [r for r in (sizes["test"], sizes["test"] + sizes["validation"]) if r > 0]
    cuts = _kth_keys(pairs, key, sorted(set(ranks)), first)
    test_cut = cuts.get(sizes["test"]) if sizes["test"] > 0 else None
    val_rank = sizes["test"] + sizes["validation"]
    val_cut = cuts.get(val_rank) if val_rank > 0 else None
    label = F.lit("train")
    if val_cut is not None:
        label = F.when(_at_or_below(val_cut, key), F.lit("validation")).otherwise(label)
    if test_cut is not None:
        label = F.when(_at_or_below(test_cut, key), F.lit("test")).otherwise(label)
    return keyed.withColumn(split_col, label).drop(HASH)
