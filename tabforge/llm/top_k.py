"""Exact top-k by inner product, aggregating sorted lists without random access.

Every dimension is a list of the candidates sorted by their component. A query reads the
lists in step, from the end that favours it. A candidate's score is bounded below by what
was read of it plus the worst value of each list still unread, and above by the same with
the value at the list's reading position. Once few candidates have an upper bound that
reaches the k-th best lower bound, no outsider can qualify, and only those few are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.vectors import usable_vectors
from tabforge.session import cut_lineage, ship_package

# Bounds are checked once these shares of the lists are read. With vectors that spread evenly
# over all directions they exclude few candidates before most of the lists are read.
READ_SHARES = (0.9, 1.0)
SETTLED = 8  # score the candidates once no more than this many times k can qualify
RESULT = "query_id long, vec_id long, score long"


def best_of_block(x: np.ndarray, ids: np.ndarray, q: np.ndarray, query_ids: np.ndarray,
                  k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, candidate ids, scores) with at least the k best candidates per query.

    ``x`` (candidates) and ``q`` (queries) hold whole numbers, a row per vector.
    """
    lists, found = np.sort(x, axis=0)[::-1], []
    worst_high, worst_low = lists[-1].astype(float), lists[0].astype(float)
    open_, x_real = np.arange(len(q)), x.astype(float)
    for share in READ_SHARES:
        depth = max(1, int(len(x) * share))
        # Lists are read from the top for a positive weight, from the bottom for a negative.
        high, low = lists[depth - 1].astype(float), lists[-depth].astype(float)
        up, down = np.maximum(q[open_], 0).T.astype(float), np.minimum(q[open_], 0).T.astype(float)
        least = (np.where(x >= high, x_real, worst_high) @ up
                 + np.where(x <= low, x_real, worst_low) @ down)
        most = np.where(x >= high, x_real, high) @ up + np.where(x <= low, x_real, low) @ down
        own = ids[:, None] == query_ids[None, open_]
        least[own] = most[own] = -np.inf
        bar = np.partition(least, -k, axis=0)[-k] if len(x) > k else np.full(len(open_), -np.inf)
        # Sums of doubles may be rounded once they pass 2^53; the slack covers that.
        can = (most >= bar - 1e-12 * np.abs(bar)) & ~own
        settled = (can.sum(0) <= SETTLED * k) | (share == 1)
        for j in np.flatnonzero(settled):
            rows = np.flatnonzero(can[:, j])
            found.append((query_ids[open_[j]], ids[rows], x[rows] @ q[open_[j]]))
        open_ = open_[~settled]
        if not len(open_):
            break
    return found


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            x, q = (np.stack(t["vector"].to_numpy()) for t in (candidates, queries))
            found = best_of_block(x, candidates["vec_id"].to_numpy(), q,
                                  queries["vec_id"].to_numpy(), k)
        else:
            found = []
        return pa.table({
            "query_id": np.repeat(np.array([f[0] for f in found], dtype=np.int64),
                                  [len(f[1]) for f in found]),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)]),
            "score": np.concatenate([np.empty(0, np.int64), *(f[2] for f in found)])})
    return search


def top_matches(table: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
                block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """The ``k`` candidates of highest score for every query: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on vec_id; candidates are all vectors but the query's own.
    A component x counts as floor(scale * x), a score is the inner product of those whole
    numbers and must fit 64 bits. Ties go to the smaller vec_id; with fewer candidates than
    ``k`` all are returned. Null vectors and vectors with null or non-finite components take
    no part, a repeated vec_id counts once (its smallest vector), and vectors of different
    lengths are never compared. Blocks of queries meet blocks of candidates, each pair of
    blocks in a task of its own.
    """
    ship_package(table.sparkSession)
    vectors = cut_lineage(usable_vectors(table).select(
        "vec_id", F.size("vector").alias("n"),
        F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")))
    queries = vectors.where(is_query)
    n, n_queries = vectors.count(), queries.count()
    blocks, groups = -(-n // block_rows) or 1, -(-n_queries // query_rows) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(others - 1).cast("long")))))

    cell = ["block", "group", "n"]
    found = (dealt(queries, "group", groups, "block", blocks).groupBy(*cell)
             .cogroup(dealt(vectors, "block", blocks, "group", groups).groupBy(*cell))
             .applyInArrow(_search(k), RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
