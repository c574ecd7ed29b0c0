"""The tree of all prefixes that conversations share, one row per node.

Equal conversations become one sequence of turn keys, with the number of its members. The
sequences are dealt to shards in ranges of their order. A shard numbers its turns, sorts its
sequences as rows of a padded matrix and notes where each row leaves the one before it.
From the deepest turn up, one reduction over those places then gives every node of a depth.

A node at a shard's edge may go on in the next shard. Each shard knows how many turns its
outer rows share with its neighbours', so its part of such a node can simply be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded
from tabforge.session import cut_lineage, ship_package

KEY_BYTES = 16
SHARD_TURNS = 1_000_000
COLUMNS_AT_ONCE = 16  # width of a matrix; only rows that are still tied need a further one
RANGE_BYTES = 1024 * KEY_BYTES  # turns by which ranges are told apart
NO_MEMBERS = sha256(b"").hexdigest()

SEQUENCE = "conv_id long, keys binary, sizes binary"
ENDS = "keys_id binary, first long, n long, ends_sha256 string"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary")
KINDS = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _batch(ddl: str, columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, schema=pa.schema(
        [(name, KINDS[kind]) for name, kind in (part.split() for part in ddl.split(", "))]))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns, which arrive in order."""
    current, keys, sizes = None, [], []
    for batch in batches:
        done = []
        for conv_id, key, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv_id != current:
                done.append((current, b"".join(keys), np.array(sizes, "<i8").tobytes()))
                current, keys, sizes = conv_id, [], []
            if key is not None:
                keys.append(key)
                sizes.append(size)
        done = [row for row in done if row[0] is not None]
        if done:
            yield _batch(SEQUENCE, list(map(list, zip(*done))))
    if current is not None:
        yield _batch(SEQUENCE, [[current], [b"".join(keys)], [np.array(sizes, "<i8").tobytes()]])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest id and digest of the conversations with equal turns, by ascending id."""
    current, first, n, digest = None, 0, 0, sha256()
    for batch in batches:
        done = []
        for keys_id, conv_id in zip(*(batch.column(i).to_pylist() for i in range(2))):
            if keys_id != current:
                done.append((current, first, n, digest.hexdigest()))
                current, first, n, digest = keys_id, conv_id, 0, sha256()
            digest.update(b",%d" % conv_id if n else b"%d" % conv_id)
            n += 1
        done = [row for row in done if row[0] is not None]
        if done:
            yield _batch(ENDS, list(map(list, zip(*done))))
    if current is not None:
        yield _batch(ENDS, [[current], [first], [n], [digest.hexdigest()]])


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences of keys share from the start."""
    n = min(len(a), len(b)) // KEY_BYTES
    same = _turn_keys(a[:n * KEY_BYTES]) == _turn_keys(b[:n * KEY_BYTES])
    return n if same.all() else int(np.argmin(same))


def _turn_keys(keys: bytes) -> np.ndarray:
    return np.frombuffer(keys, f"S{KEY_BYTES}") if keys else np.empty(0, f"S{KEY_BYTES}")


def sort_sequences(turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of different sequences, and how many turns each shares with the one before.

    ``turns`` holds all sequences one after another, as numbers that order like the keys.
    """
    n, starts = len(lengths), np.cumsum(lengths) - lengths
    order, group = np.arange(n), np.zeros(n, dtype=np.int64)
    shared, places, depth = np.zeros(n, dtype=np.int64), np.arange(n), 0
    while len(places) > 1:
        rows = order[places]
        column = depth + np.arange(COLUMNS_AT_ONCE)
        inside = column < lengths[rows][:, None]
        matrix = np.full(inside.shape, -1, dtype=np.int64)  # an ended sequence comes first
        matrix[inside] = turns[(starts[rows][:, None] + column)[inside]]
        sort = np.lexsort([*matrix.T[::-1], group[places]])
        order[places], matrix = rows[sort], matrix[sort]
        new_group = np.diff(group[places]) != 0
        left = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        shared[places[1:]] += np.where(new_group, 0, (~left).sum(axis=1))
        parted = np.concatenate([[True], new_group | left[:, -1]])
        group[places] = np.cumsum(parted)
        tied = ~(parted & np.append(parted[1:], True))
        places, depth = places[tied], depth + COLUMNS_AT_ONCE
    return order, shared


def _shard_nodes(rows: pd.DataFrame, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard from the deepest up. ``before`` and ``after`` are the numbers of turns
    that its first and last sequence share with the neighbouring shards, -1 without one."""
    lengths = rows["keys"].map(len).to_numpy() // KEY_BYTES
    _, turns = np.unique(_turn_keys(b"".join(rows["keys"])), return_inverse=True)
    order, shared = sort_sequences(turns, lengths)
    sizes = np.frombuffer(b"".join(rows["sizes"]) or bytes(8), "<i8")
    rows = rows.iloc[order]
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    first, members = rows["first"].to_numpy(), rows["n"].to_numpy()
    ends = rows["ends_sha256"].to_numpy()
    shared[0] = before
    leaf = (np.append(shared[1:], after) < lengths).astype(np.int64)
    edges = [(0, _prefix_ids(rows["keys"].iloc[0], before)),
             (len(rows) - 1, _prefix_ids(rows["keys"].iloc[-1], after))]

    saved, opened = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    by_length = np.argsort(lengths, kind="stable")
    cuts = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    active, children = np.empty(0, np.int64), None
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[cuts[depth]:cuts[depth + 1]]
        active = np.sort(np.concatenate([active, ended]))
        # A row opens a node where it has left the row before; the first one always does.
        at = np.flatnonzero((shared[active] < depth) | (np.arange(len(active)) == 0))
        top = active[at]
        new = shared[top] < depth  # otherwise the node began in an earlier shard
        n = np.add.reduceat(members[active], at)
        conv = np.minimum.reduceat(first[active], at)
        if depth:
            size = sizes[starts[top] + depth - 1]
            saved[top] += (n - new) * size
        node = {"conv_id": conv, "depth": np.full(len(top), depth), "n_convs": n,
                "n_children": np.add.reduceat(opened[active], at),
                "n_leaves": np.add.reduceat(leaf[active], at),
                "saved_tokens": np.add.reduceat(saved[active], at),
                "ends_sha256": np.where(lengths[top] == depth, ends[top], None),
                "node": np.full(len(top), None, dtype=object)}
        for row, ids in edges:
            if depth < len(ids):
                node["node"][np.searchsorted(top, row, "right") - 1] = ids[depth]
        opened = np.zeros(len(rows), np.int64)
        opened[top] = new
        if children is not None:
            yield _with_parents(children, node, np.searchsorted(top, children_top, "right") - 1)
        children, children_top = node, top
    yield _with_parents(children, None, None)


def _prefix_ids(keys: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    digest, found = md5(), []
    for i in range(depth + 1):
        found.append(digest.digest())
        digest.update(keys[i * KEY_BYTES:(i + 1) * KEY_BYTES])
    return found


def _with_parents(node: dict, above: dict | None, at: np.ndarray | None) -> pa.RecordBatch:
    none = np.full(len(node["conv_id"]), None, dtype=object)
    parents = {"parent_conv_id": none if above is None else above["conv_id"][at],
               "parent": none if above is None else above["node"][at]}
    columns = node | parents
    return _batch(NODE, [pa.array(columns[part.split()[0]], KINDS[part.split()[1]], from_pandas=True)
                         for part in NODE.split(", ")])


def _nodes(edges: dict[int, tuple[int, int]]):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.to_pandas() for batch in batches if batch.num_rows]
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            yield from _shard_nodes(rows, *edges[rows["shard"].iloc[0]])
    return nodes


def _shard_edges(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """By shard, the turns that its outer sequences share with the shards around it."""
    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else common_turns(x, y) for x, y in zip(a, b)])

    order = Window.orderBy("shard")  # over one row per shard
    outer = shards.groupBy("shard").agg(F.min("keys").alias("low"), F.max("keys").alias("high"))
    rows = outer.select("shard", "low", "high", F.lag("high").over(order).alias("before"),
                        F.lead("low").over(order).alias("after"))
    return {r["shard"]: (r["b"], r["a"]) for r in rows.select(
        "shard", common("before", "low").alias("b"), common("high", "after").alias("a")).collect()}


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Turns go by number, those without one first, then by role and text; a null role or text
    counts as empty, repeated rows are turns of their own. ``conversations`` (conv_id) may name
    further ones that have no turns. The root, of depth 0, stands for no turns at all.

    conv_id is the smallest conversation that starts with the node's turns and
    parent_conv_id that of the node one turn shorter; n_convs counts these conversations,
    n_children the nodes one turn longer, n_leaves the childless nodes from here on.
    saved_tokens adds up, from here on, the bytes of each node's last text times its
    conversations but one. ends_sha256 is the digest of the ids of the conversations that end
    here, ascending, with commas between. Rows without a conv_id and other columns are
    ignored; without conversations there are no nodes. Turns are told apart by 128-bit digests.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    if conversations is not None:  # a row without a role is no turn
        names = conversations.where("conv_id is not null").select("conv_id").distinct()
        rows = rows.unionByName(names, allowMissingColumns=True)
    # The role's length keeps (role, text) apart from any other division of the letters.
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")))
    sequences = cut_lineage(
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .select(F.col("conv_id").cast("long"), key, F.octet_length("text").cast("long"))
        .mapInArrow(_sequences, SEQUENCE).withColumn("keys_id", F.unhex(F.md5("keys"))))

    ends = (sequences.select("keys_id", "conv_id").repartition("keys_id")
            .sortWithinPartitions("keys_id", "conv_id").mapInArrow(_ends, ENDS))
    different = sequences.groupBy("keys_id").agg(F.first("keys").alias("keys"),
                                                 F.first("sizes").alias("sizes"))
    n_turns = different.agg(F.sum(F.length("keys") / KEY_BYTES)).first()[0] or 0
    in_order = F.substring("keys", 1, RANGE_BYTES)
    n_shards = max(int(n_turns // shard_turns) + 1,
                   int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = cut_lineage(different.join(ends, "keys_id").drop("keys_id")
                         .repartitionByRange(n_shards, in_order)
                         .withColumn("shard", F.spark_partition_id()))

    nodes = cut_lineage(shards.mapInArrow(_nodes(_shard_edges(shards)), NODE))
    whole = (nodes.where("node is not null").groupBy("node", "depth")
             .agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"),
                  F.max("parent_conv_id").alias("parent_conv_id"),
                  *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                  F.max("ends_sha256").alias("ends_sha256")))
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (join_bounded(nodes.where("node is null").unionByName(whole), above, ["parent"], how="left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))
