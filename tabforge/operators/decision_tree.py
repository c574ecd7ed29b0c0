"""A shallow decision tree, fitted exactly: every value of every input is a possible threshold.

Each level is one pass over the rows, which counts rows and survivors (rows of class 1) per
node and value. Numeric inputs are filled with their means. A categorical input has one slot
per training value, 1 where the row has that value. A fitted tree is a small list of nodes;
it scores rows as one nested CASE expression.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.preprocess import (
    ModelSpec, PreprocessState, imputed_expr, numeric_value, token_expr, vector_layout)
from tabforge.operators.running_totals import totals_below
from tabforge.session import cut_lineage

NODE = ("node int, records long, survivors long, position int, column string, category string, "
        "threshold double, token string, fill double")
NEAR = 1e-9  # costs this close are compared exactly


@dataclass
class Node:
    """Node 1 is the root; the children of node i are 2i and 2i + 1. A leaf has no position.

    A ``token`` marks a split by a categorical value, a ``fill`` one by a number.
    """

    node: int
    records: int
    survivors: int
    position: int | None = None
    column: str | None = None
    category: str | None = None
    threshold: float | None = None
    token: str | None = None
    fill: float | None = None

    @property
    def probability(self) -> float:
        return self.survivors / self.records

    def goes_right(self) -> Column:
        if self.token is not None:
            return token_expr(self.column) == self.token
        return F.coalesce(numeric_value(self.column), F.lit(self.fill)) > self.threshold


def _cost(n: Column, s: Column) -> Column:
    n, s = n.cast("double"), s.cast("double")
    return s * (n - s) / n


def _exact_cost(*sides: tuple[int, int]) -> Fraction:
    return sum(Fraction(s * (n - s), n) for n, s in sides)


def leaf_number(tree: dict[int, Node], node: int = 1) -> Column:
    """The number of the leaf that a row falls into."""
    at = tree[node]
    if at.position is None:
        return F.lit(node)
    return F.when(at.goes_right(), leaf_number(tree, 2 * node + 1)).otherwise(
        leaf_number(tree, 2 * node))


def _candidates(rows: DataFrame, tree: dict[int, Node], open_nodes: list[int], spec: ModelSpec,
                state: PreprocessState) -> DataFrame:
    """(node, position, threshold, n, s): possible splits with the counts of their left sides."""
    layout = vector_layout(spec, state)
    inside = rows.withColumn("node", leaf_number(tree)).where(F.col("node").isin(open_nodes))
    place = {slot["column"]: slot["position"] for slot in layout if slot["block"] == "numeric"}
    none = F.lit(None)
    inputs = [F.struct(F.lit(place[c]).alias("position"), none.cast("string").alias("column"),
                       imputed_expr(c, state.numeric[c]).alias("value"), none.cast("string").alias("token"))
              for c in spec.numeric]
    inputs += [F.struct(none.cast("int").alias("position"), F.lit(c).alias("column"),
                        none.cast("double").alias("value"), token_expr(c).alias("token"))
               for c in dict.fromkeys(spec.boolean + spec.categorical)]
    counts = cut_lineage(inside.select("node", spec.label, F.inline(F.array(*inputs)))
                         .groupBy("node", "position", "column", "value", "token")
                         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(spec.label) == 1).alias("s")))

    numbers = totals_below(counts.where("position is not null").select("node", "position", "value", "n", "s"),
                           "value", ["n", "s"], ["node", "position"]).where("previous is not null")
    middle = (F.col("previous") + F.col("value")) / 2
    numeric = numbers.select("node", "position",
                             F.when(middle < F.col("value"), middle).otherwise(F.col("previous"))
                             .alias("threshold"), F.col("below_n").alias("n"), F.col("below_s").alias("s"))

    spark = rows.sparkSession
    slots = spark.createDataFrame(
        [(s["position"], s["column"], state.vocabulary[s["column"]][s["slot"]].token)
         for s in layout if s["block"] != "numeric"], "position int, column string, token string")
    sizes = spark.createDataFrame([(i, tree[i].records, tree[i].survivors) for i in open_nodes],
                                  "node int, records long, survivors long")
    # Rows without the value go left.
    values = (counts.where("position is null").drop("position").join(slots, ["column", "token"])
              .join(F.broadcast(sizes), "node").where("n < records")
              .select("node", "position", F.lit(0.5).alias("threshold"),
                      (F.col("records") - F.col("n")).alias("n"), (F.col("survivors") - F.col("s")).alias("s")))
    return numeric.unionByName(values)


def _best_splits(candidates: DataFrame, tree: dict[int, Node], open_nodes: list[int]) -> dict[int, tuple]:
    """Per node the (position, threshold, n, s) of the lowest cost, if that is below the node's own.

    Splits with the same counts cost the same, so the first of them stands for all. Those whose
    costs differ by no more than rounding could explain are compared as fractions.
    """
    sizes = candidates.sparkSession.createDataFrame(
        [(i, tree[i].records, tree[i].survivors) for i in open_nodes], "node int, records long, survivors long")
    first = (candidates.groupBy("node", "n", "s").agg(F.min(F.struct("position", "threshold")).alias("at"))
             .join(F.broadcast(sizes), "node")
             .withColumn("cost", _cost(F.col("n"), F.col("s"))
                         + _cost(F.col("records") - F.col("n"), F.col("survivors") - F.col("s"))))
    first = cut_lineage(first)
    lowest = first.groupBy("node").agg(F.min("cost").alias("lowest"))
    near = first.join(F.broadcast(lowest), "node").where(F.col("cost") <= F.col("lowest") * (1 + NEAR))
    best: dict[int, tuple] = {}
    for r in near.collect():
        cost = _exact_cost((r.n, r.s), (r.records - r.n, r.survivors - r.s))
        rank = (cost, r.at.position, r.at.threshold, r.n, r.s)
        if cost < _exact_cost((r.records, r.survivors)):
            best[r.node] = min(best.get(r.node, rank), rank)
    return {node: rank[1:] for node, rank in best.items()}


def fit_tree(rows: DataFrame, spec: ModelSpec, state: PreprocessState, max_depth: int) -> list[Node]:
    """The nodes of the tree in order.

    A node is split where the sum of s * (n - s) / n over both sides is lowest, for n rows with
    s of class 1; ties go to the lowest slot, then threshold. It stays a leaf at ``max_depth``
    or if no split lowers the sum. ``rows`` is read once per level.
    """
    n, s = rows.agg(F.count(F.lit(1)), F.count_if(F.col(spec.label) == 1)).first()
    if not n:
        raise ValueError("there are no rows to fit a tree on")
    layout = vector_layout(spec, state)
    tree, open_nodes = {1: Node(1, n, s)}, [1]
    for _ in range(max_depth):
        open_nodes = [i for i in open_nodes if 0 < tree[i].survivors < tree[i].records]
        if not open_nodes:
            break
        splits = _best_splits(_candidates(rows, tree, open_nodes, spec, state), tree, open_nodes)
        open_nodes = []
        for i, (position, threshold, n, s) in sorted(splits.items()):
            slot, at = layout[position], tree[i]
            at.position, at.threshold = position, threshold
            at.column, at.category = slot["column"], slot["category"]
            if slot["block"] == "numeric":
                at.fill = state.numeric[at.column].fill_value
            else:
                at.token = state.vocabulary[at.column][slot["slot"]].token
            tree[2 * i] = Node(2 * i, n, s)
            tree[2 * i + 1] = Node(2 * i + 1, at.records - n, at.survivors - s)
            open_nodes += [2 * i, 2 * i + 1]
    return [tree[i] for i in sorted(tree)]


def pruned(tree: list[Node], max_depth: int) -> list[Node]:
    """The same tree as if fitted with a lower ``max_depth``."""
    last = 2 ** max_depth
    return [at if at.node < last else Node(at.node, at.records, at.survivors)
            for at in tree if at.node < 2 * last]


def score_tree(tree: list[Node], rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability`` of class 1 and ``prediction``, 1.0 if that is over 0.5."""
    chance = F.create_map(*[F.lit(x) for at in tree for x in (at.node, at.probability)])
    return (rows.withColumn("probability", chance[leaf_number({at.node: at for at in tree})])
            .withColumn("prediction", (F.col("probability") > 0.5).cast("double")))


def save_tree(spark: SparkSession, tree: list[Node], path: str) -> None:
    spark.createDataFrame([asdict(at) for at in tree], NODE).coalesce(1).write.parquet(f"{path}/tree")


def load_tree(spark: SparkSession, path: str) -> list[Node]:
    return [Node(**r.asDict()) for r in spark.read.parquet(f"{path}/tree").orderBy("node").collect()]
