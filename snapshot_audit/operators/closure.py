"""Graph reachability by breadth-first rounds of joins.

Each round joins the current frontier with the edge table and removes what
was already visited (anti join), so every node is expanded once and cycles
end. The number of rounds is the depth of the graph. Each round's new nodes are
materialised before the next round starts: a round refers to the frontier and to
all visited nodes, so that plans which kept their history would double in size
with every level and fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_audit.session import settled

#: Rounds after which the visited nodes are materialised as one table.
MERGE_EVERY = 8


def _walk(start: DataFrame, edges: DataFrame, keys: list[str], place: Column, reached: Column) -> DataFrame:
    """(keys..., node, depth) of all nodes found from ``start``.

    ``place`` is what an edge's ``src`` must equal, from a node of the frontier ``f``;
    ``reached`` is the node that the edge ``e`` leads to.
    """
    edges = settled(edges.select(*keys, "src", "dst"))
    frontier = visited = settled(start.select(*keys, "node").distinct().withColumn("depth", F.lit(0)))
    depth = 0
    while True:
        depth += 1
        same_keys = [F.col(f"f.{k}") == F.col(f"e.{k}") for k in keys]
        step = frontier.alias("f").join(edges.alias("e"), [*same_keys, place == F.col("e.src")]).select(
            *[F.col(f"f.{k}").alias(k) for k in keys], reached.alias("node")
        )
        new = step.distinct().join(visited.select(*keys, "node"), [*keys, "node"], "left_anti")
        frontier = settled(new.withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if depth % MERGE_EVERY == 0:
            visited = settled(visited)


def reachable(start: DataFrame, edges: DataFrame, keys: list[str], with_depth: bool = False) -> DataFrame:
    """Nodes reachable from ``start`` along ``edges`` within each key group.

    ``start``: (keys..., node); ``edges``: (keys..., src, dst). Returns
    (keys..., node[, depth]) with depth 0 for start nodes and the length of a
    shortest path otherwise.
    """
    visited = _walk(start, edges, keys, F.col("f.node"), F.col("e.dst"))
    return visited if with_depth else visited.drop("depth")


def pair_closure(pairs: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Transitive closure from every root: (keys..., root, node, depth).

    ``pairs`` seeds (keys..., root, node) at depth 0 (usually root == node);
    ``edges`` is (keys..., src, dst). Shortest depth per (root, node).
    """
    start = pairs.select(*keys, F.struct("root", "node").alias("node"))
    # An edge leads from (root, src) to (root, dst) for every root.
    reached = F.struct(F.col("f.node.root").alias("root"), F.col("e.dst").alias("node"))
    visited = _walk(start, edges, keys, F.col("f.node.node"), reached)
    return visited.select(*keys, F.col("node.root").alias("root"), F.col("node.node").alias("node"), "depth")
