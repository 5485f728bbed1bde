"""Connected components of an undirected graph held as an edge table.

The graph is contracted until no edge is left.  In each round every node joins
the first node among itself and its neighbours, edges are redrawn between the
joined nodes, and what became one node or one edge is merged.  "First" goes by
id in one round, which collapses stars at once, and by a hash of the id in the
next, which halves long chains, so the number of rounds grows with the logarithm
of the graph's size and there is no limit on it.  The rounds' steps are then
followed from the last to the first.

Every round writes its tables to the shared folder.  Joins therefore read plain
tables on both sides, and adaptive execution can split the partition of a node
that has a large part of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.session import discard, stored


def joined_nodes(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``node, component`` for every node on an edge between
    two nodes; ``component`` is the smallest node that can be reached."""
    edges = stored(edges.filter(F.col("src") != F.col("dst")).select("src", "dst"), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        by_hash = len(steps) % 2 == 1

        def place(node):
            return F.struct((F.xxhash64(node, F.lit(len(steps))) if by_hash else F.lit(0)).alias("order"), node.alias("id"))

        src, dst = F.col("src"), F.col("dst")
        first = F.least(place(src), place(dst))
        near = edges.select(src.alias("node"), first.alias("first")).unionByName(
            edges.select(dst.alias("node"), first.alias("first"))
        )
        step = stored(near.groupBy("node").agg(F.min("first").getField("id").alias("next")), "joined")
        steps.append(step)
        redrawn = stored(
            edges.join(step.select(F.col("node").alias("src"), F.col("next").alias("a")), "src")
            .join(step.select(F.col("node").alias("dst"), F.col("next").alias("b")), "dst")
            .filter("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(),
            "edges",
        )
        discard(edges)
        edges = redrawn
    if not steps:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    ends = steps.pop()
    while steps:
        further = ends.select(F.col("node").alias("next"), F.col("next").alias("end"))
        step = steps.pop()
        followed = stored(step.join(further, "next", "left").select("node", F.coalesce("end", "next").alias("next")), "joined")
        discard(step, ends)
        ends = followed
    smallest = ends.groupBy("next").agg(F.min("node").alias("component"))
    return ends.join(smallest, "next").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``nodes(group..., node)`` and ``edges(group..., src, dst)`` ->
    ``(group..., node, component, size)`` where component is the smallest node
    id reachable from the node within its group."""
    group = list(group or [])

    def key(name: str):
        return F.struct(*group, F.col(name).alias("node"))

    joined = joined_nodes(edges.select(key("src").alias("src"), key("dst").alias("dst")))
    labels = (
        nodes.select(key("node").alias("node"))
        .distinct()
        .join(joined, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(
        *[F.col(f"node.{name}") for name in group], "node.node", F.col("component.node").alias("component"), "size"
    )
