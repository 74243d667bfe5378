"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.session import write_table


def _shuffled(value: Column, turn: int) -> Column:
    """Rotate the bits of a long, which puts nodes into another order each turn."""
    bits = 19 * turn % 64
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), both longs; a component shares its root.

    Every node is merged into the first of its neighbours and itself, the
    graph shrinks to the merged nodes, and so on until no edge is left: a few
    rounds, as each leaves a fraction of the nodes. The order of nodes changes
    between rounds so that no chain stays long. Every round reads what the last
    one wrote to the shared folder, and a hub's edges are never gathered.
    """
    edges = write_table(edges.where("a <> b").select("a", "b").distinct(), "components")
    merges = []
    while not edges.isEmpty():
        turn = len(merges)
        near = edges.unionAll(edges.select("b", "a"))
        first = F.least(F.min(_shuffled(F.col("b"), turn)), _shuffled(F.col("a"), turn))
        merged = write_table(near.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("node"), _shuffled(F.col("first"), 64 - turn).alias("into")), "components")
        merges.append(merged)
        for end in ("a", "b"):
            edges = (edges.join(merged, edges[end] == merged["node"])
                     .drop(end, "node").withColumnRenamed("into", end))
        edges = write_table(edges.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merges[-1].select("node", F.col("into").alias("root"))
    for earlier in reversed(merges[:-1]):
        later = roots.withColumnRenamed("node", "__node")
        roots = (earlier.join(later, earlier["into"] == later["__node"], "left")
                 .select("node", F.coalesce("root", "into").alias("root")))
    return roots
