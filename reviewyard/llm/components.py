"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewyard.llm.stored import Workspace


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
    return tuple(row)


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Move neighbours of each node to the smallest id that the node sees.

    ``larger`` moves the neighbours above a node, otherwise those below it and the node itself.
    """
    if larger:
        seen = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = seen.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
        moved = edges.select(F.col("parent").alias("node"), F.col("node").alias("other")).join(least, "node")
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("parent"))
    else:
        least = edges.groupBy("node").agg(F.min("parent").alias("least"))
        others = edges.join(least, "node").where("parent != least")
        moved = least.select("node", F.col("least").alias("parent")).unionByName(
            others.select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.where("node != parent").distinct()


def connected_components(work: Workspace, edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest id it is connected with.

    Nodes that are the smallest of their component, or have no edge, are left out. Edges to
    itself and repeated edges change nothing. Every step is a grouped minimum and a join, so a
    node with very many edges is never gathered in one place, and the number of steps grows with
    the logarithm of the longest path.
    """
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    edges = work.keep(edges.where("node != parent").distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = work.keep(_attach(_attach(edges, larger=True), larger=False), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("parent").alias("component"))


def merge_components(work: Workspace, found: DataFrame, links: DataFrame, a: str, b: str) -> DataFrame:
    """Join components of ``found`` that further ``links`` connect; returns the same columns.

    Only the links' own components are followed, so few links cost little however large the
    components are.
    """
    ends = links.select(a, b)
    for end in (a, b):
        label = found.select(F.col("node").alias(end), F.col("component").alias("label"))
        ends = ends.join(label, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    joined = connected_components(work, ends, a, b)
    moved = found.join(joined.toDF("component", "smaller"), "component", "left")
    return moved.select("node", F.coalesce("smaller", "component").alias("component")).unionByName(joined)
