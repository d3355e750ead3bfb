"""Connected components of a graph held as an edge table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``; a component is its least node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its least neighbour, then its smaller ones. Both keep the
    components and never enlarge the edge table, and the number of repeats
    grows with the logarithm of a component's length. Edges with a null end
    and loops link nothing.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, larger_only=True)
        downward = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = written(_star(downward, larger_only=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the least of them all (``a`` included), as ``(node, least)``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out.distinct()
    out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))
    )
    return out.where("a <> b").distinct()
