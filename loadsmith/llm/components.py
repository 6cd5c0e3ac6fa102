"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, component), one row per node that has an edge to another
    node; edges with a null end and self-edges are ignored.  The two steps of
    a round hang the neighbours of every node on its smallest neighbour, first
    the larger ones, then the smaller ones, until all edges point straight at
    a component's smallest node.  The number of rounds grows with the logarithm
    of the longest chain.  Minima are aggregated per node before they are
    joined back, so a hub's edges never have to meet in one task.
    """
    a, b = F.col("a"), F.col("b")
    down = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    down = written(down, "component-edges")
    seen = None
    while True:
        both = down.union(down.select(b, a))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        hung = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        hung = hung.join(least, "a")
        rest = hung.where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        down = written(least.select("a", F.col("m").alias("b")).union(rest).distinct(), "component-edges")
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
