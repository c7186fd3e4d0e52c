"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, of every node with an edge.

    ``edges`` has two columns of one orderable type without nulls; direction,
    repeats and self-links don't matter. Each pass hangs neighbourhoods under
    their smallest node, first from larger, then from smaller nodes, until all
    components are stars. A hub's edges are aggregated before the shuffle and
    joined by a plain join, which Spark splits where it is skewed; each pass
    is written to shared storage, so plans stay short.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    mark = [F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))]
    before = edges.agg(*mark).first()
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
