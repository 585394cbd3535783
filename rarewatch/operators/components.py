"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.small import settled


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("root").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = (edges.join(least, "high").where(F.col("low") != F.col("root"))
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.unionByName(least.select("high", F.col("root").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``component``, for every
    node that has an edge and is not itself the smallest.

    ``edges`` has two columns of node ids in any order; loops, repeated edges
    and NULL ends are ignored. Each pass ties all neighbours of a node to its
    smallest one (the alternating large-star and small-star steps of Kiveris et
    al., 2014), so even long chains need few passes. The edges of a node with
    very many neighbours meet its smallest one in a join, which adaptive
    execution splits when it is skewed.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = settled(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        edges = settled(_small_star(_large_star(edges).distinct()).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
