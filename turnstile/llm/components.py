"""Connected components of a graph held as a DataFrame of edges.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every
node points at the smallest id of its component. Each step takes minima, which
Spark combines before the shuffle, and joins them back, so a node with very
many neighbours needs no task that holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import stored_with


def _large_star(edges: DataFrame) -> DataFrame:
    """Neighbours larger than a node point at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.join(smallest, "high").filter(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("root").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = (edges.join(smallest, "high").filter(F.col("low") != F.col("root"))
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return smallest.withColumnRenamed("root", "low").unionByName(moved)


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """One row per node of ``edges``: node and component, its smallest node id.

    Edges have no direction; repeated edges, loops and NULL ends do no harm.
    A node without an edge to another node is absent.
    """
    current = (edges.filter(F.col(first) != F.col(second))
               .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct())
    measures = {"edges": F.count(F.lit(1)), "sum": F.bit_xor(F.xxhash64("high", "low"))}
    current, state = stored_with(current, "component-edges", **measures)
    while state["edges"]:
        step = _small_star(_large_star(current)).distinct()
        current, reached = stored_with(step, "component-edges", **measures)
        if reached == state:
            break
        state = reached
    roots = current.select(F.col("low").alias("node")).distinct()
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
