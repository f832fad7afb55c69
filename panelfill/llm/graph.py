"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.session import save_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around them: the larger ones of every node, or the smaller ones and itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(moved.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is named by its smallest node.

    Each step is written below ``folder``, so a lost executor repeats one
    step only.  A hub's edges are combined before they are shuffled, and
    stars settle in a few steps even when the graph has long chains.
    """
    now = save_table(edges.where("a != b").select("a", "b").distinct(), f"{folder}/step0")
    step, apart = 0, True
    while apart:
        step += 1
        now = save_table(_star(_star(now, True), False), f"{folder}/step{step}")
        # Done when every node points to one root and no root points anywhere.
        ends = now.select("a", F.lit(1).alias("out")).union(now.select("b", F.lit(0)).distinct())
        apart = not ends.groupBy("a").agg(F.sum("out").alias("out"), F.count("*").alias("n")).where("n > 1").isEmpty()
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(now.select("b", "b").distinct())
