"""Connected components of a large edge list, by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contribgraph.llm.working_tables import saved


def _lower_neighbours(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours onto its smallest one (or onto itself, if it is smaller)."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _join_roots(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of every node, and the node, onto the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(lowest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``); a component's name is its smallest id.

    Both steps keep components as they are and shorten paths, until each node
    hangs on the smallest one: about log(longest path) turns. Each turn's edges
    are written to the shared folder. Loops, repeats and either direction of an
    edge are fine; without edges the result is empty.
    """
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 16))).first())
    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "component-edges")
    before = state(current)
    while before[0]:
        current = saved(_join_roots(_lower_neighbours(current)).distinct(), "component-edges")
        after = state(current)
        if after == before:
            break
        before = after
    own = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(own)
