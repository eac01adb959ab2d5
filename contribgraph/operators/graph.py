"""Graph construction: directed edges, transition shares, vertices, merges.

Edges are rows ``(src, dst, weight)``. Users and repositories share one id
space, so the graph need not be bipartite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(links: DataFrame, a: str = "email", b: str = "repo_name",
                     weight: str = "commits") -> DataFrame:
    """Two directed edges of equal weight per link, in one scan.

    Links with a null endpoint, or an empty ``a`` (email), are dropped.
    """
    kept = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a).cast("string") != ""))
    both = F.array(
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(weight).cast("bigint").alias("weight")),
        F.struct(F.col(b).alias("src"), F.col(a).alias("dst"), F.col(weight).cast("bigint").alias("weight")),
    )
    return kept.select(F.inline(both))


def split_negative(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantine)``: edges with a negative weight take no part."""
    return edges.where(F.col("weight") >= 0), edges.where(F.col("weight") < 0)


def sum_edges(edges: DataFrame) -> DataFrame:
    """One row per (src, dst) with the summed weight (repeats add up)."""
    return edges.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def out_weights(edges: DataFrame) -> DataFrame:
    """Total outgoing weight of every source."""
    return edges.groupBy("src").agg(F.sum("weight").cast("bigint").alias("total_weight"))


def transition_shares(edges: DataFrame) -> DataFrame:
    """Each summed edge's share of its source's out-weight; 0 when that is 0.

    Totals are a separate partial aggregation joined back on ``src`` instead of
    a window over ``src``: a window puts all of a hub's edges in one task,
    while the aggregation combines them map-side and adaptive execution can
    split a skewed join partition.
    """
    summed = sum_edges(edges)
    totals = out_weights(summed)
    return (summed.join(totals, "src")
            .select("src", "dst", "weight",
                    F.coalesce(F.try_divide(F.col("weight").cast("double"), F.col("total_weight")),
                               F.lit(0.0)).alias("share")))


def adjacency_maps(edges: DataFrame) -> DataFrame:
    """Per source: total out-weight and a neighbour -> share map.

    This is an output format only; ranking keeps edges as rows.
    """
    shares = transition_shares(edges)
    return (shares.groupBy(F.col("src").alias("id"))
            .agg(F.sum("weight").cast("bigint").alias("total_weight"),
                 F.map_from_entries(F.sort_array(F.collect_list(F.struct("dst", "share")))).alias("neighbours")))


def graph_vertices(edges: DataFrame, extra: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """Every distinct edge endpoint plus any extra node ids (isolated nodes)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if extra is not None:
        ends = ends.unionByName(extra.select(F.col(id_col).alias("id")))
    return ends.where(F.col("id").isNotNull()).distinct()


def restrict_to_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both vertices (semi-joins, no row growth)."""
    v = vertices.select(F.col("id"))
    return (edges.join(v.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(v.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def add_edges(nodes: DataFrame, edges: DataFrame, batch: DataFrame,
              directed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of edges into a graph: weights add, new endpoints appear.

    ``batch`` has ``src, dst`` and optionally ``weight`` (1 when missing or
    null). A two-way batch adds both directions. Returns ``(nodes, edges)``;
    new endpoints get null position and rank.
    """
    if "weight" not in batch.columns:
        batch = batch.withColumn("weight", F.lit(1).cast("bigint"))
    batch = (batch.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .select("src", "dst", F.coalesce(F.col("weight").cast("bigint"), F.lit(1).cast("bigint")).alias("weight")))
    if not directed:
        batch = batch.select(F.inline(F.array(
            F.struct("src", "dst", "weight"),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))))
    merged = sum_edges(edges.select("src", "dst", "weight").unionByName(batch))
    endpoints = graph_vertices(batch)
    new_nodes = (endpoints.join(nodes.select("id"), "id", "left_anti")
                 .select("id", F.lit(None).cast("double").alias("x"),
                         F.lit(None).cast("double").alias("y"),
                         F.lit(None).cast("double").alias("rank")))
    return nodes.unionByName(new_nodes), merged


def graph_diff(saved_edges: DataFrame, saved_ids: DataFrame,
               current_edges: DataFrame, current_ids: DataFrame) -> DataFrame:
    """How two graphs differ: added, removed and re-weighted edges; added and removed ids.

    Edges are compared after summing repeats. One full outer join per table;
    the two are tagged, unioned and counted in one aggregate. ``changed`` is
    true when any count is non-zero.
    """
    a = sum_edges(saved_edges).withColumnRenamed("weight", "w_saved")
    b = sum_edges(current_edges).withColumnRenamed("weight", "w_current")
    e = a.join(b, ["src", "dst"], "full_outer").select(
        F.lit("edge").alias("_kind"),
        F.col("w_saved").isNull().alias("_added"),
        F.col("w_current").isNull().alias("_removed"),
        (F.col("w_saved").isNotNull() & F.col("w_current").isNotNull()
         & (F.col("w_saved") != F.col("w_current"))).alias("_reweighted"))
    sa = saved_ids.select("id").distinct().withColumn("_s", F.lit(True))
    sb = current_ids.select("id").distinct().withColumn("_c", F.lit(True))
    n = sa.join(sb, "id", "full_outer").select(
        F.lit("node").alias("_kind"), F.col("_s").isNull().alias("_added"),
        F.col("_c").isNull().alias("_removed"), F.lit(False).alias("_reweighted"))
    is_edge, is_node = F.col("_kind") == "edge", F.col("_kind") == "node"
    both = e.unionByName(n).agg(
        F.count_if(is_edge & F.col("_added")).alias("edges_added"),
        F.count_if(is_edge & F.col("_removed")).alias("edges_removed"),
        F.count_if(is_edge & F.col("_reweighted")).alias("edges_reweighted"),
        F.count_if(is_node & F.col("_added")).alias("nodes_added"),
        F.count_if(is_node & F.col("_removed")).alias("nodes_removed"))
    return both.withColumn("changed", (F.col("edges_added") + F.col("edges_removed") + F.col("edges_reweighted")
                                       + F.col("nodes_added") + F.col("nodes_removed")) > 0)
