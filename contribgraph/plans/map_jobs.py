"""Jobs over the saved community map: graph, ranks, layout, snapshots, restarts.

The saved map is three tables: ``graph_edges`` (directed weighted edges),
``map_nodes`` (positions and ranks, null until laid out) and ``map_runs``
(one row of settings and progress).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import graph as graph_ops
from contribgraph.operators import keyed
from contribgraph.operators import layout as layout_ops
from contribgraph.operators import rank as rank_ops
from contribgraph.operators.commits import contribution_links
from contribgraph.operators.tiles import zoom_tiles
from contribgraph.plans.rank_sql import fixed_steps_sql
from contribgraph.session import list_dir, new_work_dir, path_exists
from contribgraph.sources.snapshots import MapState, load_map, save_map
from contribgraph.sources.tables import project_commits, read_table


def load_saved_map(spark: SparkSession, tables_dir: str) -> MapState:
    """The saved map tables of a tables folder."""
    return MapState(read_table(spark, tables_dir, "map_nodes"),
                    read_table(spark, tables_dir, "graph_edges"),
                    read_table(spark, tables_dir, "map_runs"))


def run_settings(run: DataFrame) -> dict:
    """The single settings row as a dict (one small row reaches the driver)."""
    row = run.first()
    if row is None:
        return {"damping": rank_ops.DAMPING, "speed": 0.5, "iteration": 0,
                "rank_converged": False, "layout_converged": False}
    return row.asDict()


def transition_shares(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each summed edge's share of its source's out-weight; negative edges quarantined."""
    out_dir = out_dir or new_work_dir(spark, "shares")
    kept, negative = graph_ops.split_negative(read_table(spark, tables_dir, "graph_edges"))
    negative.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return graph_ops.transition_shares(kept)


TRANSITION_SHARES_SQL = """
WITH e AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM graph_edges WHERE weight >= 0 GROUP BY 1, 2),
t AS (SELECT src, sum(weight) AS total FROM e GROUP BY 1)
SELECT e.src, e.dst, e.weight, CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(e.weight AS DOUBLE) / t.total END AS share
FROM e JOIN t USING (src)
"""


def adjacency_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: total out-weight and a neighbour -> share map."""
    kept, _ = graph_ops.split_negative(read_table(spark, tables_dir, "graph_edges"))
    return graph_ops.adjacency_maps(kept)


ADJACENCY_MAPS_SQL = f"""
SELECT src AS id, CAST(sum(weight) AS BIGINT) AS total_weight, map_from_entries(list({{'k': dst, 'v': share}})) AS neighbours
FROM ({TRANSITION_SHARES_SQL}) GROUP BY src
"""


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge endpoint plus isolated nodes of the node table."""
    return graph_ops.graph_vertices(read_table(spark, tables_dir, "graph_edges"),
                                    read_table(spark, tables_dir, "map_nodes"))


GRAPH_VERTICES_SQL = """
SELECT src AS id FROM graph_edges UNION SELECT dst FROM graph_edges UNION SELECT id FROM map_nodes
"""


def pagerank_directed(spark: SparkSession, tables_dir: str, damping: float = rank_ops.DAMPING,
                      iterations: int = 20) -> DataFrame:
    """Rank the map graph as directed: rank flows along edges, sinks pass nothing on."""
    nodes = read_table(spark, tables_dir, "map_nodes")
    return rank_ops.pagerank(read_table(spark, tables_dir, "graph_edges"), iterations, damping,
                             vertices=nodes.select("id"))


PAGERANK_DIRECTED_SQL = fixed_steps_sql("SELECT src, dst, weight FROM graph_edges", 20,
                                        vertices_sql="SELECT id FROM map_nodes")


def pagerank_normalized(spark: SparkSession, tables_dir: str, threshold: float | None = None,
                        max_iterations: int | None = None) -> DataFrame:
    """Unweighted PageRank of the simple undirected graph, scaled to sum to 1.

    ``threshold`` defaults to 1e-6 times the vertex count.
    """
    edges = rank_ops.simple_undirected(read_table(spark, tables_dir, "graph_edges"))
    if threshold is None:
        n = graph_ops.graph_vertices(edges).count()
        threshold = 1e-6 * max(n, 1)
    run = rank_ops.run_pagerank(edges, max_iterations=max_iterations, threshold=threshold)
    return rank_ops.normalize(run.ranks)


def rank_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 distance between catalog weights and map ranks over shared ids."""
    repos = read_table(spark, tables_dir, "repo_catalog").select(F.col("repo_name").alias("id"),
                                                                 F.col("weight").alias("rank"))
    users = read_table(spark, tables_dir, "user_catalog").select(F.col("email").alias("id"),
                                                                 F.col("weight").alias("rank"))
    after = read_table(spark, tables_dir, "map_nodes").where(F.col("rank").isNotNull()).select("id", "rank")
    return rank_ops.rank_delta(repos.unionByName(users), after)


RANK_DELTA_SQL = """
WITH b AS (SELECT repo_name AS id, weight AS rank FROM repo_catalog UNION ALL SELECT email, weight FROM user_catalog),
a AS (SELECT id, rank FROM map_nodes WHERE rank IS NOT NULL)
SELECT count(*) AS n_shared, coalesce(sum(abs(a.rank - b.rank)), 0.0) AS delta FROM b JOIN a ON a.id = b.id
"""


def edge_weight_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-graph weight (email -> repo) of each link named in the feed; 0 when absent."""
    edges = graph_ops.sum_edges(read_table(spark, tables_dir, "graph_edges")).select(
        F.col("src").alias("email"), F.col("dst").alias("repo_name"), "weight")
    keys = (read_table(spark, tables_dir, "catalog_changes")
            .where((F.col("entity") == "link") & F.col("email").isNotNull() & F.col("repo_name").isNotNull()))
    return keyed.lookup_rows(edges, keys, ["email", "repo_name"], defaults={"weight": 0})


EDGE_WEIGHT_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT email, repo_name FROM catalog_changes
           WHERE entity = 'link' AND email IS NOT NULL AND repo_name IS NOT NULL)
SELECT k.email, k.repo_name, CAST(coalesce(sum(e.weight), 0) AS BIGINT) AS weight
FROM k LEFT JOIN graph_edges e ON e.src = k.email AND e.dst = k.repo_name GROUP BY 1, 2
"""


def node_position_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved position and rank of every edge source; nulls for unsaved nodes."""
    nodes = read_table(spark, tables_dir, "map_nodes")
    keys = read_table(spark, tables_dir, "graph_edges").select(F.col("src").alias("id"))
    return keyed.lookup_rows(nodes, keys, "id", defaults={})


NODE_POSITION_LOOKUP_SQL = """
SELECT k.id, n.x, n.y, n.rank FROM (SELECT DISTINCT src AS id FROM graph_edges) k LEFT JOIN map_nodes n ON n.id = k.id
"""


def link_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link ``add`` changes of the feed as edges ``email -> repo_name`` (each change once)."""
    return (read_table(spark, tables_dir, "catalog_changes")
            .where((F.col("entity") == "link") & (F.col("op") == "add")
                   & F.col("email").isNotNull() & F.col("repo_name").isNotNull())
            .dropDuplicates(["change_id"])
            .select(F.col("email").alias("src"), F.col("repo_name").alias("dst"), F.col("commits").alias("weight")))


def merged_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the map graph with the feed's link additions merged in."""
    saved = load_saved_map(spark, tables_dir)
    return graph_ops.add_edges(saved.nodes, saved.edges, link_additions(spark, tables_dir), directed=False)


def graph_add_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge feed link additions into the map graph as two-way edges; add unplaced endpoints.

    Writes the merged edges, the node table and a run row marked as changed
    (both phases not converged), and returns the merged edges.
    """
    out_dir = out_dir or new_work_dir(spark, "graph-add")
    nodes, edges = merged_graph(spark, tables_dir)
    run = read_table(spark, tables_dir, "map_runs").select(
        "damping", "speed", "iteration", F.lit(False).alias("rank_converged"),
        F.lit(False).alias("layout_converged"))
    save_map(MapState(nodes, edges, run), f"{out_dir}/map")
    return load_map(spark, f"{out_dir}/map").edges


GRAPH_ADD_EDGES_SQL = """
WITH b AS (SELECT DISTINCT ON (change_id) email, repo_name, coalesce(commits, 1) AS w FROM catalog_changes
           WHERE entity = 'link' AND op = 'add' AND email IS NOT NULL AND repo_name IS NOT NULL)
SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM (
  SELECT src, dst, weight FROM graph_edges
  UNION ALL SELECT email, repo_name, w FROM b
  UNION ALL SELECT repo_name, email, w FROM b) GROUP BY 1, 2
"""


def map_graph_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the saved map still matches the graph after the feed's link additions."""
    saved = load_saved_map(spark, tables_dir)
    nodes, edges = merged_graph(spark, tables_dir)
    return graph_ops.graph_diff(saved.edges, saved.nodes.select("id"), edges, nodes.select("id"))


MAP_GRAPH_CHANGED_SQL = f"""
WITH s AS (SELECT src, dst, sum(weight) AS w FROM graph_edges GROUP BY 1, 2),
c AS ({GRAPH_ADD_EDGES_SQL}),
b AS (SELECT DISTINCT email, repo_name FROM catalog_changes
      WHERE entity = 'link' AND op = 'add' AND email IS NOT NULL AND repo_name IS NOT NULL),
sn AS (SELECT DISTINCT id FROM map_nodes),
cn AS (SELECT id FROM sn UNION SELECT email FROM b UNION SELECT repo_name FROM b),
ec AS (SELECT
  (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = c.src AND s.dst = c.dst)) AS edges_added,
  (SELECT count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE s.src = c.src AND s.dst = c.dst)) AS edges_removed,
  (SELECT count(*) FROM s JOIN c ON s.src = c.src AND s.dst = c.dst WHERE s.w <> c.weight) AS edges_reweighted,
  (SELECT count(*) FROM cn WHERE id NOT IN (SELECT id FROM sn)) AS nodes_added,
  (SELECT count(*) FROM sn WHERE id NOT IN (SELECT id FROM cn)) AS nodes_removed)
SELECT *, (edges_added + edges_removed + edges_reweighted + nodes_added + nodes_removed) > 0 AS changed FROM ec
"""


def seed_positions(spark: SparkSession, tables_dir: str, seed: int = 42,
                   extent: float | None = None) -> DataFrame:
    """Rank 1 and a seeded random position for every vertex of the map graph."""
    vertices = graph_ops.graph_vertices(read_table(spark, tables_dir, "graph_edges"),
                                        read_table(spark, tables_dir, "map_nodes"))
    return layout_ops.seed_positions(vertices, seed, extent)


def link_attraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulls of placed nodes toward linked neighbours beyond the target distance."""
    return layout_ops.link_attraction(read_table(spark, tables_dir, "map_nodes"),
                                      read_table(spark, tables_dir, "graph_edges"))


_PLACED_SQL = "SELECT id, x, y, rank FROM map_nodes WHERE x IS NOT NULL AND y IS NOT NULL AND rank IS NOT NULL"

LINK_ATTRACTION_SQL = f"""
WITH p AS ({_PLACED_SQL}),
e AS (SELECT src, dst FROM graph_edges GROUP BY 1, 2 HAVING sum(weight) > 0 AND src <> dst),
j AS (SELECT e.src, i.x AS xi, i.y AS yi, k.x AS xj, k.y AS yj, greatest(i.rank, k.rank) AS big_r, least(i.rank, k.rank) AS small_r,
             sqrt((k.x - i.x) * (k.x - i.x) + (k.y - i.y) * (k.y - i.y)) AS d
      FROM e JOIN p i ON i.id = e.src JOIN p k ON k.id = e.dst)
SELECT src AS id, sum(least(small_r, abs(d - (big_r + 2 * small_r)) / 2) * (xj - xi) / d) AS fx,
       sum(least(small_r, abs(d - (big_r + 2 * small_r)) / 2) * (yj - yi) / d) AS fy, count(*) AS n
FROM j WHERE d > big_r + 2 * small_r AND d > 0 GROUP BY src
"""


def overlap_repulsion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes between every pair of placed nodes closer than their target distance."""
    return layout_ops.overlap_repulsion(read_table(spark, tables_dir, "map_nodes"))


OVERLAP_REPULSION_SQL = f"""
WITH p AS ({_PLACED_SQL}),
pr AS (SELECT a.id AS a, b.id AS b, a.x AS xa, a.y AS ya, b.x AS xb, b.y AS yb,
              greatest(a.rank, b.rank) AS big_r, least(a.rank, b.rank) AS small_r,
              sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) AS d
       FROM p a JOIN p b ON a.id < b.id),
c AS (SELECT *, least(small_r, (big_r + 2 * small_r - d) / 2) AS f,
             CASE WHEN d = 0 THEN 1.0 ELSE (xb - xa) / d END AS ux,
             CASE WHEN d = 0 THEN 0.0 ELSE (yb - ya) / d END AS uy
      FROM pr WHERE d < big_r + 2 * small_r),
pushes AS (SELECT a AS id, -f * ux AS fx, -f * uy AS fy FROM c UNION ALL SELECT b, f * ux, f * uy FROM c)
SELECT id, sum(fx) AS fx, sum(fy) AS fy, count(*) AS n FROM pushes GROUP BY id
"""


def layout_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One layout step of all placed nodes from the old positions (speed from the run row)."""
    saved = load_saved_map(spark, tables_dir)
    speed = run_settings(saved.run)["speed"]
    return layout_ops.layout_step(saved.nodes, saved.edges, speed)


LAYOUT_STEP_SQL = f"""
WITH a AS ({LINK_ATTRACTION_SQL}), b AS ({OVERLAP_REPULSION_SQL}),
s AS (SELECT (SELECT speed FROM map_runs) AS speed)
SELECT n.id,
  CASE WHEN n.x IS NULL OR n.y IS NULL OR n.rank IS NULL THEN n.x ELSE n.x + s.speed * (
    CASE WHEN a.n > 0 THEN (coalesce(a.fx, 0) + coalesce(b.fx, 0)) / a.n ELSE 0 END +
    CASE WHEN b.n > 0 THEN (coalesce(a.fx, 0) + coalesce(b.fx, 0)) / b.n ELSE 0 END) END AS x,
  CASE WHEN n.x IS NULL OR n.y IS NULL OR n.rank IS NULL THEN n.y ELSE n.y + s.speed * (
    CASE WHEN a.n > 0 THEN (coalesce(a.fy, 0) + coalesce(b.fy, 0)) / a.n ELSE 0 END +
    CASE WHEN b.n > 0 THEN (coalesce(a.fy, 0) + coalesce(b.fy, 0)) / b.n ELSE 0 END) END AS y,
  n.rank
FROM map_nodes n CROSS JOIN s LEFT JOIN a ON a.id = n.id LEFT JOIN b ON b.id = n.id
"""


def layout_settled(spark: SparkSession, tables_dir: str, error: float = 100.0) -> DataFrame:
    """Nodes still moving after one layout step, and whether the layout settled."""
    saved = load_saved_map(spark, tables_dir)
    speed = run_settings(saved.run)["speed"]
    after = layout_ops.layout_step(saved.nodes, saved.edges, speed)
    return layout_ops.layout_settled(saved.nodes, after, error)


LAYOUT_SETTLED_SQL = f"""
WITH after AS ({LAYOUT_STEP_SQL}), m AS (
  SELECT count(*) FILTER (WHERE abs(a.x - b.x) >= b.rank / 100.0 OR abs(a.y - b.y) >= b.rank / 100.0) AS n_moving
  FROM map_nodes b JOIN after a ON a.id = b.id
  WHERE b.x IS NOT NULL AND b.y IS NOT NULL AND b.rank IS NOT NULL AND a.x IS NOT NULL AND a.y IS NOT NULL)
SELECT n_moving, n_moving = 0 AS settled FROM m
"""


def layout_three_steps(spark: SparkSession, tables_dir: str, steps: int = 3,
                       out_dir: str | None = None) -> DataFrame:
    """Three layout steps in a row with ranks held fixed.

    Each step is written to the shared folder before the next one reads it,
    so every step plans from a short lineage.
    """
    out_dir = out_dir or new_work_dir(spark, "layout-steps")
    saved = load_saved_map(spark, tables_dir)
    speed = run_settings(saved.run)["speed"]
    nodes = saved.nodes
    for k in range(1, steps + 1):
        path = f"{out_dir}/step={k}"
        layout_ops.layout_step(nodes, saved.edges, speed).write.mode("errorifexists").parquet(path)
        nodes = spark.read.schema(schemas.NODES).parquet(path)
    return nodes


def map_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles, label sizes and a padded viewport for drawing the map."""
    return layout_ops.map_marks(read_table(spark, tables_dir, "map_nodes"))


MAP_MARKS_SQL = f"""
WITH p AS ({_PLACED_SQL}),
b AS (SELECT count(*) AS n, max(rank) AS rmax, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p)
SELECT id, x, y, rank AS radius, rank * 150.0 / n AS font_size, x0 - rmax AS x_min, x1 + rmax AS x_max,
       y0 - rmax AS y_min, y1 + rmax AS y_max FROM p CROSS JOIN b
"""


#: Side of the blocks of tiles that share a folder. A folder for each tile would leave millions of small files.
TILE_BLOCK = 8


def map_zoom_tiles(spark: SparkSession, tables_dir: str, max_zoom: int = 6, out_dir: str | None = None) -> DataFrame:
    """The saved map cut into tiles for each zoom level, stored so that :func:`read_tile` reads one alone.

    Neighbouring tiles share a folder and are sorted in it. A crowded block of
    tiles is shared by several tasks.
    """
    out_dir = out_dir or new_work_dir(spark, "map-tiles")
    tiles = zoom_tiles(map_marks(spark, tables_dir), max_zoom)
    block = ["zoom", "block_x", "block_y"]
    placed_tiles = tiles.select("*", *[F.floor(F.col(f"tile_{c}") / TILE_BLOCK).cast("int").alias(f"block_{c}") for c in "xy"])
    (placed_tiles.hint("rebalance", *block).sortWithinPartitions(*block, "tile_x", "tile_y")
     .write.mode("errorifexists").partitionBy(*block).parquet(f"{out_dir}/tiles"))
    return spark.read.schema(placed_tiles.schema).parquet(f"{out_dir}/tiles").select(*tiles.columns)


def read_tile(spark: SparkSession, out_dir: str, zoom: int, tile_x: int, tile_y: int) -> DataFrame:
    """The circles of one tile of :func:`map_zoom_tiles`; only its block's folder is opened."""
    folder = f"{out_dir}/tiles/zoom={zoom}/block_x={tile_x // TILE_BLOCK}/block_y={tile_y // TILE_BLOCK}"
    schema = "tile_x int, tile_y int, id string, x double, y double, radius double, font_size double"
    rows = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    return rows.where((F.col("tile_x") == tile_x) & (F.col("tile_y") == tile_y)).drop("tile_x", "tile_y")


MAP_ZOOM_TILES_SQL = f"""
WITH m AS ({MAP_MARKS_SQL}),
z AS (SELECT CAST(zoom AS INTEGER) AS zoom, CAST(2 ** zoom AS INTEGER) AS n FROM range(7) r(zoom)),
t AS (SELECT zoom, n, CAST(tx AS INTEGER) AS tile_x, CAST(ty AS INTEGER) AS tile_y FROM z, range(64) a(tx), range(64) b(ty) WHERE tx < n AND ty < n),
c AS (SELECT m.*, t.*, greatest(x_max - x_min, y_max - y_min) / n AS side FROM m, t)
SELECT zoom, tile_x, tile_y, id, x, y, radius, font_size FROM c
WHERE (radius >= side / 512 OR zoom = 6)
  AND sqrt(pow(greatest(x_min + tile_x * side - x, x - x_min - (tile_x + 1) * side, 0), 2)
         + pow(greatest(y_min + tile_y * side - y, y - y_min - (tile_y + 1) * side, 0), 2)) < radius
"""


def map_snapshot_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save nodes, edges and the run row, and load them back; returns the nodes."""
    out_dir = out_dir or new_work_dir(spark, "map-snapshot")
    save_map(load_saved_map(spark, tables_dir), f"{out_dir}/map")
    loaded = load_map(spark, f"{out_dir}/map")
    if loaded.run.schema != schemas.RUNS or loaded.edges.schema != schemas.EDGES:
        raise AssertionError("a loaded map must keep its fixed schemas")
    return loaded.nodes


MAP_SNAPSHOT_ROUNDTRIP_SQL = "SELECT id, x, y, rank FROM map_nodes"


def map_graph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Non-negative edges between vertices, repeats summed."""
    kept, _ = graph_ops.split_negative(edges.select("src", "dst", "weight"))
    return graph_ops.sum_edges(graph_ops.restrict_to_vertices(kept, vertices))


def map_rank_phase(spark: SparkSession, tables_dir: str, rank_error: float = 1.0,
                   max_iterations: int = 2000, out_dir: str | None = None) -> DataFrame:
    """Rank phase only: rank the map graph from its stored ranks until it settles.

    Writes the run row with the new iteration count and convergence flag.
    """
    if not rank_error > 0:
        raise ValueError("rank_error must be > 0")
    out_dir = out_dir or new_work_dir(spark, "rank-phase")
    saved = load_saved_map(spark, tables_dir)
    settings = run_settings(saved.run)
    vertices = saved.nodes.select("id")
    run = rank_ops.run_pagerank(saved.edges, damping=settings["damping"], vertices=vertices,
                                initial=saved.nodes.select("id", "rank"), max_iterations=max_iterations,
                                threshold=rank_error, state_dir=f"{out_dir}/state")
    run_row = spark.createDataFrame(
        [(float(settings["damping"]), float(settings["speed"]), int(settings["iteration"]) + run.iterations,
          bool(run.converged), bool(settings["layout_converged"]))], schemas.RUNS)
    run_row.write.mode("errorifexists").parquet(f"{out_dir}/run")
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"),
                            F.lit(bool(run.converged)).alias("converged"))


def placed_shares(edges: DataFrame, placed: DataFrame, persist: bool = False) -> rank_ops.SaltedShares:
    """Rank-step shares of the map graph restricted to ``placed`` nodes (``id``)."""
    g = map_graph(edges, placed)
    n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rank_ops.salt_shares(rank_ops.extend_shares(graph_ops.transition_shares(g), placed.select("id")),
                                n_parts, persist)


def one_round(nodes: DataFrame, edges: DataFrame, damping: float, speed: float,
              rank_phase: bool = True, layout_phase: bool = True,
              shares: rank_ops.SaltedShares | None = None) -> DataFrame:
    """One round over placed nodes: a rank step from the stored ranks, then a layout step.

    Returns ``id, x, y, rank, rank_change`` with the old positions moved by
    the new ranks' forces. ``shares`` are the placed graph's rank shares when
    the caller keeps them across rounds.
    """
    p = layout_ops.placed(nodes).select("id", "x", "y", "rank")
    if rank_phase:
        shares = shares or placed_shares(edges, p)
        ranked = rank_ops.rank_step(shares, p.select("id", "rank"), damping)
        p = (p.drop("rank").join(ranked.select("id", "rank", F.col("change").alias("rank_change")), "id"))
    else:
        p = p.withColumn("rank_change", F.lit(0.0))
    if layout_phase:
        moved = layout_ops.layout_step(p.select("id", "x", "y", "rank"), edges, speed)
        p = moved.join(p.select("id", "rank_change"), "id")
    return p.select("id", "x", "y", "rank", "rank_change")


def map_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of the map job over the placed nodes (damping and speed from the run row)."""
    saved = load_saved_map(spark, tables_dir)
    settings = run_settings(saved.run)
    return one_round(saved.nodes, saved.edges, settings["damping"], settings["speed"]).drop("rank_change")


def stabilize_map(edges: DataFrame, nodes: DataFrame | None = None, rank_error: float = 1.0,
                  layout_error: float = 100.0, rank: bool = True, layout: bool = True,
                  damping: float = rank_ops.DAMPING, speed: float = 0.5, max_iterations: int = 2000,
                  seed: int = 42, start_iteration: int = 0, state_dir: str | None = None) -> tuple[MapState, DataFrame]:
    """Alternate rank and layout steps until both settle or the round cap.

    Vertices are the given nodes, or else all edge endpoints; edges with another
    end play no part. Nodes without a saved position or rank start from seeded
    positions and rank 1. Each round
    takes one rank step and then one layout step with the new ranks; a phase
    that converges stops for good and a disabled phase counts as done. Each
    round writes the nodes to the shared folder, with their rank change and
    whether they moved; a restarted run reads there which phases had settled.
    Returns the final state and the frames (``iteration, id, x, y, rank``) of
    all rounds.
    """
    spark = edges.sparkSession
    state_dir = state_dir or new_work_dir(spark, "map")
    run_id = uuid.uuid4().hex[:12]
    vertices = graph_ops.graph_vertices(edges) if nodes is None else nodes.select("id")
    seeded = layout_ops.seed_positions(vertices, seed)
    if nodes is None:
        start = seeded
    else:
        saved = nodes.select("id", F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("rank").alias("_r"))
        unplaced = F.col("_x").isNull() | F.col("_y").isNull()
        start = (seeded.join(saved, "id", "left")
                 .select("id",
                         F.when(unplaced, F.col("x")).otherwise(F.col("_x")).alias("x"),
                         F.when(unplaced, F.col("y")).otherwise(F.col("_y")).alias("y"),
                         F.coalesce(F.col("_r"), F.lit(1.0)).alias("rank")))
    graph = map_graph(edges, vertices)
    done = _completed_rounds(spark, state_dir)
    if not done:
        path = f"{state_dir}/frames/iteration={start_iteration}/run={run_id}"
        (start.select(F.lit(start_iteration).alias("iteration"), "id", "x", "y", "rank",
                      F.lit(None).cast("double").alias("rank_change"), F.lit(None).cast("boolean").alias("moving"))
         .write.parquet(path))
        done[start_iteration] = path
    k = max(done)
    rank_done, layout_done = not rank, not layout
    rounds = [path for i, path in done.items() if i > start_iteration]
    if rounds:
        ranks_settled, layout_settled = _settled_phases(spark.read.parquet(*rounds), rank_error)
        rank_done, layout_done = rank_done or ranks_settled, layout_done or layout_settled
    current = spark.read.parquet(done[k]).select("id", "x", "y", "rank")
    # Every vertex is placed from the start, so the rank shares stay the same across rounds.
    shares = placed_shares(graph, current, persist=True) if rank else None
    while not (rank_done and layout_done) and k - start_iteration < max_iterations:
        step = one_round(current, graph, damping, speed, not rank_done, not layout_done, shares)
        moving = layout_ops.moving_flag(F.col("_x0"), F.col("_y0"), F.col("x"), F.col("y"), F.col("rank"),
                                        layout_error)
        step = (step.join(current.select("id", F.col("x").alias("_x0"), F.col("y").alias("_y0")), "id")
                .withColumn("moving", moving))
        path = f"{state_dir}/frames/iteration={k + 1}/run={run_id}"
        step.select(F.lit(k + 1).alias("iteration"), "id", "x", "y", "rank", "rank_change", "moving").write.parquet(path)
        k += 1
        done[k] = path
        ranks_settled, layout_settled = _settled_phases(spark.read.parquet(path), rank_error)
        rank_done, layout_done = rank_done or ranks_settled, layout_done or layout_settled
        current = spark.read.parquet(path).select("id", "x", "y", "rank")
    if shares is not None:
        shares.shares.unpersist()
        shares.hot.unpersist()
    run = spark.createDataFrame([(float(damping), float(speed), int(k), bool(rank_done and rank),
                                  bool(layout_done and layout))], schemas.RUNS)
    frames = spark.read.parquet(*[done[i] for i in sorted(done)]).select(
        F.col("iteration").cast("int"), "id", "x", "y", "rank")
    # The edges as given, so that a later run can tell whether its graph is the same.
    return MapState(current, graph_ops.sum_edges(edges), run), frames


def _settled_phases(rounds: DataFrame, rank_error: float) -> tuple[bool, bool]:
    """Whether the ranks, and the layout, settled in any of the written rounds."""
    figures = rounds.groupBy("iteration").agg(F.coalesce(F.sum("rank_change"), F.lit(0.0)).alias("change"),
                                              F.count_if("moving").alias("moving"))
    found = figures.agg(F.min("change").alias("change"), F.min("moving").alias("moving")).first()
    # Without any node there is no row, and nothing left to settle.
    return found["change"] is None or found["change"] < rank_error, not found["moving"]


def _completed_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    done: dict[int, str] = {}
    base = f"{state_dir}/frames"
    for name in list_dir(spark, base):
        if not name.startswith("iteration="):
            continue
        k = int(name.split("=", 1)[1])
        for run in sorted(list_dir(spark, f"{base}/{name}")):
            if path_exists(spark, f"{base}/{name}/{run}/_SUCCESS"):
                done[k] = f"{base}/{name}/{run}"
                break
    return done


def _stabilized(spark: SparkSession, tables_dir: str, out_dir: str, max_iterations: int) -> DataFrame:
    """Stabilize the saved map, save the result under ``out_dir/map``, and return the frames of all rounds."""
    saved = load_saved_map(spark, tables_dir)
    settings = run_settings(saved.run)
    state, frames = stabilize_map(saved.edges, saved.nodes, damping=settings["damping"], speed=settings["speed"],
                                  max_iterations=max_iterations, start_iteration=int(settings["iteration"]),
                                  state_dir=f"{out_dir}/state")
    save_map(state, f"{out_dir}/map")
    return frames


def _marks_of_saved(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write what a renderer needs for the map under ``out_dir/map`` beside it, and read it back."""
    layout_ops.map_marks(load_map(spark, f"{out_dir}/map").nodes).write.mode("errorifexists").parquet(f"{out_dir}/marks")
    return spark.read.parquet(f"{out_dir}/marks")


def map_stabilize(spark: SparkSession, tables_dir: str, max_iterations: int = 2000,
                  out_dir: str | None = None) -> DataFrame:
    """Whole map job: alternate rank and layout steps from the saved map, then save it."""
    out_dir = out_dir or new_work_dir(spark, "map-stabilize")
    _stabilized(spark, tables_dir, out_dir, max_iterations)
    return load_map(spark, f"{out_dir}/map").nodes


def stabilized_map_marks(spark: SparkSession, tables_dir: str, max_iterations: int = 2000,
                         out_dir: str | None = None) -> DataFrame:
    """Whole drawing job: stabilize the saved map, save it, and give the marks that draw exactly that map."""
    out_dir = out_dir or new_work_dir(spark, "map-marks")
    _stabilized(spark, tables_dir, out_dir, max_iterations)
    return _marks_of_saved(spark, out_dir)


def map_frames(spark: SparkSession, tables_dir: str, max_iterations: int = 2000, out_dir: str | None = None) -> DataFrame:
    """Whole animation job: the marks of the map before every round of its stabilization.

    Frame 0 is the start, frame i the map after i rounds of this run. Frames are
    written in folders by ``iteration``, so each can be read alone; the final map
    is saved beside them. Each frame has its own viewport.
    """
    out_dir = out_dir or new_work_dir(spark, "map-frames")
    rounds = _stabilized(spark, tables_dir, out_dir, max_iterations)
    first, last = rounds.agg(F.min("iteration"), F.max("iteration")).first()
    frames = rounds.where(F.col("iteration") < last).withColumn("iteration", F.col("iteration") - F.lit(first))
    # One row per frame, so at most as many as rounds.
    boxes = frames.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n"), *[(f(axis) + sign * F.max("rank")).alias(f"{axis}_{name}")
                                        for axis in ("x", "y") for f, sign, name in ((F.min, -1, "min"), (F.max, 1, "max"))])
    marks = frames.join(F.broadcast(boxes), "iteration").select(
        "iteration", "id", "x", "y", F.col("rank").alias("radius"), (F.col("rank") * 150.0 / F.col("n")).alias("font_size"),
        "x_min", "x_max", "y_min", "y_max")
    marks.write.mode("errorifexists").partitionBy("iteration").parquet(f"{out_dir}/frames")
    return spark.read.parquet(f"{out_dir}/frames").select(*marks.columns)


def community_map_from_commits(spark: SparkSession, tables_dir: str, max_iterations: int = 2000, seed: int = 42,
                               out_dir: str | None = None) -> DataFrame:
    """Whole map job: lay out all contributors and repositories of the commit log from seeded positions."""
    out_dir = out_dir or new_work_dir(spark, "community-map")
    edges = graph_ops.undirected_edges(contribution_links(project_commits(read_table(spark, tables_dir, "commit_log"))))
    state, _ = stabilize_map(edges, max_iterations=max_iterations, seed=seed, state_dir=f"{out_dir}/state")
    save_map(state, f"{out_dir}/map")
    return _marks_of_saved(spark, out_dir)


def resume_map(state: MapState, edges: DataFrame, nodes: DataFrame, state_dir: str,
               **options) -> tuple[MapState, DataFrame, bool]:
    """Continue a saved map if its graph is unchanged, else restart it fresh.

    The graph counts as changed when an edge was added, removed or
    re-weighted, or a node id was added or removed. Either way both phases
    run again and the iteration count carries on. Returns the new state, its
    frames and whether the saved map was reused.
    """
    diff = graph_ops.graph_diff(state.edges, graph_ops.graph_vertices(state.edges, state.nodes),
                                edges, graph_ops.graph_vertices(edges, nodes)).first()
    settings = run_settings(state.run)
    reuse = not diff["changed"]
    start_nodes = state.nodes if reuse else nodes.select("id", F.lit(None).cast("double").alias("x"),
                                                           F.lit(None).cast("double").alias("y"),
                                                           F.lit(None).cast("double").alias("rank"))
    new_state, frames = stabilize_map(edges, start_nodes, damping=settings["damping"], speed=settings["speed"],
                                      start_iteration=int(settings["iteration"]), state_dir=state_dir, **options)
    return new_state, frames, reuse


def map_resume(spark: SparkSession, tables_dir: str, max_iterations: int = 2000,
               out_dir: str | None = None) -> DataFrame:
    """Whole update job: add the feed's links, then continue or restart the saved map, and save it.

    Every row tells whether the map was ``restarted`` and its ``iteration``.
    """
    out_dir = out_dir or new_work_dir(spark, "map-resume")
    saved = load_saved_map(spark, tables_dir)
    nodes, edges = merged_graph(spark, tables_dir)
    state, _, reused = resume_map(saved, edges, nodes, f"{out_dir}/state", max_iterations=max_iterations)
    save_map(state, f"{out_dir}/map")
    done = load_map(spark, f"{out_dir}/map")
    return done.nodes.select("id", "x", "y", "rank", F.lit(not reused).alias("restarted"),
                             F.lit(run_settings(done.run)["iteration"]).cast("int").alias("iteration"))
