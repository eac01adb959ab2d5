"""Force layout of the map as joins and aggregations over node and edge tables.

Nodes are circles whose radius is their rank. For nodes i and j at distance
``x``, with ``R`` the larger rank and ``r`` the smaller:

    target    = R + 2r
    force     = min(r, |x - target| / 2)
    unit      = (P_j - P_i) / x
    pull on i = +force * unit   if x > target and there is an edge i -> j
    push on i = -force * unit   if x < target, linked or not
    S         = sum of pulls + sum of pushes (one pooled sum)
    move      = speed * (S / n_pulls + S / n_pushes), a term left out when its count is 0

Repulsion has finite range (``target <= 3R``), so the close pairs are found
exactly with an equi-join on grid cells sized per rank class instead of
comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contribgraph.functions.draws import uniform
from contribgraph.operators.graph import sum_edges
from contribgraph.operators.reports import global_positions

# Level given to nodes whose rank is not positive; below every real level.
_LOWEST_LEVEL = -1100


def placed(nodes: DataFrame) -> DataFrame:
    """Nodes with a position and a rank."""
    return nodes.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("rank").isNotNull())


def seed_positions(vertices: DataFrame, seed: int = 42, extent: float | None = None) -> DataFrame:
    """Rank 1 and a uniform position in [-extent/2, extent/2) on both axes.

    ``extent`` defaults to the vertex count (one number counted on the
    cluster). Draws hash the seed, the axis and the id, so they do not depend
    on partitioning.
    """
    v = vertices.select("id").distinct()
    if extent is None:
        extent = float(v.count())
    v = v.withColumn("_extent", F.lit(float(extent)))
    return v.select(
        "id",
        ((uniform(seed, "x", F.col("id")) - F.lit(0.5)) * F.col("_extent")).alias("x"),
        ((uniform(seed, "y", F.col("id")) - F.lit(0.5)) * F.col("_extent")).alias("y"),
        F.lit(1.0).alias("rank"))


def layout_edges(edges: DataFrame) -> DataFrame:
    """Edges that pull: summed per pair, positive, not self-loops."""
    return sum_edges(edges).where((F.col("weight") > 0) & (F.col("src") != F.col("dst")))


def link_attraction(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Summed pull and pull count per node: ``(id, fx, fy, n)``.

    Each positive edge i -> j between placed nodes pulls i toward j when the
    two are farther apart than their target distance.
    """
    p = placed(nodes).select("id", "x", "y", "rank")
    i = p.select(F.col("id").alias("src"), F.col("x").alias("xi"), F.col("y").alias("yi"), F.col("rank").alias("ri"))
    j = p.select(F.col("id").alias("dst"), F.col("x").alias("xj"), F.col("y").alias("yj"), F.col("rank").alias("rj"))
    e = layout_edges(edges).select("src", "dst").join(i, "src").join(j, "dst")
    dx = F.col("xj") - F.col("xi")
    dy = F.col("yj") - F.col("yi")
    e = e.withColumn("_d", F.sqrt(dx * dx + dy * dy))
    big = F.greatest("ri", "rj")
    small = F.least("ri", "rj")
    target = big + F.lit(2.0) * small
    force = F.least(small, F.abs(F.col("_d") - target) / F.lit(2.0))
    pulls = e.where((F.col("_d") > target) & (F.col("_d") > 0)).select(
        F.col("src").alias("id"),
        (force * dx / F.col("_d")).alias("fx"),
        (force * dy / F.col("_d")).alias("fy"))
    return pulls.groupBy("id").agg(F.sum("fx").alias("fx"), F.sum("fy").alias("fy"),
                                   F.count(F.lit(1)).alias("n"))


def _level(rank: F.Column) -> F.Column:
    """Grid level of a node: cells of width 2^level cover its repulsion range 3 * rank."""
    return F.when(rank > 0, F.ceil(F.log2(F.lit(3.0) * rank)).cast("int")).otherwise(F.lit(_LOWEST_LEVEL))


def _cell(coord: F.Column, level: F.Column) -> F.Column:
    return F.floor(coord / F.pow(F.lit(2.0), level)).cast("bigint")


def close_pairs(nodes: DataFrame, levels: list[int]) -> DataFrame:
    """Every unordered pair of placed nodes closer than its target distance.

    A row of ``nodes`` can stand for ``n`` equal ones. Returns one row per pair
    with the larger node (by rank, then id) as ``a``. Each node with a positive
    rank emits the 3x3 block of cells around it at its own level; each node emits
    its one cell at every occupied level at or above its own. A pair within range
    always shares a cell at the larger node's level, so the equi-join on
    ``(level, cx, cy)`` finds every close pair exactly once. ``levels`` are the
    occupied ones, a short list bounded by the exponent range of a double (at
    most about 2,100 values), inlined as a literal array.
    """
    p = placed(nodes).select("id", "x", "y", "rank", "n").withColumn("level", _level(F.col("rank")))
    occupied = F.array(*[F.lit(level) for level in sorted(levels)]) if levels else F.array().cast("array<int>")
    offsets = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    big = (p.where(F.col("rank") > 0)
           .select(F.col("id").alias("a"), F.col("x").alias("xa"), F.col("y").alias("ya"),
                   F.col("rank").alias("ra"), F.col("n").alias("na"), F.col("level").alias("at"),
                   F.explode(offsets).alias("ox"), F.col("x").alias("_x"), F.col("y").alias("_y"))
           .select("*", F.explode(offsets).alias("oy"))
           .select("a", "xa", "ya", "ra", "na", "at",
                   (_cell(F.col("_x"), F.col("at")) + F.col("ox")).alias("cx"),
                   (_cell(F.col("_y"), F.col("at")) + F.col("oy")).alias("cy")))
    small = (p.select("*", F.explode(F.filter(occupied, lambda at: at >= F.col("level"))).alias("at"))
             .select(F.col("id").alias("b"), F.col("x").alias("xb"), F.col("y").alias("yb"),
                     F.col("rank").alias("rb"), F.col("n").alias("nb"), "at",
                     _cell(F.col("x"), F.col("at")).alias("cx"),
                     _cell(F.col("y"), F.col("at")).alias("cy")))
    cand = big.join(small, ["at", "cx", "cy"]).where(
        (F.col("ra") > F.col("rb")) | ((F.col("ra") == F.col("rb")) & (F.col("a") > F.col("b"))))
    dx = F.col("xb") - F.col("xa")
    dy = F.col("yb") - F.col("ya")
    cand = cand.withColumn("_d", F.sqrt(dx * dx + dy * dy))
    target = F.col("ra") + F.lit(2.0) * F.col("rb")
    return (cand.where(F.col("_d") < target)
            .select("a", "xa", "ya", "ra", "na", "b", "xb", "yb", "rb", "nb", "_d",
                    F.least(F.col("rb"), (target - F.col("_d")) / F.lit(2.0)).alias("force")))


def _push(distance: F.Column) -> tuple[F.Column, F.Column]:
    """Push on the smaller node of a pair, away from the larger; the opposite acts on the larger one.

    At distance 0 it acts along x and moves the smaller id to the left.
    """
    sideways = F.when(F.col("b") < F.col("a"), -F.col("force")).otherwise(F.col("force"))
    return (F.when(distance > 0, F.col("force") * (F.col("xb") - F.col("xa")) / distance).otherwise(sideways),
            F.when(distance > 0, F.col("force") * (F.col("yb") - F.col("ya")) / distance).otherwise(F.lit(0.0)))


def overlap_repulsion(nodes: DataFrame) -> DataFrame:
    """Summed push and push count per node: ``(id, fx, fy, n)``.

    Each close pair pushes both nodes apart. Coincident nodes are pushed
    along x, the smaller id to the left.

    One small job finds the occupied grid levels and whether several nodes of
    equal rank share a point, as after a load of new nodes. Only then are they
    taken together, see :func:`_push_spots`.
    """
    p = placed(nodes).select("id", "x", "y", "rank")
    spots = p.groupBy("x", "y", "rank").agg(F.count(F.lit(1)).alias("n")).where("rank > 0")
    found = spots.agg(F.collect_set(_level(F.col("rank"))).alias("levels"), F.max("n").alias("n")).first()
    if (found["n"] or 1) > 1:
        return _push_spots(p, found["levels"])
    pairs = close_pairs(p.withColumn("n", F.lit(1).cast("long")), found["levels"])
    fx, fy = _push(F.col("_d"))
    ends = F.array(F.struct(F.col("a").alias("id"), (-F.col("fx")).alias("fx"), (-F.col("fy")).alias("fy")),
                   F.struct(F.col("b").alias("id"), F.col("fx").alias("fx"), F.col("fy").alias("fy")))
    return (pairs.select("a", "b", fx.alias("fx"), fy.alias("fy")).select(F.inline(ends)).groupBy("id")
            .agg(F.sum("fx").alias("fx"), F.sum("fy").alias("fy"), F.count(F.lit(1)).alias("n")))


def _push_spots(p: DataFrame, levels: list[int]) -> DataFrame:
    """Pushes where many nodes share a point.

    Nodes of equal position and rank form one spot. All of them get the same
    pushes from other places, so pairs are made of spots and count as often as
    the spots have nodes. Inside a spot a node is pushed right by every smaller
    id and left by every larger one, which follows from its place in id order.
    Only nodes of different rank at one point meet one by one.
    """
    point = ["x", "y", "rank"]
    spots = p.groupBy(*point).agg(F.min("id").alias("spot"), F.count(F.lit(1)).alias("n"))
    members = p.join(spots, point).select("id", "rank", "spot", "n")
    pairs = close_pairs(spots.withColumnRenamed("spot", "id"), levels)

    d = F.col("_d")
    ux, uy = F.col("force") * (F.col("xb") - F.col("xa")) / d, F.col("force") * (F.col("yb") - F.col("ya")) / d
    both = F.array(F.struct(F.col("a").alias("spot"), (-ux * F.col("nb")).alias("fx"), (-uy * F.col("nb")).alias("fy"), F.col("nb").alias("pushes")),
                   F.struct(F.col("b").alias("spot"), (ux * F.col("na")).alias("fx"), (uy * F.col("na")).alias("fy"), F.col("na").alias("pushes")))
    onto_spots = (pairs.where(d > 0).select(F.inline(both)).groupBy("spot")
                  .agg(F.sum("fx").alias("fx"), F.sum("fy").alias("fy"), F.sum("pushes").alias("pushes")))
    outside = members.join(onto_spots, "spot").select("id", "fx", "fy", "pushes")

    stacked = (pairs.where(d == 0).select("a", "b", "force")
               .join(members.select(F.col("spot").alias("a"), F.col("id").alias("_a")), "a")
               .join(members.select(F.col("spot").alias("b"), F.col("id").alias("_b")), "b"))
    right = F.when(F.col("_a") < F.col("_b"), F.col("force")).otherwise(-F.col("force"))
    ends = F.array(F.struct(F.col("_a").alias("id"), (-right).alias("fx")), F.struct(F.col("_b").alias("id"), right.alias("fx")))
    stacked = stacked.select(F.inline(ends)).select("id", "fx", F.lit(0.0).alias("fy"), F.lit(1).cast("long").alias("pushes"))

    numbered = global_positions(members.where("n > 1 AND rank > 0"), [F.col("spot"), F.col("id")])
    first = numbered.groupBy("spot").agg(F.min("position").alias("first"))
    smaller = F.col("position") - F.col("first")
    inside = numbered.join(first, "spot").select(
        "id", (F.col("rank") * (2 * smaller - F.col("n") + 1)).alias("fx"), F.lit(0.0).alias("fy"), (F.col("n") - 1).alias("pushes"))
    return (outside.unionByName(stacked).unionByName(inside).groupBy("id")
            .agg(F.sum("fx").alias("fx"), F.sum("fy").alias("fy"), F.sum("pushes").alias("n")))


def layout_step(nodes: DataFrame, edges: DataFrame, speed: float = 0.5) -> DataFrame:
    """Move every placed node at once from the old positions; others are unchanged."""
    a = link_attraction(nodes, edges).select("id", F.col("fx").alias("ax"), F.col("fy").alias("ay"),
                                             F.col("n").alias("na"))
    b = overlap_repulsion(nodes).select("id", F.col("fx").alias("bx"), F.col("fy").alias("by"),
                                        F.col("n").alias("nb"))
    j = nodes.select("id", "x", "y", "rank").join(a, "id", "left").join(b, "id", "left")
    sx = F.coalesce(F.col("ax"), F.lit(0.0)) + F.coalesce(F.col("bx"), F.lit(0.0))
    sy = F.coalesce(F.col("ay"), F.lit(0.0)) + F.coalesce(F.col("by"), F.lit(0.0))

    def move(s: F.Column) -> F.Column:
        pull = F.when(F.col("na") > 0, s / F.col("na")).otherwise(F.lit(0.0))
        push = F.when(F.col("nb") > 0, s / F.col("nb")).otherwise(F.lit(0.0))
        return F.lit(float(speed)) * (pull + push)

    is_placed = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("rank").isNotNull()
    return j.select("id",
                    F.when(is_placed, F.col("x") + move(sx)).otherwise(F.col("x")).alias("x"),
                    F.when(is_placed, F.col("y") + move(sy)).otherwise(F.col("y")).alias("y"),
                    "rank")


def moving_flag(before_x, before_y, after_x, after_y, rank, error: float) -> F.Column:
    """Whether a node moved at least rank / error on either axis."""
    limit = rank / F.lit(float(error))
    return (F.abs(after_x - before_x) >= limit) | (F.abs(after_y - before_y) >= limit)


def layout_settled(before: DataFrame, after: DataFrame, error: float = 100.0) -> DataFrame:
    """``(n_moving, settled)`` over nodes placed both before and after."""
    b = placed(before).select("id", F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("rank").alias("r0"))
    a = placed(after).select("id", F.col("x").alias("x1"), F.col("y").alias("y1"))
    moving = moving_flag(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.col("r0"), error)
    return (b.join(a, "id")
            .agg(F.count_if(moving).cast("bigint").alias("n_moving"))
            .withColumn("settled", F.col("n_moving") == 0))


def map_marks(nodes: DataFrame) -> DataFrame:
    """What a renderer needs: circle radius, label size and one padded viewport.

    The viewport and node count are one aggregate row computed on the
    cluster and applied as literals.
    """
    p = placed(nodes)
    box = p.agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("rmax"),
                F.min("x").alias("x0"), F.max("x").alias("x1"),
                F.min("y").alias("y0"), F.max("y").alias("y1")).first()

    def lit(value) -> F.Column:
        return F.lit(value).cast("double")

    return p.select("id", "x", "y", F.col("rank").alias("radius"),
                    (F.col("rank") * F.lit(150.0) / lit(box["n"])).alias("font_size"),
                    (lit(box["x0"]) - lit(box["rmax"])).alias("x_min"),
                    (lit(box["x1"]) + lit(box["rmax"])).alias("x_max"),
                    (lit(box["y0"]) - lit(box["rmax"])).alias("y_min"),
                    (lit(box["y1"]) + lit(box["rmax"])).alias("y_max"))
