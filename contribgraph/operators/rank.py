"""Weighted PageRank as a loop of joins and aggregations.

With damping ``d``:

    rank_0(v)   = 1                      (or supplied start ranks)
    rank_k+1(v) = (1 - d) + d * sum_u rank_k(u) * share(u -> v)
    delta_k+1   = sum_v |rank_k+1(v) - rank_k(v)|

Ranks sum to the vertex count, not to 1.

The loop works on blocks of numbered vertices and edges
(:mod:`contribgraph.operators.rank_blocks`), so ids are shuffled before and
after it, not in every step. Steps run in segments of a few steps per Spark
job. Each segment is written as a Parquet table under a state folder in the
shared checkpoint location, and every row carries its vertices' ranks at each
step of the segment. The write cuts the lineage, survives the loss of any
executor, and lets a stopped run resume from its last segment with the same
result; only the total change of each step reaches the driver. A run that
converges inside a segment takes its ranks from that step.
"""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.operators import rank_blocks
from contribgraph.operators.graph import restrict_to_vertices, split_negative
from contribgraph.session import list_dir, new_work_dir, path_exists

DAMPING = 0.85
SEGMENT_STEPS = 5


@dataclass
class RankRun:
    """Result of a rank loop: the final ranks and how the loop ended."""

    spark: SparkSession
    state_dir: str
    ranks: DataFrame
    iterations: int
    converged: bool | None
    delta: float | None

    def trace(self) -> DataFrame:
        """Ranks of every iteration, from the start (0) to the last step."""
        done = _completed_segments(self.spark, self.state_dir)
        vertices = self.spark.read.parquet(done.pop(0)[1])
        begin = vertices.select(F.lit(0).alias("iteration"), "id", "rank")
        parts = [rank_blocks.read_state(self.spark, path).withColumn("first", F.lit(start))
                 for end, (start, path) in sorted(done.items())]
        if not parts:
            return begin
        steps = rank_blocks.named_ranks(reduce(DataFrame.unionByName, parts), vertices)
        return begin.unionByName(steps.where(F.col("iteration") <= self.iterations))


def _segment_dir(state_dir: str, start: int, end: int, run_id: str) -> str:
    return f"{state_dir}/ranks/iteration={end}/start={start}/run={run_id}"


def _completed_segments(spark: SparkSession, state_dir: str) -> dict[int, tuple[int, str]]:
    """Last iteration -> (first iteration before it, folder) of every finished segment write."""
    done: dict[int, tuple[int, str]] = {}
    base = f"{state_dir}/ranks"
    for name in list_dir(spark, base):
        m = re.fullmatch(r"iteration=(\d+)", name)
        if not m:
            continue
        end = int(m.group(1))
        for start_name in sorted(list_dir(spark, f"{base}/{name}")):
            ms = re.fullmatch(r"start=(\d+)", start_name)
            if not ms:
                continue
            for run in sorted(list_dir(spark, f"{base}/{name}/{start_name}")):
                folder = f"{base}/{name}/{start_name}/{run}"
                if path_exists(spark, f"{folder}/_SUCCESS") and end not in done:
                    done[end] = (int(ms.group(1)), folder)
    return done


def extend_shares(shares: DataFrame, vertices: DataFrame) -> DataFrame:
    """Shares plus one zero-share ``v -> v`` carrier row per vertex.

    The carrier rows bring each vertex's previous rank (and history) through
    the same join as the contributions, so a step reads the previous ranks
    only once, and vertices without in-edges are kept (they get ``1 - d``).
    """
    real = shares.select("src", "dst", "share", F.lit(False).alias("carrier"))
    carriers = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                               F.lit(0.0).alias("share"), F.lit(True).alias("carrier"))
    return real.unionByName(carriers)


@dataclass
class SaltedShares:
    """Shares partitioned and sorted on ``(src, salt)``, and the sources that were split."""

    shares: DataFrame
    hot: DataFrame


def salt_shares(shares: DataFrame, partitions: int, persist: bool = True) -> SaltedShares:
    """Spread the out-edges of hot sources over several join keys.

    A source is hot when it has more than ``E / (2 * partitions)`` rows, and
    it gets one salt per that many rows; its edges pick a salt by a hash of
    the target. So no ``(src, salt)`` group holds more than about half a
    partition's share, even when one source has a third of all edges. At
    most ``2 * partitions`` sources can be hot, which bounds the broadcast
    list of hot sources. The result is hash-partitioned and sorted on
    ``(src, salt)`` once, so each step's merge join neither re-shuffles nor
    re-sorts the edges; ``persist`` keeps it for the steps that follow.
    """
    degrees = shares.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    total = degrees.agg(F.sum("_n")).first()[0] or 0
    cap = max(1, math.ceil(total / (2 * partitions)))
    hot = (degrees.where(F.col("_n") > cap)
           .select("src", F.ceil(F.col("_n") / F.lit(cap)).cast("int").alias("n_salts")))
    salted = (shares.join(F.broadcast(hot), "src", "left")
              .withColumn("salt", F.when(F.col("n_salts").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64("dst"), F.col("n_salts")).cast("int")))
              .drop("n_salts")
              .repartition(partitions, "src", "salt")
              .sortWithinPartitions("src", "salt"))
    if persist:
        hot, salted = hot.persist(), salted.persist()
    return SaltedShares(salted, hot)


def rank_step(salted: SaltedShares, ranks: DataFrame, damping: float,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """One step: ``(id, rank, change, *carry)`` for every vertex.

    ``ranks`` holds ``id, rank`` plus any ``carry`` columns (plain doubles,
    such as the ranks of earlier steps of a segment), which ride along
    through the carrier rows. Each vertex's rank is copied once per salt of
    its source, so only hot sources are replicated. The rank vector grows
    with the graph, so it is shuffled to meet the edges, never broadcast.
    Contributions are summed map-side before the shuffle on ``dst``, so a hub
    that receives from millions of sources is combined per task. All
    aggregates are over doubles, so the step stays in hash aggregation.
    """
    src_ranks = (ranks.join(F.broadcast(salted.hot), F.col("id") == F.col("src"), "left")
                 .select(F.col("id").alias("src"), F.col("rank").alias("_r"), *carry,
                         F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1)).alias("salt")))
    joined = salted.shares.join(src_ranks, ["src", "salt"])
    is_carrier = F.col("carrier")
    grouped = (joined.groupBy(F.col("dst").alias("id"))
               .agg(F.sum(F.col("_r") * F.col("share")).alias("s"),
                    F.max(F.when(is_carrier, F.col("_r"))).alias("_prev"),
                    F.count_if(is_carrier).alias("_n"),
                    *[F.max(F.when(is_carrier, F.col(c))).alias(c) for c in carry]))
    new_rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("s")
    return (grouped.where(F.col("_n") > 0)
            .select("id", new_rank.alias("rank"), F.abs(new_rank - F.col("_prev")).alias("change"), *carry))


def _segment_deltas(spark: SparkSession, path: str, length: int) -> list[float]:
    """Per-step deltas of a written segment."""
    row = spark.read.parquet(path).agg(*[F.sum(F.get("changes", F.lit(i))).alias(f"d{i}") for i in range(length)]).first()
    return [float(row[i] or 0.0) for i in range(length)]


def _first_below(deltas: list[float], threshold: float | None) -> int | None:
    if threshold is None:
        return None
    for i, d in enumerate(deltas):
        if d < threshold:
            return i
    return None


def iterate(edges: DataFrame, start: DataFrame, damping: float = DAMPING,
            max_iterations: int | None = None, threshold: float | None = None,
            state_dir: str | None = None, segment_steps: int = SEGMENT_STEPS) -> RankRun:
    """Run rank steps from ``start`` (``id, rank``) over stored ``edges`` (``src, dst, weight``).

    Stops after the first step whose delta is below ``threshold`` (when
    given) or at ``max_iterations`` (``None`` or 0: no cap). At least one step
    is taken.

    Steps run ``segment_steps`` at a time, as one Spark job that writes the
    segment to ``state_dir``; a lost executor replays at most one segment,
    and a ``state_dir`` that already holds segments is resumed from the
    latest one.
    """
    if threshold is None and not max_iterations:
        raise ValueError("give a threshold, a positive max_iterations, or both")
    if threshold is not None and not threshold > 0:
        raise ValueError("threshold must be > 0")
    if max_iterations is not None and max_iterations < 0:
        raise ValueError("max_iterations must not be negative")
    if segment_steps < 1:
        raise ValueError("segment_steps must be at least 1")
    spark = edges.sparkSession
    state_dir = state_dir or new_work_dir(spark, "ranks")
    run_id = uuid.uuid4().hex[:12]
    done = _completed_segments(spark, state_dir)
    if 0 not in done:
        path = _segment_dir(state_dir, 0, 0, run_id)
        numbered = rank_blocks.number_vertices(start.select("id", F.col("rank").cast("double")), edges.count())
        numbered.write.mode("errorifexists").parquet(path)
        done[0] = (0, path)
    vertices = spark.read.parquet(done[0][1])
    k = max(done)
    seg_start, path = done[k]
    deltas = _segment_deltas(spark, path, k - seg_start) if k > 0 else []
    hit = _first_below(deltas, threshold)
    if hit is not None:
        return _finish(spark, state_dir, vertices, path, seg_start, seg_start + hit + 1, True, deltas[hit])
    if vertices.isEmpty():
        # No vertices: every delta is 0, so a threshold stops at the first step.
        steps = max(k, 1) if threshold is not None else max(k, max_iterations)
        return RankRun(spark, state_dir, vertices.select("id", "rank"), steps, None if threshold is None else True, 0.0)
    blocks = None
    # Blocks are of similar size and stay where they are cached, so adaptive
    # re-planning has nothing to change and only adds per-stage latency; it is
    # switched off for the loop and restored after.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        while not (max_iterations and k >= max_iterations):
            if blocks is None:
                blocks = rank_blocks.edge_blocks(edges, vertices)
                spark.conf.set("spark.sql.adaptive.enabled", "false")
            length = segment_steps if not max_iterations else min(segment_steps, max_iterations - k)
            frame = rank_blocks.first_state(vertices) if k == 0 else rank_blocks.last_ranks(rank_blocks.read_state(spark, path))
            for _ in range(length):
                frame = rank_blocks.step(blocks, frame, damping)
            path = _segment_dir(state_dir, k, k + length, run_id)
            frame.write.mode("errorifexists").parquet(path)
            # Summed from the written rows: figures observed on the way can count a rerun task twice.
            deltas = _segment_deltas(spark, path, length)
            seg_start, k = k, k + length
            hit = _first_below(deltas, threshold)
            if hit is not None:
                return _finish(spark, state_dir, vertices, path, seg_start, seg_start + hit + 1, True, deltas[hit])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        if blocks is not None:
            blocks.rows.unpersist()
    return _finish(spark, state_dir, vertices, path, seg_start, k, None if threshold is None else False, deltas[-1])


def _finish(spark: SparkSession, state_dir: str, vertices: DataFrame, path: str, seg_start: int, step: int,
            converged: bool | None, delta: float) -> RankRun:
    """The run that stopped at ``step`` inside the segment written at ``path``."""
    state = rank_blocks.read_state(spark, path).withColumn("first", F.lit(seg_start))
    ranks = rank_blocks.named_ranks(state, vertices, only=step).select("id", "rank")
    return RankRun(spark, state_dir, ranks, step, converged, delta)


def start_ranks(vertices: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Starting ranks: ``initial`` where given and not null, else 1."""
    v = vertices.select("id")
    if initial is None:
        return v.withColumn("rank", F.lit(1.0))
    init = initial.where(F.col("rank").isNotNull()).groupBy("id").agg(F.max("rank").alias("_init"))
    return (v.join(init, "id", "left")
            .select("id", F.coalesce(F.col("_init"), F.lit(1.0)).alias("rank")))


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = DAMPING,
             vertices: DataFrame | None = None, initial: DataFrame | None = None,
             state_dir: str | None = None) -> DataFrame:
    """A fixed number of weighted steps; ``(id, rank)`` per vertex.

    ``vertices`` defaults to every edge endpoint; when given, edges with a
    missing endpoint are ignored and isolated vertices keep ``1 - d``.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    run = run_pagerank(edges, damping=damping, vertices=vertices, initial=initial,
                       max_iterations=iterations, threshold=None, state_dir=state_dir)
    return run.ranks


def run_pagerank(edges: DataFrame, damping: float = DAMPING, vertices: DataFrame | None = None,
                 initial: DataFrame | None = None, max_iterations: int | None = None,
                 threshold: float | None = 1.0, state_dir: str | None = None) -> RankRun:
    """Store ``edges`` and run the rank loop; see :func:`iterate`.

    Negative-weight edges take no part; repeated edges add up. They do so
    once their ends are numbered, so ids aren't shuffled in pairs.
    """
    kept, _ = split_negative(edges.select("src", "dst", "weight"))
    kept = kept.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if vertices is not None:
        vertices = vertices.select("id").where(F.col("id").isNotNull()).distinct()
        kept = restrict_to_vertices(kept, vertices)
    # Vertices and blocks both derive from the edges: work them out once.
    spark = edges.sparkSession
    path = new_work_dir(spark, "rank-edges")
    kept.write.parquet(path)
    kept = spark.read.schema(kept.schema).parquet(path)
    if vertices is None:
        vertices = kept.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return iterate(kept, start_ranks(vertices, initial), damping=damping,
                   max_iterations=max_iterations, threshold=threshold, state_dir=state_dir)


def pagerank_converged(edges: DataFrame, threshold: float = 1.0, max_iterations: int | None = None,
                       damping: float = DAMPING, state_dir: str | None = None) -> DataFrame:
    """Steps until the delta drops below ``threshold`` or the cap.

    Returns ``(id, rank, iterations, converged)``; the last two are the same
    on every row.
    """
    if not threshold > 0:
        raise ValueError("threshold must be > 0")
    if max_iterations is not None and max_iterations < 0:
        raise ValueError("max_iterations must not be negative")
    run = run_pagerank(edges, damping=damping, max_iterations=max_iterations or None,
                       threshold=threshold, state_dir=state_dir)
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"),
                            F.lit(bool(run.converged)).alias("converged"))


def rank_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """L1 distance over shared ids: ``(n_shared, delta)``, delta 0.0 when none."""
    b = before.select("id", F.col("rank").alias("_b"))
    a = after.select("id", F.col("rank").alias("_a"))
    return (b.join(a, "id")
            .agg(F.count(F.lit(1)).alias("n_shared"),
                 F.coalesce(F.sum(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).alias("delta")))


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Each unordered pair with at least one row becomes one weight-1 edge both ways.

    A self-loop becomes the single edge ``u -> u``.
    """
    pairs = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    both = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                   F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return (pairs.select(F.inline(both)).distinct()
            .withColumn("weight", F.lit(1).cast("bigint")))


def normalize(ranks: DataFrame) -> DataFrame:
    """Scale ranks to sum to 1 (the total is one number summed on the cluster)."""
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
