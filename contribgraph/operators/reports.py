"""Reports over ranks and catalogs: leaderboards, weight rankings, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contribgraph.session import checkpoint_root

# Ranks are compared at this many decimals when ordering a top-k list, so
# that floating-point noise does not reorder ties.
RANK_DECIMALS = 9


def top_k_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    The top k is first taken inside each task (the filter on ``row_number`` is
    pushed below the shuffle as a partial window group limit), so only k rows
    per group and task reach the final window.
    """
    if k is None or k < 0:
        raise ValueError("k must be a non-negative number")
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k)


def global_positions(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by ``order`` (which must be a total order) without one big task.

    The rows are range-partitioned and sorted; a row's index inside its
    partition is the low part of ``monotonically_increasing_id``, and each
    partition's offset comes from a per-partition count (one row per
    partition, so its size is bounded by the partition count). The numbered
    rows are checkpointed to the shared checkpoint folder first, so the count
    and the final pass see the same partitions and a lost executor does not
    renumber anything.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    local = (sorted_rows.withColumn("_mid", mid)
             .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
             .withColumn("_rn", F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
             .drop("_mid"))
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    counts = sorted((int(r["_pid"]), int(r["n"])) for r in
                    local.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _offset long")
    return (local.join(F.broadcast(table), "_pid")
            .withColumn("position", (F.col("_offset") + F.col("_rn") + 1).cast("long"))
            .drop("_pid", "_rn", "_offset"))


def leaderboard(ranks: DataFrame, links: DataFrame, committers: DataFrame, k: int = 10) -> DataFrame:
    """Top k repositories and top k contributors with display names.

    ``kind`` comes from the link column an id appears in: ``repo`` for
    repository names, ``user`` for emails. A user's label is the smallest
    non-null name recorded for that exact email, else the id.
    """
    repo_ids = links.select(F.col("repo_name").alias("id")).distinct().withColumn("kind", F.lit("repo"))
    user_ids = links.select(F.col("email").alias("id")).distinct().withColumn("kind", F.lit("user"))
    kinds = repo_ids.unionByName(user_ids)
    typed = ranks.join(kinds, "id")
    top = top_k_per_group(typed, "kind",
                          [F.desc(F.round(F.col("rank"), RANK_DECIMALS)), F.asc("id")], k)
    # Only the listed ids need a name: at most 2 * k, whatever the size of the log.
    listed = F.broadcast(top.select("id").distinct())
    names = (committers.where(F.col("name").isNotNull()).select(F.col("email").alias("id"), "name")
             .join(listed, "id").groupBy("id").agg(F.min("name").alias("_name")))
    return (top.join(names, "id", "left")
            .select("kind", "position", "id",
                    F.when(F.col("kind") == "user", F.coalesce(F.col("_name"), F.col("id")))
                    .otherwise(F.col("id")).alias("label"),
                    "rank"))


def set_weights(table: DataFrame, key: str, ranks: DataFrame) -> DataFrame:
    """Write ranks into ``weight`` where the key matches an id; others keep theirs."""
    r = ranks.select(F.col("id").alias(key), F.col("rank").alias("_rank"))
    cols = [F.coalesce(F.col("_rank"), F.col("weight")).alias("weight") if c == "weight" else F.col(c)
            for c in table.columns]
    return table.join(r, key, "left").select(*cols)


def top_by_weight(table: DataFrame, key: str, k: int | None = None) -> DataFrame:
    """Every row numbered by weight descending, ties by key; only the first ``k`` when set.

    With ``k``, each task keeps its own top k before one final merge of at
    most k rows per task. Without it, the whole table is numbered by
    :func:`global_positions`.
    """
    order = [F.desc("weight"), F.asc(key)]
    if k is not None:
        top = table.orderBy(*order).limit(k).withColumn("_g", F.lit(0))
        return top_k_per_group(top, "_g", order, k).drop("_g")
    return global_positions(table, order).withColumn("position", F.col("position").cast("int"))


def catalog_stats(repos: DataFrame, users: DataFrame, links: DataFrame) -> DataFrame:
    """Row counts of the three catalog tables and the global commit total.

    ``total_commits`` is null when there are no links. The three tables are
    tagged, unioned and counted in one aggregate (one pass, no joins).
    """
    none = F.lit(None).cast("bigint")
    tagged = (repos.select(F.lit(1).alias("_t"), none.alias("_c"))
              .unionByName(users.select(F.lit(2).alias("_t"), none.alias("_c")))
              .unionByName(links.select(F.lit(3).alias("_t"), F.col("commits").cast("bigint").alias("_c"))))
    return tagged.agg(F.count_if(F.col("_t") == 1).alias("n_repos"),
                      F.count_if(F.col("_t") == 2).alias("n_users"),
                      F.count_if(F.col("_t") == 3).alias("n_links"),
                      F.sum(F.when(F.col("_t") == 3, F.col("_c"))).cast("bigint").alias("total_commits"))
