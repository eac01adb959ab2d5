"""Synthetic bipartite link tables for load tests of the graph jobs.

Draws are hashed from a seed and the draw number, so a table is the same on
every run and every partitioning; the draws are spread over ``spark.range``
partitions and repeated pairs are summed by a map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.functions.draws import uniform


def random_links(spark: SparkSession, n_draws: int, n_users: int, n_repos: int, max_commits: int,
                 seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``email, repo_name, commits`` from ``n_draws`` uniform draws.

    Each draw picks a user in ``0..n_users-1``, a repository in
    ``0..n_repos-1`` and a count in ``0..max_commits`` (inclusive), all
    uniformly; users are named ``user<i>`` and repositories ``repo<j>``.
    Repeated pairs are summed.
    """
    if n_draws < 0 or n_users < 1 or n_repos < 1 or max_commits < 0:
        raise ValueError("need n_draws >= 0, n_users >= 1, n_repos >= 1 and max_commits >= 0")
    draws = spark.range(0, n_draws, 1, partitions or spark.sparkContext.defaultParallelism)
    pick = (lambda tag, n: F.floor(uniform(seed, tag, F.col("id")) * F.lit(n)).cast("bigint"))
    links = draws.select(
        F.concat(F.lit("user"), pick("user", n_users).cast("string")).alias("email"),
        F.concat(F.lit("repo"), pick("repo", n_repos).cast("string")).alias("repo_name"),
        pick("commits", max_commits + 1).alias("commits"))
    return links.groupBy("email", "repo_name").agg(F.sum("commits").cast("bigint").alias("commits"))
