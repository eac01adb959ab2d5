"""Operators over the commit log: pairs, links, identities, counts, samples.

Input is the flat commit table of ``sources.tables.project_commits``:
``commit, email, name, repo_names``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contribgraph.functions.draws import uniform_row


def commit_repo_pairs(commits: DataFrame) -> DataFrame:
    """One row per commit and repository it belongs to.

    ``explode`` (not ``explode_outer``): a null or empty array gives no row, a
    repeated element gives repeated rows.
    """
    return commits.select("commit", "email", F.explode("repo_names").alias("repo_name"))


def contribution_links(commits: DataFrame) -> DataFrame:
    """Commits per (email, repository); the null-email group counts 0.

    ``count(email)`` rather than ``count(*)``, so a null-email group shows 0.
    The aggregation is partial on the map side, so a hot contributor or
    repository is combined before the shuffle.
    """
    pairs = commits.select("email", F.explode("repo_names").alias("repo_name"))
    return pairs.groupBy("email", "repo_name").agg(F.count("email").alias("commits"))


def drop_unnamed(links: DataFrame) -> DataFrame:
    """Links whose email is neither null nor empty."""
    return links.where(F.col("email").isNotNull() & (F.col("email") != ""))


def distinct_committers(commits: DataFrame) -> DataFrame:
    """Distinct (email, name) pairs, nulls being values; two names give two rows."""
    return commits.select("email", "name").distinct()


def count_link_pairs(commits: DataFrame) -> DataFrame:
    """Exact number of distinct (email, repository) groups, null emails included.

    ``distinct`` keeps null-email groups where ``countDistinct`` would drop them.
    """
    pairs = commits.select("email", F.explode("repo_names").alias("repo_name"))
    return pairs.distinct().agg(F.count(F.lit(1)).alias("n_links"))


def approx_link_pairs(commits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (email, repository) groups.

    The pair is hashed as a struct, which is never null, so a null email still
    forms its own group. Each task keeps one sketch; only sketches shuffle.
    """
    pairs = commits.select("email", F.explode("repo_names").alias("repo_name"))
    return pairs.agg(F.approx_count_distinct(F.struct("email", "repo_name"), rsd)
                     .cast("bigint").alias("n_links_estimate"))


def approx_contributors_per_repo(commits: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct committer emails per repository.

    One row per repository with at least one non-null email. Sketches are
    merged map-side, so a repository with a third of all commits still
    shuffles one sketch per task.
    """
    pairs = commits.select("email", F.explode("repo_names").alias("repo_name"))
    return (pairs.groupBy("repo_name")
            .agg(F.approx_count_distinct("email", rsd).cast("bigint").alias("contributors_estimate"),
                 F.count("email").alias("_named"))
            .where(F.col("_named") > 0)
            .drop("_named"))


def filter_links(links: DataFrame, min_commits: int, strict: bool = False) -> DataFrame:
    """Strong links: ``commits > min_commits`` when strict, else ``>=``."""
    cond = F.col("commits") > min_commits if strict else F.col("commits") >= min_commits
    return links.where(cond)


def sample_rows(df: DataFrame, target_rows: int, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Bernoulli sample whose expected size is ``target_rows``.

    Each row is kept independently with probability ``min(1, target / total)``.
    The draw hashes the seed with the row's own columns, so the sample does not
    depend on partitioning. The total is one number counted on the cluster.
    """
    if target_rows < 0:
        raise ValueError("target_rows must not be negative")
    cols = key_cols or df.columns
    total = df.count()
    if total <= target_rows:
        return df
    draw = uniform_row(seed, *[F.col(c) for c in cols])
    return df.where(draw < F.lit(float(target_rows) / float(total)))
