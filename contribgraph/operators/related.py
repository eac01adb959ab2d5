"""Repositories whose contributors overlap."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contribgraph.operators.commits import drop_unnamed
from contribgraph.operators.reports import global_positions, top_k_per_group
from contribgraph.session import new_work_dir

#: Contributors to at most this many repositories are always joined pair by pair.
BUSY = 200
#: One contributor may make this many pairs for each link of the whole graph before it counts as busy.
PAIRS_PER_LINK = 10
#: Repositories of one contributor that one task pairs with all others of that contributor.
PAIRED_AT_ONCE = 1000


def related_repositories(links: DataFrame, k: int = 10, busy: int | None = None) -> DataFrame:
    """``repo_name, position, related_repo, shared_contributors, similarity``: the ``k`` closest of each repository.

    Similarity is the number of shared contributors over the number of
    contributors of either; ties go to more shared ones, then to the smaller
    name. Links without an email or a repository take no part.

    A build bot that works on everything would relate every repository to every
    other. Pairs are therefore made only from contributors to at most ``busy``
    repositories, and the busy ones that both sides have are added to their
    count. Repositories that share nobody else are closest to the smallest ones
    with the same busy contributors, so ``k + 1`` of each such set are enough.
    The result is exact for every value of ``busy``. By default it grows with
    the square root of the number of links: then only the few contributors who
    would make more pairs than the graph has links are busy, and there are few
    different sets of them.
    """
    spark = links.sparkSession
    members = drop_unnamed(links).where(F.col("repo_name").isNotNull()).select("email", "repo_name").distinct()
    path = new_work_dir(spark, "repository-members")
    members.write.parquet(path)
    members = spark.read.schema(members.schema).parquet(path)
    if busy is None:
        busy = max(BUSY, math.isqrt(2 * PAIRS_PER_LINK * members.count()))
    # Numbers in the order of the names: pairs of them are small, and ties end as by name.
    names = global_positions(members.select("repo_name").distinct(), ["repo_name"]).select("repo_name", F.col("position").alias("repo"))
    members = (members.join(names, "repo_name").select("email", "repo")
               .join(members.groupBy("email").agg(F.count(F.lit(1)).alias("n_repos")), "email"))
    repos = members.groupBy("repo").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.when(F.col("n_repos") > busy, F.col("email")))).alias("crowd"))

    quiet = members.where(F.col("n_repos") <= busy).withColumn("shares", F.ceil(F.col("n_repos") / PAIRED_AT_ONCE))
    ones = quiet.select("email", F.pmod("repo", "shares").alias("share"), F.col("repo").alias("repo1"))
    others = quiet.select("email", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col("repo").alias("repo2"))
    one, other = (repos.select(*[F.col(c).alias(f"{c}{i}") for c in repos.columns]) for i in (1, 2))
    pairs = (ones.join(others, ["email", "share"]).where("repo1 < repo2").groupBy("repo1", "repo2").agg(F.count(F.lit(1)).alias("quiet"))
             .join(one, "repo1").join(other, "repo2")
             .withColumn("shared", F.col("quiet") + F.size(F.array_intersect("crowd1", "crowd2"))))
    sides = [F.struct(F.col(f"repo{a}").alias("repo"), F.col(f"n{a}").alias("n"), F.col(f"repo{b}").alias("related_repo"),
                      F.col(f"n{b}").alias("related_n"), "shared") for a, b in ((1, 2), (2, 1))]
    met = pairs.select(F.inline(F.array(*sides)))

    # Repositories of one size with the same busy contributors have the same neighbours by these.
    crowded = repos.where(F.size("crowd") > 0)
    smallest = top_k_per_group(crowded, "crowd", ["n", "repo"], k + 1).drop("position")
    sets = crowded.select("crowd").distinct()
    near_sets = (sets.select("crowd", F.explode("crowd").alias("email"))
                 .join(sets.select(F.col("crowd").alias("related_crowd"), F.explode("crowd").alias("email")), "email")
                 .groupBy("crowd", "related_crowd").agg(F.count(F.lit(1)).alias("shared")))
    nearest = (crowded.select("crowd", "n").distinct().join(near_sets, "crowd")
               .join(smallest.select(F.col("crowd").alias("related_crowd"), F.col("repo").alias("related_repo"),
                                     F.col("n").alias("related_n")), "related_crowd")
               .withColumn("kind", F.struct("crowd", "n")))
    nearest = top_k_per_group(nearest, "kind", _closest_first(), k + 1)
    by_crowd = (crowded.join(nearest.select("crowd", "n", "related_repo", "related_n", "shared"), ["crowd", "n"])
                .where("repo != related_repo").select(*met.columns))

    found = met.unionByName(by_crowd).groupBy("repo", "n", "related_repo", "related_n").agg(F.max("shared").alias("shared"))
    return (top_k_per_group(found, "repo", _closest_first(), k).join(names, "repo")
            .join(names.select(F.col("repo").alias("related_repo"), F.col("repo_name").alias("related_name")), "related_repo")
            .select("repo_name", "position", F.col("related_name").alias("related_repo"),
                    F.col("shared").cast("long").alias("shared_contributors"), _similarity().alias("similarity")))


def _similarity():
    return F.col("shared") / (F.col("n") + F.col("related_n") - F.col("shared"))


def _closest_first() -> list:
    return [_similarity().desc(), F.col("shared").desc(), F.col("related_repo")]
