"""Samples and distinct-count sketches against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contribgraph.plans import commit_jobs as co
from contribgraph.sources.tables import read_table


def test_sample_size_and_rows(spark, small_dir):
    table = read_table(spark, small_dir, "commit_log")
    total = table.count()
    sample = co.commit_sample(spark, small_dir, target_rows=1000, seed=3)
    n = sample.count()
    p = 1000 / total
    assert abs(n - 1000) <= 5 * math.sqrt(total * p * (1 - p))
    assert sample.exceptAll(table).count() == 0
    again = co.commit_sample(spark, small_dir, target_rows=1000, seed=3)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_sample_keeps_everything_when_target_is_large(spark, tiny_dir):
    table = read_table(spark, tiny_dir, "commit_log")
    assert co.commit_sample(spark, tiny_dir, target_rows=10 ** 9).count() == table.count()


def test_link_pair_estimate_is_close(spark, small_dir):
    exact = co.link_pair_count(spark, small_dir).first()[0]
    estimate = co.approx_link_pair_count(spark, small_dir).first()[0]
    assert abs(estimate - exact) <= 0.08 * exact


def test_contributors_per_repo_estimates_are_close(spark, small_dir):
    exact = {r.repo_name: r.n for r in co.commit_repo_pairs(spark, small_dir).where(F.col("email").isNotNull())
             .groupBy("repo_name").agg(F.count_distinct("email").alias("n")).collect()}
    got = {r.repo_name: r.contributors_estimate for r in co.approx_contributors_per_repo(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for repo, n in exact.items():
        assert abs(got[repo] - n) <= max(2, 0.2 * n)
