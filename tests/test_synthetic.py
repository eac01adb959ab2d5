"""The synthetic link generator: ranges, summing and reproducibility."""

from __future__ import annotations

import pytest

from contribgraph.sources.synthetic import random_links


def test_draws_stay_in_range_and_sum(spark):
    links = random_links(spark, 5000, 40, 30, 7, seed=1)
    rows = links.collect()
    assert len(rows) == len({(r.email, r.repo_name) for r in rows})
    assert all(r.email.startswith("user") and 0 <= int(r.email[4:]) < 40 for r in rows)
    assert all(r.repo_name.startswith("repo") and 0 <= int(r.repo_name[4:]) < 30 for r in rows)
    assert 0 <= sum(r.commits for r in rows) <= 5000 * 7
    assert sum(r.commits for r in rows) == pytest.approx(5000 * 3.5, rel=0.05)


def test_same_seed_same_table_on_any_partitioning(spark):
    a = random_links(spark, 3000, 20, 20, 5, seed=4, partitions=2)
    b = random_links(spark, 3000, 20, 20, 5, seed=4, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = random_links(spark, 3000, 20, 20, 5, seed=5)
    assert c.exceptAll(a).count() > 0
