"""Whole catalog jobs against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from contribgraph import schemas
from contribgraph.plans import catalog_jobs as cj
from contribgraph.plans import enrich_jobs, ranking_jobs
from contribgraph.sources.snapshots import Catalog, load_catalog
from contribgraph.sources.tables import read_table
from tests.brute import parse_line


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_link_files_add_to_the_catalog(spark, folder, request, scratch):
    tables = request.getfixturevalue(folder)
    expected = Counter()
    present = set()
    for r in cj.catalog_links(spark, tables).collect():
        expected[r.email, r.repo_name] += r.commits
        present.add((r.email, r.repo_name))
    aside = set()
    for r in read_table(spark, tables, "link_lines").collect():
        kind, *link = parse_line(r.line)
        if kind == "ok":
            expected[link[0], link[1]] += link[2]
            present.add((link[0], link[1]))
        else:
            aside.add(tuple(r))
    got = cj.link_file_catalog_load(spark, tables, out_dir=f"{scratch}/load").collect()
    assert len(got) == len(present)
    assert {(r.email, r.repo_name): r.commits for r in got} == {k: expected[k] for k in present}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/load/quarantine").collect()} == aside


def test_links_without_ends(spark):
    links = spark.createDataFrame([("a@x.org", "r/one", 1), ("a@x.org", "R/one", 2), ("b@x.org", "r/one", 3),
                                   ("b@x.org", "r/two", 4), ("a@x.org", None, 5)], schemas.LINKS)
    users = spark.createDataFrame([("a@x.org", 0.0, None, 0)], schemas.USERS)
    repos = spark.createDataFrame([("r/one", 0.0) + (None,) * 10], schemas.REPOS)
    got = {tuple(r) for r in cj.links_without_ends(Catalog(repos, users, links)).collect()}
    assert got == {("a@x.org", "R/one", 2, False, True), ("b@x.org", "r/one", 3, True, False),
                   ("b@x.org", "r/two", 4, True, True), ("a@x.org", None, 5, False, True)}


def test_audit_matches_the_merged_tables(spark, tiny_dir):
    users = {r.email for r in cj.user_catalog_merge(spark, tiny_dir).collect()}
    repos = {r.repo_name for r in cj.repo_catalog_merge(spark, tiny_dir).collect()}
    expected = {(*r, r.email not in users, r.repo_name not in repos) for r in cj.link_catalog_merge(spark, tiny_dir).collect()
                if r.email not in users or r.repo_name not in repos}
    got = cj.catalog_link_audit(spark, tiny_dir).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_full_refresh_saves_one_consistent_catalog(spark, tiny_dir, scratch):
    repos = {r.repo_name: r for r in cj.catalog_full_refresh(spark, tiny_dir, out_dir=f"{scratch}/all").collect()}
    saved = load_catalog(spark, f"{scratch}/all")
    assert cj.links_without_ends(saved).isEmpty()
    ranks = {r.id: r.rank for r in ranking_jobs.pagerank_fixed_steps(spark, tiny_dir, 20).collect()}
    crawled = {r.repo_name: r for r in enrich_jobs.crawl_outcomes(spark, tiny_dir).where("outcome = 'ok'").collect()}
    assert repos.keys() == crawled.keys() | {r.repo_name for r in saved.links.collect()}
    for name, row in repos.items():
        assert row.weight == pytest.approx(ranks.get(name, 0.0))
        assert [row[c] for c in cj.COUNTERS] == [crawled[name][c] if name in crawled else None for c in cj.COUNTERS]
    assert all(r.weight == pytest.approx(ranks.get(r.email, 0.0)) for r in saved.users.collect())
