"""Change outcomes, related repositories and yearly ranks on cases that are hard to spread."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import related
from contribgraph.operators.change_audit import change_outcomes
from contribgraph.operators.commits import contribution_links
from contribgraph.operators.graph import undirected_edges
from contribgraph.operators.rank import pagerank
from contribgraph.operators.related import related_repositories
from contribgraph.operators.reports import top_k_per_group
from contribgraph.plans.ranking_jobs import yearly_rank_history
from contribgraph.sources.tables import project_commits, read_table

CHANGE = "change_id long, seq long, entity string, op string, email string, repo_name string"


def test_outcomes_of_a_key_with_most_changes(spark):
    """One repository has nearly all changes, most of them updates, so its ranges depend on far earlier ones."""
    rng = random.Random(5)
    rows, expected = [], {}
    there = {"r/hot": True, "r/other": False}
    for i in range(3000):
        name = "r/hot" if i % 50 else "r/other"
        op = rng.choices(["update", "insert", "delete"], [300, 1, 1])[0]
        expected[i] = ("key_exists" if op == "insert" and there[name] else
                       "key_missing" if op != "insert" and not there[name] else "applied")
        there[name] = op == "insert" or op == "update" and there[name]
        rows.append((i, i // 3, "repo", op, "ignored@x.org" if i % 2 else None, name))
    rows += [(5000, 1, "repo", "add", None, "r/hot"), (5001, 1, "link", "add", None, "r/hot"), (5002, 1, None, "insert", "a", "b"),
             (5003, 1, "link", "add", "", "r/hot"), (5004, 2, "link", "insert", "", "r/hot"), (5005, 3, "link", "delete", "", "r/hot")]
    expected |= {5000: "unusable", 5001: "unusable", 5002: "unusable", 5003: "applied", 5004: "unusable", 5005: "applied"}
    present = spark.createDataFrame([("repo", "", "r/hot")], "entity string, email string, repo_name string")
    rng.shuffle(rows)
    got = change_outcomes(spark.createDataFrame(rows + rows[:100], CHANGE), present).collect()
    assert len(got) == len(rows) and {r.change_id: r.outcome for r in got} == expected


def test_no_changes(spark):
    present = spark.createDataFrame([("repo", "", "r/one")], "entity string, email string, repo_name string")
    assert change_outcomes(spark.createDataFrame([], CHANGE), present).isEmpty()


def _related(members: dict, k: int) -> set:
    found = set()
    for name, own in members.items():
        near = sorted((-len(own & other) / len(own | other), -len(own & other), repo)
                      for repo, other in members.items() if repo != name and own & other)
        found |= {(name, i + 1, repo, -shared, -similarity) for i, (similarity, shared, repo) in enumerate(near[:k])}
    return found


@pytest.mark.parametrize("busy", [0, 3, 12, 1000])
def test_related_repositories_for_any_number_of_busy_contributors(spark, busy):
    rng = random.Random(busy)
    members = {f"r/{i}": {f"u{int(rng.paretovariate(0.5)) % 40}" for _ in range(rng.randint(1, 6))} | ({"bot"} if i % 3 else set())
               for i in range(60)}
    rows = [(user, repo, 1) for repo, users in members.items() for user in users]
    links = spark.createDataFrame([*rows, (None, "r/1", 0), ("", "r/2", 4), ("bot", None, 2)], schemas.LINKS)
    got = related_repositories(links, k=4, busy=busy).collect()
    assert {tuple(r) for r in got} == _related(members, 4) and len(got) == len(_related(members, 4))


def test_many_sets_of_busy_contributors_make_few_pairs(spark, monkeypatch):
    """Every repository has its own set of contributors to over 200 repositories, so sets are as many as repositories."""
    rng = random.Random(3)
    members = {f"r/{i:04}": {f"u{j}" for j in rng.sample(range(24), 10)} for i in range(600)}
    monkeypatch.setattr(related, "PAIRED_AT_ONCE", 50)
    kept = []
    monkeypatch.setattr(related, "top_k_per_group", lambda rows, group, *rest: kept.append((group, rows)) or top_k_per_group(rows, group, *rest))
    links = spark.createDataFrame([(user, repo, 1) for repo, users in members.items() for user in users], schemas.LINKS)
    got = related_repositories(links, k=3).collect()
    assert {tuple(r) for r in got} == _related(members, 3)
    assert next(rows for group, rows in kept if group == "crowd").select("crowd").distinct().count() == 0


def test_ranks_of_a_year_are_those_of_its_commits(spark, tiny_dir):
    history = yearly_rank_history(spark, tiny_dir).cache()
    years = sorted(r.year for r in history.select("year").distinct().collect())
    for year in (years[len(years) // 2], years[-1]):
        log = read_table(spark, tiny_dir, "commit_log").where(F.col("committer.date") < F.lit(f"{year + 1}-01-01 00:00:00 UTC").cast("timestamp"))
        expected = {r.id: r.rank for r in pagerank(undirected_edges(contribution_links(project_commits(log))), 20).collect()}
        got = {r.id: r["rank"] for r in history.where(F.col("year") == year).collect()}
        assert got == pytest.approx(expected)
        assert sum(got.values()) == pytest.approx(len(got))


def test_yearly_graph_holds_numbers_instead_of_ids(spark, tiny_dir, monkeypatch):
    """Links are repeated for every later year, so their ids must be small."""
    ranked = []
    monkeypatch.setattr("contribgraph.operators.rank.pagerank", lambda edges, steps: ranked.append(edges) or pagerank(edges, steps))
    yearly_rank_history(spark, tiny_dir, 1)
    assert {dict(ranked[0].dtypes)[end] for end in ("src", "dst")} == {"bigint"}
