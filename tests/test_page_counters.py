"""Counters of repository pages, on small pages made up for the test."""

from __future__ import annotations

from contribgraph.operators.crawl import page_counters

PAGE = """<ul><li class="x commits"><a href="#"><span> 1,234 </span></a></li></ul>
<a><svg class="octicon octicon-git-branch"></svg><span>7</span></a>
<a><svg class="octicon octicon-tag"></svg><span>1.2k</span></a>
<a><svg class="octicon octicon-issue-opened"></svg><span>x</span><span class="Counter">5</span></a>
<ul class="pagehead-actions"><a class="social-count">10</a><a class="social-count">20</a><a class="social-count">30</a></ul>"""


def test_counters_of_small_pages(spark):
    pages = [("full", 1, 200, PAGE), ("loading", 1, 200, PAGE.replace("<span>7</span>", "<span></span>")),
             ("no span", 1, 200, PAGE.replace("<span>7</span>", "")), ("blank", 1, 200, "<p>nothing</p>"),
             ("gone", 1, 404, PAGE), ("no body", 1, 200, None)]
    df = spark.createDataFrame(pages, "repo_name string, attempt int, status int, html string")
    found = {r["repo_name"]: r.asDict() for r in page_counters(df).collect()}
    names = ["commits", "branches", "releases", "contributors", "issues", "pull_requests", "watchers", "stars", "forks"]
    assert [found["full"][n] for n in names] == [1234, 7, None, 0, 5, 0, 10, 20, 30]
    assert [found["blank"][n] for n in names] == [0] * 9
    assert {name: r["complete"] for name, r in found.items()} == {
        "full": True, "loading": False, "no span": False, "blank": True, "gone": None, "no body": None}
    for name in ("loading", "no span", "gone", "no body"):
        assert [found[name][n] for n in names] == [None] * 9
    assert {r["age"] for r in found.values()} == {0}
