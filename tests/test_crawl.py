"""Crawl outcome resolution and catalog enrichment against plain Python rules."""

from __future__ import annotations

from collections import defaultdict

from contribgraph import schemas
from contribgraph.operators import crawl
from contribgraph.plans import enrich_jobs
from contribgraph.sources.tables import read_table

COUNTERS = schemas.REPO_COUNTERS


def _resolve(attempts: list[dict]) -> dict:
    final = sorted((a for a in attempts if a["outcome"] != "incomplete"), key=lambda a: a["attempt"])
    if final:
        w = final[0]
        ok = w["outcome"] == "ok"
        return {"outcome": w["outcome"], "attempt": w["attempt"], **{c: (w[c] if ok else None) for c in COUNTERS}}
    return {"outcome": "incomplete", "attempt": max(a["attempt"] for a in attempts), **{c: None for c in COUNTERS}}


def _expected(spark, tables_dir):
    per_repo = defaultdict(list)
    for r in crawl.page_outcomes(read_table(spark, tables_dir, "repo_pages")).collect():
        per_repo[r.repo_name].append(r.asDict())
    return {k: _resolve(v) for k, v in per_repo.items()}


def _check(spark, tables_dir):
    expected = _expected(spark, tables_dir)
    got = enrich_jobs.crawl_outcomes(spark, tables_dir).collect()
    assert len(got) == len(expected)
    assert {r.repo_name: {k: v for k, v in r.asDict().items() if k != "repo_name"} for r in got} == expected

    pages = read_table(spark, tables_dir, "repo_pages").collect()
    pending = {k for k, v in expected.items() if v["outcome"] == "incomplete"}
    retry = {r.repo_name: (r.n_attempts, r.last_attempt, r.last_fetched_at)
             for r in enrich_jobs.crawl_retry_list(spark, tables_dir).collect()}
    exp_retry = {}
    for k in pending:
        mine = [p for p in pages if p.repo_name == k]
        exp_retry[k] = (len({p.attempt for p in mine}), max(p.attempt for p in mine), max(p.fetched_at for p in mine))
    assert retry == exp_retry

    catalog = {r.repo_name: r.asDict() for r in read_table(spark, tables_dir, "repo_catalog").collect()}
    for k, v in expected.items():
        if v["outcome"] == "ok":
            base = catalog.get(k, {"repo_name": k, "weight": 0.0})
            catalog[k] = {**base, **{c: v[c] for c in COUNTERS}}
    enriched = {r.repo_name: r.asDict() for r in enrich_jobs.catalog_enrich_from_crawl(spark, tables_dir).collect()}
    assert enriched == catalog

    failed = {(r.repo_name, r.outcome, r.attempt) for r in enrich_jobs.crawl_failure_report(spark, tables_dir).collect()}
    assert failed == {(k, v["outcome"], v["attempt"]) for k, v in expected.items()
                      if v["outcome"] in ("not_found", "http_error")}


def test_outcomes_on_smallest_tables(spark, tiny_dir):
    _check(spark, tiny_dir)


def test_outcomes_on_odd_tables(spark, odd_dir):
    _check(spark, odd_dir)
