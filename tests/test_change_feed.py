"""The change-feed replay against a plain sequential replay in Python.

The Spark replay resolves each key with order statistics instead of applying
changes one by one; here each change is applied in ``(seq, change_id)`` order
to a dictionary, and the two results must agree exactly.
"""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import keyed
from contribgraph.operators.catalog_merge import (merge_link_changes, merge_repo_changes,
                                                  merge_user_changes, with_order)
from contribgraph.plans import catalog_jobs as cj
from contribgraph.sources.tables import read_table

COUNTERS = schemas.REPO_COUNTERS


def _ordered(changes: list[dict]) -> list[dict]:
    seen, out = set(), []
    for c in sorted(changes, key=lambda c: (c["seq"], c["change_id"])):
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            out.append(c)
    return out


def replay_repos(start: dict, changes: list[dict]) -> dict:
    table = {k: dict(v) for k, v in start.items()}
    for c in _ordered(changes):
        key = c["repo_name"]
        if key is None:
            continue
        stats = c["repo_stats"] or {}
        if c["op"] == "insert" and key not in table:
            table[key] = {"weight": 0.0, **{n: stats.get(n) for n in COUNTERS}}
        elif c["op"] == "update" and key in table:
            for f in c["fields"] or []:
                if f == "weight":
                    table[key]["weight"] = c["weight"]
                elif f in COUNTERS:
                    table[key][f] = stats.get(f)
        elif c["op"] == "delete":
            table.pop(key, None)
    return table


def replay_users(start: dict, changes: list[dict]) -> dict:
    table = {k: dict(v) for k, v in start.items()}
    for c in _ordered(changes):
        key = c["email"]
        if key is None:
            continue
        if c["op"] == "insert" and key not in table:
            table[key] = {"weight": 0.0, "name": c["name"], "age": c["age"]}
        elif c["op"] == "update" and key in table:
            for f in c["fields"] or []:
                if f in ("name", "age", "weight"):
                    table[key][f] = c[f]
        elif c["op"] == "delete":
            table.pop(key, None)
    return table


def replay_links(start: dict, changes: list[dict]) -> dict:
    table = dict(start)
    for c in _ordered(changes):
        key = (c["email"], c["repo_name"])
        if None in key:
            continue
        if c["op"] == "add":
            add = 1 if c["commits"] is None else c["commits"]
            current = table.get(key, 0)
            table[key] = None if current is None else current + add
        elif c["op"] == "update" and key in table:
            table[key] = c["commits"]
        elif c["op"] == "delete":
            table.pop(key, None)
    return table


def _as_dicts(rows) -> list[dict]:
    out = []
    for r in rows:
        d = r.asDict(recursive=True)
        out.append(d)
    return out


def _repo_table(rows) -> dict:
    return {r["repo_name"]: {c: r[c] for c in ["weight"] + COUNTERS} for r in _as_dicts(rows)}


def _user_table(rows) -> dict:
    return {r["email"]: {c: r[c] for c in ("weight", "name", "age")} for r in _as_dicts(rows)}


def _feed(spark, tables_dir, entity):
    return _as_dicts(read_table(spark, tables_dir, "catalog_changes").where(F.col("entity") == entity).collect())


def _check_real_feeds(spark, tables_dir):
    repos = read_table(spark, tables_dir, "repo_catalog").collect()
    got = cj.repo_catalog_merge(spark, tables_dir).collect()
    assert len(got) == len(_repo_table(got))
    assert _repo_table(got) == replay_repos(_repo_table(repos), _feed(spark, tables_dir, "repo"))

    users = read_table(spark, tables_dir, "user_catalog").collect()
    got = cj.user_catalog_merge(spark, tables_dir).collect()
    assert len(got) == len(_user_table(got))
    assert _user_table(got) == replay_users(_user_table(users), _feed(spark, tables_dir, "user"))

    links = {(r.email, r.repo_name): r.commits for r in cj.catalog_links(spark, tables_dir).collect()}
    got = cj.link_catalog_merge(spark, tables_dir).collect()
    assert len(got) == len({(r.email, r.repo_name) for r in got})
    assert {(r.email, r.repo_name): r.commits for r in got} == replay_links(links, _feed(spark, tables_dir, "link"))


def test_merges_match_sequential_replay_on_smallest_tables(spark, tiny_dir):
    _check_real_feeds(spark, tiny_dir)


def test_merges_match_sequential_replay_on_odd_tables(spark, odd_dir):
    _check_real_feeds(spark, odd_dir)


def _random_feed(rng: random.Random, scenarios: int, entity: str):
    """Made-up feeds: each scenario has its own few keys, ops in random order, ties in seq and copies."""
    start, changes, change_id = [], [], 0
    when = datetime.datetime(2024, 1, 1)
    for s in range(scenarios):
        keys = [f"s{s}-k{j}" for j in range(rng.randint(1, 3))]
        for k in keys:
            if rng.random() < 0.5:
                start.append(k)
        for _ in range(rng.randint(0, 8)):
            change_id += 1
            k = rng.choice(keys)
            op = rng.choice(["insert", "update", "delete"] if entity != "link" else ["add", "update", "delete"])
            stats = {c: rng.choice([None, rng.randint(0, 50)]) for c in COUNTERS}
            fields = rng.sample(["weight", "commits", "stars", "name", "age"], rng.randint(0, 3))
            row = {"change_id": change_id, "seq": rng.randint(0, 5), "changed_at": when, "entity": entity,
                   "op": op, "repo_name": k, "email": k, "name": rng.choice([None, "n1", "n2"]),
                   "age": rng.choice([None, 1, 2]), "weight": rng.choice([None, 0.5, 2.0]),
                   "commits": rng.choice([None, 0, 3, 7]), "repo_stats": stats, "fields": fields}
            changes.append(row)
            if rng.random() < 0.2:
                changes.append(dict(row))
    rng.shuffle(changes)
    return start, changes


def test_replay_matches_on_random_feeds(spark):
    rng = random.Random(7)
    start_keys, changes = _random_feed(rng, 400, "repo")
    start = {k: {"weight": 1.0, **{c: 5 for c in COUNTERS}} for k in start_keys}
    repos = spark.createDataFrame([(k, v["weight"], *[v[c] for c in COUNTERS]) for k, v in start.items()],
                                  schemas.REPOS)
    feed = spark.createDataFrame([tuple(c[f] for f in schemas.CATALOG_CHANGES.fieldNames()) for c in changes],
                                 schemas.CATALOG_CHANGES)
    got = merge_repo_changes(repos, with_order(feed)).collect()
    assert _repo_table(got) == replay_repos(start, changes)

    users = spark.createDataFrame([(k, 1.0, "start", 9) for k in start_keys], schemas.USERS)
    got = merge_user_changes(users, with_order(feed)).collect()
    assert _user_table(got) == replay_users({k: {"weight": 1.0, "name": "start", "age": 9} for k in start_keys},
                                            changes)


def test_link_replay_matches_on_random_feeds(spark):
    rng = random.Random(11)
    start_keys, changes = _random_feed(rng, 400, "link")
    start = {(k, k): 4 for k in start_keys}
    links = spark.createDataFrame([(k, k, 4) for k in start_keys], schemas.LINKS)
    feed = spark.createDataFrame([tuple(c[f] for f in schemas.CATALOG_CHANGES.fieldNames()) for c in changes],
                                 schemas.CATALOG_CHANGES)
    got = merge_link_changes(links, with_order(feed)).collect()
    assert {(r.email, r.repo_name): r.commits for r in got} == replay_links(start, changes)


def test_a_key_with_most_changes_is_spread_over_parts(spark):
    """Parts stay apart at any size here, so that summaries of one key have to combine."""
    rng = random.Random(5)
    start_keys, changes = _random_feed(rng, 60, "repo")
    _, links = _random_feed(rng, 60, "link")
    for feed in (changes, links):
        for change in feed:
            i = change["change_id"]  # copies of a change stay equal
            change["seq"] = i * 7919 % 101
            if i % 3:
                change["repo_name"] = change["email"] = "busy"
            if change["op"] == "delete" and i % 5:
                change["op"] = "update"
    fields = schemas.CATALOG_CHANGES.fieldNames()
    frame = lambda feed: with_order(spark.createDataFrame([tuple(c[f] for f in fields) for c in feed], schemas.CATALOG_CHANGES))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        parts = keyed._in_parts(frame(changes), ["repo_name"], "_order").where("repo_name = 'busy'")
        assert parts.select("_part").distinct().count() > 2
        start = {k: {"weight": 1.0, **{c: 5 for c in COUNTERS}} for k in [*start_keys, "busy"]}
        repos = spark.createDataFrame([(k, v["weight"], *[v[c] for c in COUNTERS]) for k, v in start.items()], schemas.REPOS)
        assert _repo_table(merge_repo_changes(repos, frame(changes)).collect()) == replay_repos(start, changes)
        table = spark.createDataFrame([("busy", "busy", 4)], schemas.LINKS)
        got = {(r.email, r.repo_name): r.commits for r in merge_link_changes(table, frame(links)).collect()}
        assert got == replay_links({("busy", "busy"): 4}, links)
    finally:
        spark.conf.set(setting, before)
