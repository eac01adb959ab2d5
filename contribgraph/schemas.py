"""Fixed schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)

PERSON = StructType([
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("time_sec", LongType()),
    StructField("tz_offset", IntegerType()),
    StructField("date", TimestampType()),
])

COMMIT_LOG = StructType([
    StructField("commit", StringType()),
    StructField("committer", PERSON),
    StructField("author", PERSON),
    StructField("subject", StringType()),
    StructField("message", StringType()),
    StructField("repo_name", ArrayType(StringType())),
    StructField("ingested_at", TimestampType()),
])

LINK_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("export_name", StringType()),
    StructField("line", StringType()),
])

LINKS = StructType([
    StructField("email", StringType()),
    StructField("repo_name", StringType()),
    StructField("commits", LongType()),
])

COMMITTERS = StructType([
    StructField("email", StringType()),
    StructField("name", StringType()),
])

# The ten page counters of a repository, in catalog order.
REPO_COUNTERS = ["commits", "branches", "releases", "contributors", "issues",
                 "pull_requests", "watchers", "stars", "forks", "age"]

REPOS = StructType([StructField("repo_name", StringType()), StructField("weight", DoubleType())]
                   + [StructField(c, LongType()) for c in REPO_COUNTERS])

USERS = StructType([
    StructField("email", StringType()),
    StructField("weight", DoubleType()),
    StructField("name", StringType()),
    StructField("age", LongType()),
])

REPO_STATS = StructType([StructField(c, LongType()) for c in REPO_COUNTERS])

CATALOG_CHANGES = StructType([
    StructField("change_id", LongType()),
    StructField("seq", LongType()),
    StructField("changed_at", TimestampType()),
    StructField("entity", StringType()),
    StructField("op", StringType()),
    StructField("repo_name", StringType()),
    StructField("email", StringType()),
    StructField("name", StringType()),
    StructField("age", LongType()),
    StructField("weight", DoubleType()),
    StructField("commits", LongType()),
    StructField("repo_stats", REPO_STATS),
    StructField("fields", ArrayType(StringType())),
])

REPO_PAGES = StructType([
    StructField("repo_name", StringType()),
    StructField("attempt", IntegerType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("html", StringType()),
])

EDGES = StructType([
    StructField("src", StringType()),
    StructField("dst", StringType()),
    StructField("weight", LongType()),
])

NODES = StructType([
    StructField("id", StringType()),
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("rank", DoubleType()),
])

RUNS = StructType([
    StructField("damping", DoubleType()),
    StructField("speed", DoubleType()),
    StructField("iteration", IntegerType()),
    StructField("rank_converged", BooleanType()),
    StructField("layout_converged", BooleanType()),
])

RANKS = StructType([StructField("id", StringType()), StructField("rank", DoubleType())])

ADJACENCY = StructType([
    StructField("id", StringType()),
    StructField("total_weight", LongType()),
    StructField("neighbours", MapType(StringType(), DoubleType())),
])

# Named tables of a tables folder and their schemas.
TABLES = {
    "commit_log": COMMIT_LOG,
    "link_lines": LINK_LINES,
    "repo_catalog": REPOS,
    "user_catalog": USERS,
    "catalog_changes": CATALOG_CHANGES,
    "repo_pages": REPO_PAGES,
    "graph_edges": EDGES,
    "map_nodes": NODES,
    "map_runs": RUNS,
}
