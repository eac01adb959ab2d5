"""Catalog jobs: build, snapshot, look up, merge change feeds, rank and report.

The catalog is three keyed tables: repositories, users and links. Changes
arrive as a feed of keyed insert, update, delete and (for links) add rows;
they apply per exact key in order of ``(seq, change_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import commits as commit_ops
from contribgraph.operators import keyed
from contribgraph.operators.catalog_merge import (ORDER, merge_link_changes, merge_repo_changes,
                                                  merge_user_changes, repo_insert_values,
                                                  repo_update_values, with_order)
from contribgraph.operators.change_audit import change_outcomes
from contribgraph.operators.crawl import crawl_outcomes, enrich_catalog
from contribgraph.operators.reports import catalog_stats as stats_of
from contribgraph.operators.reports import set_weights, top_by_weight
from contribgraph.plans.commit_jobs import CONTRIBUTION_LINKS_SQL, load_commits
from contribgraph.plans.ranking_jobs import PAGERANK_FIXED_STEPS_SQL, pagerank_fixed_steps
from contribgraph.session import new_work_dir
from contribgraph.sources.link_files import classify_link_lines
from contribgraph.sources.snapshots import Catalog, load_catalog, save_catalog
from contribgraph.sources.tables import read_table

COUNTERS = schemas.REPO_COUNTERS


def changes_of(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Change-feed rows of one entity, with ``_order = (seq, change_id)``."""
    return with_order(read_table(spark, tables_dir, "catalog_changes").where(F.col("entity") == entity))


def catalog_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's link table: commit-log links without null or empty emails."""
    return commit_ops.drop_unnamed(commit_ops.contribution_links(load_commits(spark, tables_dir)))


CATALOG_LINKS_SQL = f"SELECT * FROM ({CONTRIBUTION_LINKS_SQL}) WHERE email IS NOT NULL AND email <> ''"


def links_with_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-log links without those whose email is null; an empty email is a contributor like any other."""
    return commit_ops.contribution_links(load_commits(spark, tables_dir)).where(F.col("email").isNotNull())


LINKS_WITH_EMAIL_SQL = f"SELECT * FROM ({CONTRIBUTION_LINKS_SQL}) WHERE email IS NOT NULL"


def build_catalog(commits: DataFrame) -> Catalog:
    """Repository, user and link tables from a flat commit table.

    Users are named by their smallest non-null committer name for that exact
    email. Keys are unique in every table, and every link's endpoints are keys.
    """
    links = commit_ops.drop_unnamed(commit_ops.contribution_links(commits))
    repos = links.select("repo_name").distinct().select(
        "repo_name", F.lit(0.0).alias("weight"), *[F.lit(None).cast("bigint").alias(c) for c in COUNTERS])
    names = (commits.where(F.col("name").isNotNull()).groupBy("email").agg(F.min("name").alias("name")))
    users = (links.select("email").distinct().join(names, "email", "left")
             .select("email", F.lit(0.0).alias("weight"), "name", F.lit(0).cast("bigint").alias("age")))
    return Catalog(repos, users, links)


def catalog_build_from_commits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalog load: build repos, users and links from the commit log and save them."""
    out_dir = out_dir or new_work_dir(spark, "catalog")
    catalog = build_catalog(load_commits(spark, tables_dir))
    save_catalog(catalog, out_dir)
    return load_catalog(spark, out_dir).links


CATALOG_BUILD_FROM_COMMITS_SQL = CATALOG_LINKS_SQL


def catalog_snapshot_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the repo and user catalogs (and an empty link table), load them back.

    Also opens a location that was never written, which gives empty typed
    tables. Returns the loaded repository table.
    """
    out_dir = out_dir or new_work_dir(spark, "catalog-snapshot")
    repos = read_table(spark, tables_dir, "repo_catalog")
    users = read_table(spark, tables_dir, "user_catalog")
    links = spark.createDataFrame([], schemas.LINKS)
    save_catalog(Catalog(repos, users, links), f"{out_dir}/saved")
    fresh = load_catalog(spark, f"{out_dir}/never-written")
    if fresh.repos.schema != schemas.REPOS or fresh.users.schema != schemas.USERS:
        raise AssertionError("an unwritten catalog location must open as empty typed tables")
    return load_catalog(spark, f"{out_dir}/saved").repos


CATALOG_SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM repo_catalog"


def catalog_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of every repository that was crawled (exact names)."""
    repos = read_table(spark, tables_dir, "repo_catalog")
    pages = read_table(spark, tables_dir, "repo_pages")
    return keyed.lookup_rows(repos, pages, "repo_name")


CATALOG_LOOKUP_SQL = """
SELECT * FROM repo_catalog WHERE repo_name IN (SELECT repo_name FROM repo_pages)
"""


def repos_of_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every contributor named in the user change feed."""
    links = commit_ops.contribution_links(load_commits(spark, tables_dir))
    emails = changes_of(spark, tables_dir, "user").where(F.col("email").isNotNull()).select("email")
    return keyed.lookup_rows(links, emails, "email")


REPOS_OF_CONTRIBUTORS_SQL = f"""
SELECT * FROM ({CONTRIBUTION_LINKS_SQL})
WHERE email IN (SELECT email FROM catalog_changes WHERE entity = 'user' AND email IS NOT NULL)
"""


def contributors_of_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every repository in the catalog, null-email group included."""
    links = commit_ops.contribution_links(load_commits(spark, tables_dir))
    repos = read_table(spark, tables_dir, "repo_catalog")
    return keyed.lookup_rows(links, repos, "repo_name").select("repo_name", "email", "commits")


CONTRIBUTORS_OF_REPOS_SQL = f"""
SELECT repo_name, email, commits FROM ({CONTRIBUTION_LINKS_SQL})
WHERE repo_name IN (SELECT repo_name FROM repo_catalog)
"""


def catalog_insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert repositories from insert changes whose key is new; existing rows stay."""
    repos = read_table(spark, tables_dir, "repo_catalog")
    batch = (changes_of(spark, tables_dir, "repo").where(F.col("op") == "insert")
             .select("repo_name", ORDER, *[v.alias(c) for c, v in repo_insert_values().items()]))
    return keyed.insert_missing(repos, batch, "repo_name", ORDER)


CATALOG_INSERT_MISSING_SQL = f"""
WITH b AS (
  SELECT repo_name, arg_min(repo_stats, (seq, change_id)) AS s FROM catalog_changes
  WHERE entity = 'repo' AND op = 'insert' AND repo_name IS NOT NULL GROUP BY repo_name)
SELECT * FROM repo_catalog
UNION ALL
SELECT b.repo_name, 0.0 AS weight, {", ".join(f"s.{c} AS {c}" for c in COUNTERS)}
FROM b WHERE b.repo_name NOT IN (SELECT repo_name FROM repo_catalog)
"""


def catalog_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply repository updates to existing rows, overwriting only listed columns."""
    repos = read_table(spark, tables_dir, "repo_catalog")
    batch = changes_of(spark, tables_dir, "repo").where(F.col("op") == "update")
    return keyed.update_rows(repos, batch, "repo_name", ORDER, repo_update_values())


def _update_sql() -> str:
    cols = ["weight"] + COUNTERS
    aggs = []
    outs = []
    for c in cols:
        value = "weight" if c == "weight" else f"repo_stats.{c}"
        aggs.append(f"arg_max({{'v': {value}}}, (seq, change_id)) FILTER (WHERE list_contains(fields, '{c}')) AS u_{c}")
        outs.append(f"CASE WHEN u.u_{c} IS NOT NULL THEN u.u_{c}.v ELSE r.{c} END AS {c}")
    return f"""
WITH u AS (SELECT repo_name, {", ".join(aggs)} FROM catalog_changes
           WHERE entity = 'repo' AND op = 'update' GROUP BY repo_name)
SELECT r.repo_name, {", ".join(outs)}
FROM repo_catalog r LEFT JOIN u ON r.repo_name = u.repo_name
"""


CATALOG_UPDATE_ROWS_SQL = _update_sql()


def catalog_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repositories named by delete changes; links are not touched."""
    repos = read_table(spark, tables_dir, "repo_catalog")
    keys = changes_of(spark, tables_dir, "repo").where(F.col("op") == "delete")
    return keyed.delete_rows(repos, keys, "repo_name")


CATALOG_DELETE_ROWS_SQL = """
SELECT * FROM repo_catalog WHERE repo_name NOT IN (
  SELECT repo_name FROM catalog_changes WHERE entity = 'repo' AND op = 'delete' AND repo_name IS NOT NULL)
"""


def repo_catalog_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole merge job: replay all repository changes onto the catalog and save it."""
    out_dir = out_dir or new_work_dir(spark, "repo-merge")
    merged = merge_repo_changes(read_table(spark, tables_dir, "repo_catalog"),
                                changes_of(spark, tables_dir, "repo"))
    merged.write.mode("errorifexists").parquet(f"{out_dir}/repos")
    return spark.read.schema(schemas.REPOS).parquet(f"{out_dir}/repos")


def user_catalog_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole merge job: replay all user changes onto the user catalog and save it."""
    out_dir = out_dir or new_work_dir(spark, "user-merge")
    merged = merge_user_changes(read_table(spark, tables_dir, "user_catalog"),
                                changes_of(spark, tables_dir, "user"))
    merged.write.mode("errorifexists").parquet(f"{out_dir}/users")
    return spark.read.schema(schemas.USERS).parquet(f"{out_dir}/users")


def link_catalog_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole merge job: replay all link changes onto the commit log's link table."""
    out_dir = out_dir or new_work_dir(spark, "link-merge")
    merged = merge_link_changes(catalog_links(spark, tables_dir), changes_of(spark, tables_dir, "link"))
    merged.write.mode("errorifexists").parquet(f"{out_dir}/links")
    return spark.read.schema(schemas.LINKS).parquet(f"{out_dir}/links")


def link_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the feed's link additions to the commit log's links, inserting new pairs."""
    batch = (changes_of(spark, tables_dir, "link").where(F.col("op") == "add")
             .dropDuplicates(["change_id"]).select("email", "repo_name", "commits"))
    return keyed.accumulate_links(links_with_email(spark, tables_dir), batch)


LINK_ACCUMULATE_SQL = f"""
WITH b AS (SELECT DISTINCT ON (change_id) email, repo_name, coalesce(commits, 1) AS commits
           FROM catalog_changes WHERE entity = 'link' AND op = 'add'
           AND email IS NOT NULL AND repo_name IS NOT NULL)
SELECT email, repo_name, CAST(sum(commits) AS BIGINT) AS commits FROM (
  SELECT email, repo_name, commits FROM ({LINKS_WITH_EMAIL_SQL}) UNION ALL SELECT * FROM b)
GROUP BY 1, 2
"""


def catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three catalog tables and the global commit total."""
    return stats_of(read_table(spark, tables_dir, "repo_catalog"),
                    read_table(spark, tables_dir, "user_catalog"),
                    links_with_email(spark, tables_dir))


CATALOG_STATS_SQL = f"""
SELECT (SELECT count(*) FROM repo_catalog) AS n_repos, (SELECT count(*) FROM user_catalog) AS n_users,
       (SELECT count(*) FROM ({LINKS_WITH_EMAIL_SQL})) AS n_links,
       (SELECT CAST(sum(commits) AS BIGINT) FROM ({LINKS_WITH_EMAIL_SQL})) AS total_commits
"""


def catalog_top_repos(spark: SparkSession, tables_dir: str, k: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Store fresh 20-step ranks into repository weights; list by weight."""
    out_dir = out_dir or new_work_dir(spark, "top-repos")
    ranks = pagerank_fixed_steps(spark, tables_dir, 20)
    updated = set_weights(read_table(spark, tables_dir, "repo_catalog"), "repo_name", ranks)
    updated.write.mode("errorifexists").parquet(f"{out_dir}/repos")
    stored = spark.read.schema(schemas.REPOS).parquet(f"{out_dir}/repos")
    return top_by_weight(stored, "repo_name", k).select("repo_name", "weight", "position")


def catalog_top_users(spark: SparkSession, tables_dir: str, k: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Store fresh 20-step ranks into user weights; list by weight."""
    out_dir = out_dir or new_work_dir(spark, "top-users")
    ranks = pagerank_fixed_steps(spark, tables_dir, 20)
    updated = set_weights(read_table(spark, tables_dir, "user_catalog"), "email", ranks)
    updated.write.mode("errorifexists").parquet(f"{out_dir}/users")
    stored = spark.read.schema(schemas.USERS).parquet(f"{out_dir}/users")
    return top_by_weight(stored, "email", k).select("email", "name", "weight", "position")


def _top_sql(table: str, key: str, extra: str) -> str:
    return f"""
WITH ranks AS ({PAGERANK_FIXED_STEPS_SQL}),
w AS (SELECT t.{key}, {extra} coalesce(r.rank, t.weight) AS weight FROM {table} t LEFT JOIN ranks r ON r.id = t.{key})
SELECT {key}, {extra} weight, CAST(row_number() OVER (ORDER BY weight DESC, {key} ASC) AS INTEGER) AS position FROM w
"""


CATALOG_TOP_REPOS_SQL = _top_sql("repo_catalog", "repo_name", "")
CATALOG_TOP_USERS_SQL = _top_sql("user_catalog", "email", "t.name AS name,").replace(
    "SELECT email, t.name AS name, weight", "SELECT email, name, weight")


def link_file_catalog_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole load job: add the links of exported link files to the catalog's link table.

    Every well-formed line adds its commits, whatever their sign, to the link
    with exactly its email and repository, or makes that link. All other lines
    are set aside unchanged in ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "link-load")
    lines = read_table(spark, tables_dir, "link_lines")
    judged = classify_link_lines(lines)
    judged.where("verdict != 'ok'").select(*lines.columns).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    loaded = keyed.accumulate_links(catalog_links(spark, tables_dir), judged.where("verdict = 'ok'"))
    loaded.write.mode("errorifexists").parquet(f"{out_dir}/links")
    return spark.read.schema(schemas.LINKS).parquet(f"{out_dir}/links")


def links_without_ends(catalog: Catalog) -> DataFrame:
    """Links whose contributor or repository isn't in the catalog, with ``user_missing`` and ``repo_missing``.

    Names have to match exactly; a null repository name counts as missing.
    """
    users = catalog.users.select("email", F.lit(False).alias("_no_user"))
    repos = catalog.repos.select("repo_name", F.lit(False).alias("_no_repo"))
    return (catalog.links.join(users, "email", "left").join(repos, "repo_name", "left")
            .select("email", "repo_name", "commits", F.coalesce("_no_user", F.lit(True)).alias("user_missing"),
                    F.coalesce("_no_repo", F.lit(True)).alias("repo_missing"))
            .where("user_missing OR repo_missing"))


def catalog_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity check: links that point at nothing after the whole change feed.

    Deleting a user or repository leaves its links, and nothing keeps a change
    from adding links to names that the catalog never had.
    """
    return links_without_ends(Catalog(repo_catalog_merge(spark, tables_dir), user_catalog_merge(spark, tables_dir),
                                      link_catalog_merge(spark, tables_dir)))


def catalog_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed audit: whether each change takes effect on the catalog and, if not, why."""
    repos = read_table(spark, tables_dir, "repo_catalog").select(F.lit("repo").alias("entity"), F.lit("").alias("email"), "repo_name")
    users = read_table(spark, tables_dir, "user_catalog").select(F.lit("user").alias("entity"), "email", F.lit("").alias("repo_name"))
    links = (catalog_links(spark, tables_dir).where(F.col("repo_name").isNotNull())
             .select(F.lit("link").alias("entity"), "email", "repo_name"))
    return change_outcomes(read_table(spark, tables_dir, "catalog_changes"), repos.unionAll(users).unionAll(links))


CATALOG_CHANGE_AUDIT_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_id) change_id, seq, entity, op, CASE WHEN entity = 'repo' THEN '' ELSE email END AS e,
                  CASE WHEN entity = 'user' THEN '' ELSE repo_name END AS r FROM catalog_changes),
u AS (SELECT *, e IS NOT NULL AND r IS NOT NULL AND (entity IN ('repo', 'user') AND op IN ('insert', 'update', 'delete')
                OR entity = 'link' AND op IN ('add', 'update', 'delete')) AS usable FROM c),
present AS (SELECT 'repo' AS entity, '' AS e, repo_name AS r FROM repo_catalog UNION ALL SELECT 'user', email, '' FROM user_catalog
            UNION ALL SELECT 'link', email, repo_name FROM ({CATALOG_LINKS_SQL})),
w AS (SELECT u.*, coalesce(last_value(CASE WHEN op = 'delete' THEN false WHEN op <> 'update' THEN true END IGNORE NULLS)
        OVER (PARTITION BY entity, e, r ORDER BY seq, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        (entity, e, r) IN (SELECT (entity, e, r) FROM present)) AS there FROM u WHERE usable)
SELECT change_id, entity, op, CASE WHEN op = 'insert' AND there THEN 'key_exists'
  WHEN op IN ('update', 'delete') AND NOT there THEN 'key_missing' ELSE 'applied' END AS outcome FROM w
UNION ALL SELECT change_id, entity, op, 'unusable' FROM u WHERE usable IS NOT TRUE
"""


def catalog_full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole refresh: catalog from the commit log, with crawled counters, and ranks as weights.

    Crawled repositories without commits are added. All three tables are saved
    to ``out_dir``; the repositories are returned. What has no rank weighs 0.
    """
    out_dir = out_dir or new_work_dir(spark, "catalog-refresh")
    catalog = build_catalog(load_commits(spark, tables_dir))
    ranks = pagerank_fixed_steps(spark, tables_dir, 20)
    repos = enrich_catalog(catalog.repos, crawl_outcomes(read_table(spark, tables_dir, "repo_pages")))
    save_catalog(Catalog(set_weights(repos, "repo_name", ranks), set_weights(catalog.users, "email", ranks), catalog.links), out_dir)
    return load_catalog(spark, out_dir).repos
