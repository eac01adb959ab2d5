"""Jobs over the commit log: projections, links, identities, counts, exports.

Each job takes a Spark session and the folder that holds the workload's
tables, and returns a DataFrame. Export jobs also write their files to a new
folder (by default a fresh folder under the shared checkpoint location).
The ``*_SQL`` constants state the same results in SQL over the named tables,
for checking the jobs against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import commits as ops
from contribgraph.operators import related
from contribgraph.session import new_work_dir
from contribgraph.sources.sinks import write_tsv
from contribgraph.sources.tables import project_commits, read_table


def load_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat commit table ``commit, email, name, repo_names``."""
    return project_commits(read_table(spark, tables_dir, "commit_log"))


def commit_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit-log row with the committer and repository list flattened."""
    return load_commits(spark, tables_dir)


COMMIT_PROJECTION_SQL = """
SELECT "commit", committer.email AS email, committer.name AS name, repo_name AS repo_names
FROM commit_log
"""


def commit_repo_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commit and repository it belongs to (a multiset)."""
    return ops.commit_repo_pairs(load_commits(spark, tables_dir))


COMMIT_REPO_PAIRS_SQL = """
SELECT "commit", committer.email AS email, r AS repo_name
FROM commit_log, UNNEST(repo_name) AS t(r)
"""


def contribution_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits per (email, repository); a null-email group counts 0."""
    return ops.contribution_links(load_commits(spark, tables_dir))


CONTRIBUTION_LINKS_SQL = """
SELECT committer.email AS email, r AS repo_name, CAST(count(committer.email) AS BIGINT) AS commits
FROM commit_log, UNNEST(repo_name) AS t(r)
GROUP BY 1, 2
"""


def committer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (email, name) committer identities, nulls being values."""
    return ops.distinct_committers(load_commits(spark, tables_dir))


COMMITTER_IDENTITIES_SQL = """
SELECT DISTINCT committer.email AS email, committer.name AS name FROM commit_log
"""


def link_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of distinct (email, repository) links, null emails included."""
    return ops.count_link_pairs(load_commits(spark, tables_dir))


LINK_PAIR_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_links FROM (
  SELECT DISTINCT committer.email AS email, r AS repo_name
  FROM commit_log, UNNEST(repo_name) AS t(r))
"""


def approx_link_pair_count(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of the distinct (email, repository) links."""
    return ops.approx_link_pairs(load_commits(spark, tables_dir), rsd)


def approx_contributors_per_repo(spark: SparkSession, tables_dir: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of distinct committer emails per repository."""
    return ops.approx_contributors_per_repo(load_commits(spark, tables_dir), rsd)


def strong_links(spark: SparkSession, tables_dir: str, min_commits: int = 100,
                 strict: bool = True) -> DataFrame:
    """Links above a commit threshold (``>`` when strict, else ``>=``)."""
    links = ops.contribution_links(load_commits(spark, tables_dir))
    return ops.filter_links(links, min_commits, strict)


STRONG_LINKS_SQL = f"""
SELECT * FROM ({CONTRIBUTION_LINKS_SQL}) WHERE commits > 100
"""


def related_repositories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Discovery job: for every repository, the ``k`` whose contributors overlap most with its own."""
    return related.related_repositories(ops.contribution_links(load_commits(spark, tables_dir)), k)


RELATED_REPOSITORIES_SQL = f"""
WITH p AS (SELECT email, repo_name FROM ({CONTRIBUTION_LINKS_SQL})
           WHERE email IS NOT NULL AND email <> '' AND repo_name IS NOT NULL),
n AS (SELECT repo_name, count(*) AS n FROM p GROUP BY 1),
s AS (SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared
      FROM p a JOIN p b ON a.email = b.email AND a.repo_name <> b.repo_name GROUP BY 1, 2),
j AS (SELECT s.*, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS similarity
      FROM s JOIN n x ON x.repo_name = s.repo_name JOIN n y ON y.repo_name = s.related_repo)
SELECT repo_name, CAST(row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, shared DESC, related_repo) AS INTEGER)
  AS position, related_repo, shared AS shared_contributors, similarity
FROM j QUALIFY position <= 10
"""


def commit_sample(spark: SparkSession, tables_dir: str, target_rows: int = 1000, seed: int = 42) -> DataFrame:
    """Bernoulli sample of commit-log rows with an expected size of ``target_rows``."""
    log = read_table(spark, tables_dir, "commit_log")
    return ops.sample_rows(log, target_rows, seed)


def commit_log_to_link_file(spark: SparkSession, tables_dir: str, min_commits: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Export job: links of the commit log as a headerless TSV file.

    With ``min_commits`` set, only links with ``commits > min_commits`` are
    kept. The links are written once as Parquet, and both the TSV export and
    the returned rows come from that table, so the log is scanned once.
    """
    out_dir = out_dir or new_work_dir(spark, "links-export")
    links = ops.contribution_links(load_commits(spark, tables_dir))
    if min_commits is not None:
        links = ops.filter_links(links, min_commits, strict=True)
    table = f"{out_dir}/links.parquet"
    links.write.mode("errorifexists").parquet(table)
    stored = spark.read.schema(schemas.LINKS).parquet(table)
    write_tsv(stored, f"{out_dir}/links.tsv", ["email", "repo_name", "commits"])
    return stored


COMMIT_LOG_TO_LINK_FILE_SQL = CONTRIBUTION_LINKS_SQL


def committer_identity_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export job: distinct committer (email, name) pairs as headerless TSV."""
    out_dir = out_dir or new_work_dir(spark, "identities-export")
    ids = ops.distinct_committers(load_commits(spark, tables_dir))
    table = f"{out_dir}/committers.parquet"
    ids.write.mode("errorifexists").parquet(table)
    stored = spark.read.schema(schemas.COMMITTERS).parquet(table)
    write_tsv(stored, f"{out_dir}/committers.tsv", ["email", "name"])
    return stored


COMMITTER_IDENTITY_EXPORT_SQL = COMMITTER_IDENTITIES_SQL
