"""Ranking jobs: the contributor-repository graph of the commit log, link files,
and the published leaderboard report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import commits as commit_ops
from contribgraph.operators import graph as graph_ops
from contribgraph.operators import rank as rank_ops
from contribgraph.operators.reports import global_positions, leaderboard
from contribgraph.plans.commit_jobs import CONTRIBUTION_LINKS_SQL, commit_log_to_link_file, load_commits
from contribgraph.plans.rank_sql import fixed_steps_sql
from contribgraph.session import new_work_dir, path_exists, table_path
from contribgraph.sources.link_files import classify_link_lines, read_link_text, threshold_lines
from contribgraph.sources.link_files import parse_link_lines as parse_lines
from contribgraph.sources.sinks import require_new_folder, write_ranks, write_whole
from contribgraph.sources.tables import project_commits, read_table


def commit_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected weighted edges of the commit log's contributor-repository links."""
    links = commit_ops.contribution_links(load_commits(spark, tables_dir))
    return graph_ops.undirected_edges(links)


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named link as two directed edges of equal weight."""
    return commit_graph_edges(spark, tables_dir)


COMMIT_EDGES_SQL = f"""
SELECT email AS src, repo_name AS dst, commits AS weight FROM ({CONTRIBUTION_LINKS_SQL}) l
WHERE email IS NOT NULL AND email <> '' AND repo_name IS NOT NULL
UNION ALL
SELECT repo_name AS src, email AS dst, commits AS weight FROM ({CONTRIBUTION_LINKS_SQL}) l
WHERE email IS NOT NULL AND email <> '' AND repo_name IS NOT NULL
"""

UNDIRECTED_EDGES_SQL = COMMIT_EDGES_SQL


def pagerank_fixed_steps(spark: SparkSession, tables_dir: str, iterations: int = 20,
                         damping: float = rank_ops.DAMPING) -> DataFrame:
    """Weighted PageRank of the commit-log graph after a fixed number of steps."""
    return rank_ops.pagerank(commit_graph_edges(spark, tables_dir), iterations, damping)


PAGERANK_FIXED_STEPS_SQL = fixed_steps_sql(COMMIT_EDGES_SQL, 20)


def yearly_rank_history(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """``year, id, rank``: ranks of all contributors and repositories as of the end of each year.

    A year's graph holds the links of all commits dated in it or before (UTC).
    The years are ranked together, as separate parts of one graph, so the loop
    runs only once. Ids are numbered before links are repeated for later years:
    a vertex is its year (upper 24 bits) and the number of its id.
    """
    day = F.floor(F.unix_micros("date") / 86_400_000_000).cast("int")
    commits = (project_commits(read_table(spark, tables_dir, "commit_log"), ("committer.date",))
               .where("date IS NOT NULL AND email IS NOT NULL AND email != ''"))
    path = new_work_dir(spark, "yearly-links")
    (commits.select(F.year(F.date_from_unix_date(day)).alias("made"), "email", F.explode("repo_names").alias("repo_name"))
     .where("repo_name IS NOT NULL").groupBy("made", "email", "repo_name").agg(F.count(F.lit(1)).alias("commits")).write.parquet(path))
    links = spark.read.parquet(path)
    years = sorted(r.made for r in links.select("made").distinct().collect())  # calendar years, so always few
    ids = links.select(F.explode(F.array("email", "repo_name")).alias("id")).distinct()
    ids = global_positions(ids, ["id"]).select("id", F.col("position").alias("number"))
    for name in ("email", "repo_name"):
        links = links.join(ids.withColumnRenamed("id", name), name).drop(name).withColumnRenamed("number", name)
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda year: year >= F.col("made"))
    in_year = lambda name: (F.shiftleft(F.col("year").cast("long"), 40) + F.col(name)).alias(name)
    links = links.withColumn("year", F.explode(later)).select(in_year("email"), in_year("repo_name"), "commits")
    ranks = rank_ops.pagerank(graph_ops.undirected_edges(links), iterations)
    return (ranks.select(F.shiftright("id", 40).cast("int").alias("year"), F.col("id").bitwiseAND(F.lit(2 ** 40 - 1)).alias("number"), "rank")
            .join(ids, "number").select("year", "id", "rank"))


def pagerank_converged(spark: SparkSession, tables_dir: str, threshold: float = 1.0,
                       max_iterations: int | None = None, state_dir: str | None = None) -> DataFrame:
    """PageRank of the commit-log graph until the total change drops below ``threshold``.

    A ``state_dir`` that holds the steps of a stopped run is resumed from its
    last completed step.
    """
    return rank_ops.pagerank_converged(commit_graph_edges(spark, tables_dir), threshold,
                                       max_iterations, state_dir=state_dir)


def pagerank_trace(spark: SparkSession, tables_dir: str, threshold: float = 1.0,
                   max_iterations: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Ranks of every iteration of a converging run, written partitioned by iteration."""
    out_dir = out_dir or new_work_dir(spark, "pagerank-trace")
    if not threshold > 0:
        raise ValueError("threshold must be > 0")
    if max_iterations is not None and max_iterations < 0:
        raise ValueError("max_iterations must not be negative")
    run = rank_ops.run_pagerank(commit_graph_edges(spark, tables_dir), max_iterations=max_iterations or None,
                                threshold=threshold, state_dir=f"{out_dir}/state")
    trace_path = f"{out_dir}/trace"
    run.trace().write.mode("errorifexists").partitionBy("iteration").parquet(trace_path)
    return (spark.read.parquet(trace_path)
            .select(F.col("iteration").cast("int"), "id", "rank"))


def pagerank_warm_start(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """Continue ranking the commit-log graph from the ranks saved in the map."""
    edges = commit_graph_edges(spark, tables_dir)
    saved = read_table(spark, tables_dir, "map_nodes").select("id", "rank")
    vertices = graph_ops.graph_vertices(edges)
    run = rank_ops.run_pagerank(edges, vertices=vertices, initial=saved,
                                max_iterations=iterations, threshold=None)
    return run.ranks


PAGERANK_WARM_START_SQL = fixed_steps_sql(
    COMMIT_EDGES_SQL, 20, start_sql="SELECT id, rank FROM map_nodes WHERE rank IS NOT NULL")


def contribution_leaderboard(spark: SparkSession, tables_dir: str, min_commits: int = 100,
                             k: int = 10, iterations: int = 20, out_dir: str | None = None) -> DataFrame:
    """The published report: top k repositories and contributors by rank.

    Links with more than ``min_commits`` commits are ranked for
    ``iterations`` steps from all ones; users are labelled with their
    smallest recorded name. The report is written as Parquet and returned.
    """
    out_dir = out_dir or new_work_dir(spark, "leaderboard")
    commits = load_commits(spark, tables_dir)
    links = commit_ops.filter_links(
        commit_ops.drop_unnamed(commit_ops.contribution_links(commits)), min_commits, strict=True)
    links = links.where(F.col("repo_name").isNotNull())
    edges = graph_ops.undirected_edges(links)
    ranks = rank_ops.pagerank(edges, iterations)
    report = leaderboard(ranks, links, commits.select("email", "name"), k)
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def contribution_leaderboard_sql(min_commits: int = 100, k: int = 10, iterations: int = 20) -> str:
    """SQL of the leaderboard report."""
    strong = f"SELECT * FROM ({CONTRIBUTION_LINKS_SQL}) WHERE email IS NOT NULL AND email <> '' " \
             f"AND repo_name IS NOT NULL AND commits > {min_commits}"
    edges = (f"SELECT email AS src, repo_name AS dst, commits AS weight FROM ({strong}) "
             f"UNION ALL SELECT repo_name, email, commits FROM ({strong})")
    ranks = fixed_steps_sql(edges, iterations)
    return f"""
WITH ranks AS ({ranks}),
kinds AS (SELECT DISTINCT repo_name AS id, 'repo' AS kind FROM ({strong})
          UNION SELECT DISTINCT email AS id, 'user' AS kind FROM ({strong})),
names AS (SELECT committer.email AS id, min(committer.name) AS name FROM commit_log
          WHERE committer.name IS NOT NULL GROUP BY 1),
typed AS (SELECT r.id, r.rank, k.kind,
                 row_number() OVER (PARTITION BY k.kind ORDER BY round(r.rank, 9) DESC, r.id ASC) AS position
          FROM ranks r JOIN kinds k ON r.id = k.id)
SELECT t.kind, CAST(t.position AS INTEGER) AS position, t.id,
       CASE WHEN t.kind = 'user' THEN coalesce(n.name, t.id) ELSE t.id END AS label, t.rank
FROM typed t LEFT JOIN names n ON n.id = t.id
WHERE t.position <= {k}
"""


CONTRIBUTION_LEADERBOARD_SQL = contribution_leaderboard_sql()


def parse_link_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed links from exported link lines; bad counts are quarantined with their line_id."""
    out_dir = out_dir or new_work_dir(spark, "link-lines")
    links, quarantine = parse_lines(read_table(spark, tables_dir, "link_lines"))
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return links


def copy_strong_lines(lines: DataFrame, limit: int, out_dir: str) -> DataFrame:
    """Copy link lines whose count reaches ``limit``, unchanged, to ``<out_dir>/links.txt``.

    ``lines`` is a table of link lines or a link file read with
    ``read_link_text``. Lines with a malformed count go to ``quarantine``.
    """
    spark = lines.sparkSession
    kept, quarantine = threshold_lines(lines, limit)
    kept.write.mode("errorifexists").parquet(f"{out_dir}/kept.parquet")
    stored = spark.read.parquet(f"{out_dir}/kept.parquet")
    require_new_folder(spark, f"{out_dir}/links.txt")
    stored.select("line").write.text(f"{out_dir}/links.txt")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return stored


def link_file_threshold(spark: SparkSession, tables_dir: str, limit: int = 2,
                        out_dir: str | None = None) -> DataFrame:
    """Sampling script: copy lines whose count reaches ``limit``, unchanged, to a smaller file."""
    return copy_strong_lines(read_table(spark, tables_dir, "link_lines"), limit,
                             out_dir or new_work_dir(spark, "link-threshold"))


def link_file_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Undirected edges of well-formed link lines, and the quarantined lines.

    Lines with a non-integer or negative count are quarantined. The fields are
    read once and stored, since each filter on them would read them again.
    """
    spark = lines.sparkSession
    path = new_work_dir(spark, "read-links")
    fields = classify_link_lines(lines).select("line_id", "email", "repo_name", "commits", "verdict")
    fields.write.parquet(path)
    stored = spark.read.schema(fields.schema).parquet(path)
    quarantine = stored.where((F.col("verdict") == "bad_count") | (F.col("commits") < 0)).select("line_id")
    kept = stored.where(F.col("commits") >= 0)
    return graph_ops.undirected_edges(kept, "email", "repo_name", "commits"), quarantine


def _keep_settings(lines: DataFrame, out_dir: str, threshold: float, max_iterations: int | None) -> None:
    """Note what a run works on in ``<out_dir>/settings``; refuse to resume one with other settings or lines."""
    spark = lines.sparkSession
    mine = (lines.agg(F.count("line").alias("n_lines"), F.sum(F.shiftright(F.xxhash64("line"), 20)).alias("line_sum"))
            .select(F.lit(float(threshold)).alias("threshold"), F.lit(max_iterations or 0).alias("max_iterations"),
                    "n_lines", "line_sum"))
    path = f"{out_dir}/settings"
    if not path_exists(spark, path):
        write_whole(spark, path, mine.write.parquet)
    elif spark.read.parquet(path).first() != mine.first():
        raise ValueError(f"{out_dir} holds a run with other settings or other input; give a new folder")


def rank_link_lines(lines: DataFrame, out_dir: str, threshold: float = 1.0, max_iterations: int | None = None,
                    trace: bool = False) -> DataFrame:
    """Rank the graph of link lines (a table, or a link file read with ``read_link_text``) until it settles.

    Writes ``id<TAB>rank`` lines, highest rank first, to ``<out_dir>/ranks``
    and the quarantined lines to ``<out_dir>/quarantine``. A finished output is
    never written again. Rerunning with the same ``out_dir`` after a stop
    resumes from the last completed step; other settings or lines are refused.
    With ``trace``, returns ``(iteration, id, rank)`` for every iteration and
    writes one folder of ranks per iteration.
    """
    if not threshold > 0:
        raise ValueError("threshold must be > 0")
    if max_iterations is not None and max_iterations < 0:
        raise ValueError("max_iterations must not be negative")
    spark = lines.sparkSession
    ranks_out, trace_out = f"{out_dir}/ranks", f"{out_dir}/trace"
    require_new_folder(spark, trace_out if trace else ranks_out)
    _keep_settings(lines, out_dir, threshold, max_iterations)
    edges, quarantine = link_file_edges(lines)
    if not path_exists(spark, f"{out_dir}/quarantine"):
        write_whole(spark, f"{out_dir}/quarantine", quarantine.write.parquet)
    run = rank_ops.run_pagerank(edges, max_iterations=max_iterations or None, threshold=threshold,
                                state_dir=f"{out_dir}/state")
    if not path_exists(spark, ranks_out):
        write_whole(spark, ranks_out, lambda path: write_ranks(run.ranks, path))
    if trace:
        # One folder of ranks per iteration, from the all-ones start to the last step.
        write_whole(spark, trace_out, run.trace().write.partitionBy("iteration").parquet)
        return spark.read.parquet(trace_out).select(F.col("iteration").cast("int"), "id", "rank")
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def rank_link_file(spark: SparkSession, tables_dir: str, threshold: float = 1.0,
                   max_iterations: int | None = None, out_dir: str | None = None,
                   trace: bool = False) -> DataFrame:
    """Whole ranking job over the ``link_lines`` table; see :func:`rank_link_lines`."""
    source = table_path(tables_dir, "link_lines")
    if not path_exists(spark, source):
        raise FileNotFoundError(f"input link lines not found: {source}")
    return rank_link_lines(read_table(spark, tables_dir, "link_lines"), out_dir or new_work_dir(spark, "rank-links"),
                           threshold, max_iterations, trace)


def rank_link_file_trace(spark: SparkSession, tables_dir: str, threshold: float = 1.0,
                         max_iterations: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The ranking job in trace mode: ranks of every iteration."""
    return rank_link_file(spark, tables_dir, threshold, max_iterations, out_dir, trace=True)


def leaderboard_from_link_file(spark: SparkSession, tables_dir: str, iterations: int = 20, k: int = 10,
                               out_dir: str | None = None) -> DataFrame:
    """The top-k report ranked from exported link files instead of the commit log.

    Lines are kept as in :func:`parse_link_lines`; malformed or negative
    counts take no part. Each kept line adds its count to both directions of
    the contributor-repository edge, ranks run ``iterations`` steps from all
    ones, and the report lists the top k repositories and contributors. Link
    files carry no names, so every label is the id. The report is written as
    Parquet and returned.
    """
    out_dir = out_dir or new_work_dir(spark, "link-leaderboard")
    lines = read_table(spark, tables_dir, "link_lines")
    edges, _ = link_file_edges(lines)
    links, _ = parse_lines(lines)
    ranks = rank_ops.pagerank(edges, iterations)
    report = leaderboard(ranks, links.where(F.col("commits") >= 0), spark.createDataFrame([], schemas.COMMITTERS), k)
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def commit_log_file_ranking(spark: SparkSession, tables_dir: str, limit: int = 1, threshold: float = 1.0,
                            max_iterations: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole workflow over files: export the commit log's links, cut the file at ``limit`` commits, rank the rest.

    Each step reads the file that the one before it wrote (``export/links.tsv``,
    ``cut/links.txt``), so ids are what a reader of the files sees: null and
    empty emails drop out, as do values that hold a tab.
    """
    out_dir = out_dir or new_work_dir(spark, "file-ranking")
    commit_log_to_link_file(spark, tables_dir, out_dir=f"{out_dir}/export")
    copy_strong_lines(read_link_text(spark, f"{out_dir}/export/links.tsv"), limit, f"{out_dir}/cut")
    return rank_link_lines(read_link_text(spark, f"{out_dir}/cut/links.txt"), f"{out_dir}/ranked", threshold, max_iterations)
