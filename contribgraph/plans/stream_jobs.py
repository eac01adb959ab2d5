"""Streaming jobs run over a folder of tables until they have caught up.

Each function starts its stream over one table of ``tables_dir`` (a landing
folder of Parquet files, or a single file), runs until everything that has
landed is processed, and returns the table the stream maintains. Running it
again with the same ``out_dir`` resumes from the saved progress and only
processes files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contribgraph.plans.catalog_jobs import catalog_links
from contribgraph.session import new_work_dir, table_path
from contribgraph.sources.snapshots import Catalog
from contribgraph.sources.tables import read_table
from contribgraph.streaming import jobs


def streaming_link_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Commit counts per contributor and repository, kept current from the commit log stream."""
    out_dir = out_dir or new_work_dir(spark, "stream-link-counts")
    jobs.link_counts_stream(spark, table_path(tables_dir, "commit_log"), out_dir,
                            max_files_per_trigger).awaitTermination()
    return jobs.read_link_counts(spark, out_dir)


def streaming_rank_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, refresh_every: int = 10,
                           threshold: float = 1.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ranks of contributors and repositories, refreshed as commits stream in and once after the last one."""
    out_dir = out_dir or new_work_dir(spark, "stream-ranks")
    jobs.rank_refresh_stream(spark, table_path(tables_dir, "commit_log"), out_dir, refresh_every, threshold,
                             max_files_per_trigger).awaitTermination()
    jobs.refresh_ranks(spark, out_dir, threshold)
    return jobs.read_refreshed_ranks(spark, out_dir)


def streaming_committer_identities(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct committer identities, each appended once as commits stream in."""
    out_dir = out_dir or new_work_dir(spark, "stream-identities")
    jobs.committer_identities_stream(spark, table_path(tables_dir, "commit_log"), out_dir,
                                     max_files_per_trigger).awaitTermination()
    return jobs.read_committer_identities(spark, out_dir)


def link_lines_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Summed commit counts per contributor and repository from streamed link lines."""
    out_dir = out_dir or new_work_dir(spark, "stream-link-lines")
    jobs.link_lines_stream(spark, table_path(tables_dir, "link_lines"), out_dir,
                           max_files_per_trigger).awaitTermination()
    return jobs.read_link_line_counts(spark, out_dir)


def streaming_crawl_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-repository crawl outcomes, resolved as fetched pages stream in."""
    out_dir = out_dir or new_work_dir(spark, "stream-crawl")
    jobs.crawl_outcomes_stream(spark, table_path(tables_dir, "repo_pages"), out_dir,
                               max_files_per_trigger).awaitTermination()
    return jobs.read_crawl_outcomes(spark, out_dir)


def streaming_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Repository table after the streamed change feed is applied to the catalog.

    The starting state is the repository and user catalogs and the link table
    built from the commit log; the user and link tables are maintained too
    (see :func:`contribgraph.streaming.jobs.read_catalog_state`).
    """
    out_dir = out_dir or new_work_dir(spark, "stream-catalog")
    start = Catalog(read_table(spark, tables_dir, "repo_catalog"),
                    read_table(spark, tables_dir, "user_catalog"),
                    catalog_links(spark, tables_dir))
    jobs.catalog_changes_stream(spark, table_path(tables_dir, "catalog_changes"), start, out_dir,
                                max_files_per_trigger).awaitTermination()
    return jobs.read_catalog_state(spark, out_dir).repos
