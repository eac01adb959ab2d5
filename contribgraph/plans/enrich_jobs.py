"""Enrichment jobs: repository pages -> counters -> outcomes -> catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contribgraph import schemas
from contribgraph.operators import crawl
from contribgraph.session import new_work_dir
from contribgraph.sources.tables import read_table


def page_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine typed activity counters and age for every fetched page."""
    return crawl.page_counters(read_table(spark, tables_dir, "repo_pages"))


def crawl_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per repository (exact name) from all of its fetch attempts."""
    return crawl.crawl_outcomes(read_table(spark, tables_dir, "repo_pages"))


def crawl_retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories that still need another fetch."""
    pages = read_table(spark, tables_dir, "repo_pages")
    return crawl.retry_list(pages, crawl.crawl_outcomes(pages))


def crawl_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose fetches ended in a final error, with the attempt that decided it.

    A repository fails when its earliest attempt that was not an incomplete
    page is a 404 (``not_found``) or another non-200 status (``http_error``).
    """
    return crawl.failures(crawl.crawl_outcomes(read_table(spark, tables_dir, "repo_pages")))


def catalog_enrich_from_crawl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole enrichment job: parse pages, resolve attempts, update the catalog.

    Outcomes are written once and reused by the three outputs: the enriched
    catalog, the retry list and the repositories that ended in an error.
    """
    out_dir = out_dir or new_work_dir(spark, "enrich")
    pages = read_table(spark, tables_dir, "repo_pages")
    crawl.crawl_outcomes(pages).write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    repos = read_table(spark, tables_dir, "repo_catalog")
    crawl.enrich_catalog(repos, outcomes).write.mode("errorifexists").parquet(f"{out_dir}/repos")
    crawl.retry_list(pages, outcomes).write.mode("errorifexists").parquet(f"{out_dir}/retry")
    crawl.failures(outcomes).write.mode("errorifexists").parquet(f"{out_dir}/failed")
    return spark.read.schema(schemas.REPOS).parquet(f"{out_dir}/repos")
