"""Scans of the workload's tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a tables folder with its fixed schema.

    A fixed schema skips inference; Parquet still prunes columns and pushes
    filters down to the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_commits(spark: SparkSession, path: str, fmt: str = "parquet",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Scan a commit log and flatten the committer record and repository list.

    Returns ``commit, email, name, repo_names`` plus any ``keep`` columns. Only
    the nested fields that are selected are read from Parquet.
    """
    reader = spark.read.format(fmt)
    if fmt in ("parquet", "json", "orc", "avro"):
        reader = reader.schema(schemas.COMMIT_LOG)
    return project_commits(reader.load(path), keep)


def project_commits(commit_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten a commit-log DataFrame: a null committer gives null email and name."""
    return commit_log.select(
        "commit",
        F.col("committer.email").alias("email"),
        F.col("committer.name").alias("name"),
        F.col("repo_name").alias("repo_names"),
        *keep,
    )
