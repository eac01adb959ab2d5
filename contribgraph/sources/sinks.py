"""Writers for tab-separated exports and rank files.

The text writer is used rather than the CSV writer: the CSV writer trims
values, escapes quotes and writes an empty string as ``""``, none of which a
plain TSV export wants.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.session import path_exists


class OutputExistsError(FileExistsError):
    """Raised when a job would write into a folder that already exists."""


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail when ``path`` exists, so a job never mixes its output with old files."""
    if path_exists(spark, path):
        raise OutputExistsError(f"output folder already exists: {path}")


def write_whole(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path`` and give it that name when it is complete.

    A job that is stopped while it writes leaves nothing at ``path``, so a
    restart can write it again. Fails if ``path`` exists.
    """
    require_new_folder(spark, path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    write(staging)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) or not fs.rename(to_path(staging), to_path(path)):
        raise OutputExistsError(f"output folder could not take its name: {path}")


def tsv_line(*cols: str) -> F.Column:
    """One tab-joined line; null becomes an empty field so columns never shift."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write rows as headerless, unquoted UTF-8 TSV to a new folder.

    Fails if the folder exists. Line order is the DataFrame's order within
    each output file.
    """
    spark = df.sparkSession
    require_new_folder(spark, path)
    cols = columns or df.columns
    df.select(tsv_line(*cols).alias("value")).write.mode("errorifexists").text(path)


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``id<TAB>rank`` lines, highest rank first, ties by id.

    The global sort is a range-partitioned shuffle, so the files read in order
    of their part numbers.
    """
    require_new_folder(ranks.sparkSession, path)
    ordered = ranks.orderBy(F.desc("rank"), F.asc("id"))
    ordered.select(tsv_line("id", "rank").alias("value")).write.mode("errorifexists").text(path)
