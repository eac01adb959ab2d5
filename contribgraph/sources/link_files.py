"""Readers of exported link files (``email<TAB>repo_name<TAB>commits`` lines).

Parsing is a handful of built-in string expressions over a line column, so a
link file of any size is read in parallel splits with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.functions.text import parse_integer, split_tabs, strip_ws


def classify_link_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Attach the parsed fields and a verdict to every line.

    A line is well-formed when splitting on tabs gives exactly three fields,
    both for the raw line and after outer white space is stripped. So an empty
    first or last field drops it while an empty middle field is kept. The
    verdict is ``ok``, ``dropped`` (not three fields) or ``bad_count`` (three
    fields but the count is not an integer).
    """
    three = (F.size(split_tabs(F.col(line_col))) == 3) & (F.size("_fields") == 3)
    # The fields are a column of their own, so that a line is split once and not for every column made of them.
    return (lines
            .withColumn("_fields", split_tabs(strip_ws(F.col(line_col))))
            .withColumn("_fields", F.when(three, F.col("_fields")))
            .withColumn("email", F.get("_fields", F.lit(0)))
            .withColumn("repo_name", F.get("_fields", F.lit(1)))
            .withColumn("commits", parse_integer(F.get("_fields", F.lit(2))))
            .withColumn("verdict",
                        F.when(F.col("_fields").isNull(), F.lit("dropped"))
                        .when(F.col("commits").isNull(), F.lit("bad_count"))
                        .otherwise(F.lit("ok")))
            .drop("_fields"))


def parse_link_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed links from well-formed lines, and the quarantined lines.

    Returns ``(links, quarantine)``. ``links`` has ``line_id, email, repo_name,
    commits``; repeated pairs stay separate rows. ``quarantine`` holds the
    three-field lines whose count is not an integer.
    """
    classified = classify_link_lines(lines)
    links = classified.where(F.col("verdict") == "ok").select("line_id", "email", "repo_name", "commits")
    quarantine = classified.where(F.col("verdict") == "bad_count").drop("email", "repo_name", "commits", "verdict")
    return links, quarantine


def read_link_text(spark: SparkSession, path: str) -> DataFrame:
    """Read link files as text lines: ``line_id, export_name, line``.

    Lines keep their carriage returns and outer white space; ``line_id`` is a
    unique id (not contiguous) and ``export_name`` the file the line came from.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("export_name"),
                    F.col("value").alias("line")))


def threshold_lines(lines: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Lines whose commit count reaches ``limit``, unchanged, and the quarantine.

    The raw line is split on tabs; lines without exactly three fields are
    skipped. The third field is read as an integer after trimming its white
    space, and a three-field line whose count is not an integer is quarantined.
    An empty first field does not drop a line here.
    """
    three = F.coalesce(F.size(split_tabs(F.col("line"))) == 3, F.lit(False))
    count = parse_integer(F.substring_index("line", "\t", -1))
    staged = lines.withColumn("_three", three).withColumn("_count", F.when(F.col("_three"), count))
    kept = staged.where(F.col("_three") & (F.col("_count") >= F.lit(limit))).drop("_three", "_count")
    quarantine = staged.where(F.col("_three") & F.col("_count").isNull()).drop("_three", "_count")
    return kept, quarantine
