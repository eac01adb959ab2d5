"""Enrichment from fetched repository pages: counters, outcomes, retry lists.

Pages are rows ``(repo_name, attempt, status, fetched_at, html)``, one per
fetch attempt. Parsing is the only Python step (an Arrow-batched pandas UDF
over the html column of status-200 rows); typing the counters, resolving
attempts and merging into the catalog are built-in expressions,
aggregations and joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from contribgraph.functions.page_counters import FIELDS, read_counters
from contribgraph.functions.text import parse_integer

COUNTERS = FIELDS + ["age"]

_PARSED = StructType([StructField("complete", BooleanType()), StructField("texts", ArrayType(StringType()))])


@pandas_udf(_PARSED)
def _parse_pages(html: pd.Series) -> pd.DataFrame:
    complete, texts = [], []
    for page in html:
        if page is None or (isinstance(page, float) and pd.isna(page)):
            complete.append(None)
            texts.append(None)
            continue
        ok, values = read_counters(page)
        complete.append(ok)
        texts.append(values)
    return pd.DataFrame({"complete": complete, "texts": texts})


def page_counters(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: ``complete`` and ten typed counters.

    Only status-200 pages with html are parsed. Counter text must read as an
    integer (``1.2k`` gives null); age is always 0. A page that was not fully
    rendered has ``complete = false`` and null counters; for other statuses, or
    a missing body, ``complete`` is null too.
    ``keep`` names input columns to carry along.
    """
    parsable = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = pages.withColumn("_p", F.when(parsable, _parse_pages(F.when(parsable, F.col("html")))))
    filled = parsable & F.coalesce(F.col("_p.complete"), F.lit(False))
    cols = [F.when(filled, parse_integer(F.get(F.col("_p.texts"), i))).alias(name)
            for i, name in enumerate(FIELDS)]
    cols.append(F.lit(0).cast("bigint").alias("age"))
    return parsed.select(
        "repo_name", "attempt", "status",
        F.when(parsable, F.coalesce(F.col("_p.complete"), F.lit(False))).alias("complete"),
        *cols, *keep)


def attempt_outcome(status: F.Column, html: F.Column, complete: F.Column) -> F.Column:
    """404 -> not_found, other non-200 -> http_error, 200 -> ok or incomplete."""
    return (F.when(status == 404, F.lit("not_found"))
            .when(status != 200, F.lit("http_error"))
            .when(html.isNotNull() & complete, F.lit("ok"))
            .otherwise(F.lit("incomplete")))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per attempt: counters plus ``outcome``."""
    counted = page_counters(pages.withColumn("_has_html", F.col("html").isNotNull()), keep=("_has_html",))
    return counted.withColumn("outcome", attempt_outcome(F.col("status"), F.col("_has_html"), F.col("complete")))


def attempt_summary(outcomes: DataFrame) -> DataFrame:
    """Per repository: ``winner`` (earliest attempt that is not incomplete) and ``last`` attempt.

    Both are order statistics that merge in any order, so the same
    aggregation serves a batch over all attempts and a stream whose attempts
    arrive out of order. ``min_by`` combines map-side, so repeated copies and
    hot repositories cost one row per task.
    """
    final = F.col("outcome") != "incomplete"
    winner = F.struct("outcome", "attempt", *COUNTERS)
    return outcomes.groupBy("repo_name").agg(
        F.min_by(F.when(final, winner), F.when(final, F.col("attempt"))).alias("winner"),
        F.max("attempt").alias("last"))


def finish_outcomes(summary: DataFrame) -> DataFrame:
    """Outcome rows from :func:`attempt_summary` rows.

    When no attempt is final the outcome is ``incomplete`` at the latest
    attempt. Counters come from the winner when it is ``ok``.
    """
    is_ok = F.col("winner.outcome") == "ok"
    return summary.select(
        "repo_name",
        F.coalesce(F.col("winner.outcome"), F.lit("incomplete")).alias("outcome"),
        F.coalesce(F.col("winner.attempt"), F.col("last")).cast("int").alias("attempt"),
        *[F.when(is_ok, F.col(f"winner.{c}")).cast("bigint").alias(c) for c in COUNTERS])


def resolve_attempts(outcomes: DataFrame) -> DataFrame:
    """One outcome per repository from all of its attempts.

    The winner is the earliest attempt that is not ``incomplete``; when all
    are incomplete the outcome is ``incomplete`` at the latest attempt.
    """
    return finish_outcomes(attempt_summary(outcomes))


def crawl_outcomes(pages: DataFrame) -> DataFrame:
    """Resolve every repository's fetch attempts into one outcome with counters."""
    return resolve_attempts(page_outcomes(pages))


def failures(outcomes: DataFrame) -> DataFrame:
    """Repositories whose deciding attempt ended in ``not_found`` or ``http_error``."""
    return outcomes.where(F.col("outcome").isin("not_found", "http_error")).select("repo_name", "outcome", "attempt")


def retry_list(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Repositories still incomplete, with their attempt count and latest fetch."""
    pending = outcomes.where(F.col("outcome") == "incomplete").select("repo_name")
    return (pages.join(pending, "repo_name", "left_semi").groupBy("repo_name")
            .agg(F.count_distinct("attempt").cast("bigint").alias("n_attempts"),
                 F.max("attempt").cast("int").alias("last_attempt"),
                 F.max("fetched_at").alias("last_fetched_at")))


def enrich_catalog(repos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Write the counters of ``ok`` repositories into the catalog.

    Matching rows take the ten counters (weight unchanged); ``ok``
    repositories missing from the catalog are added with weight 0.0. Nothing
    is deleted.
    """
    ok = outcomes.where(F.col("outcome") == "ok").select(
        "repo_name", *[F.col(c).alias(f"_n_{c}") for c in COUNTERS], F.lit(True).alias("_ok"))
    joined = repos.join(ok, "repo_name", "full_outer")
    cols = [F.col("repo_name"), F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")]
    for c in COUNTERS:
        cols.append(F.when(F.col("_ok").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)).cast("bigint").alias(c))
    return joined.select(*cols)
