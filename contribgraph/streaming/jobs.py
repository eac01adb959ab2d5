"""Structured Streaming jobs over files that land in a folder.

Each job reads its source as a file stream with a fixed schema, keeps its
progress in a checkpoint folder under its output folder, and writes outputs
that a restart neither loses nor repeats:

* stateful aggregations (RocksDB state) in update mode, whose changed keys
  are upserted per micro-batch (:mod:`contribgraph.streaming.batch_tables`);
* an iterative ranking every few batches, which starts from its last result;
* stateless per-batch partial sums, added up on read;
* a de-duplicating file sink (Spark's own exactly-once file log);
* a per-batch replay of the catalog change feed over the keys a batch
  touches.

Every ``*_stream`` function starts the query and returns it. With
``until_caught_up`` it processes what has landed and stops (a scheduled
incremental run); otherwise it keeps polling every ``interval``. Starting it
again on the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from contribgraph import schemas
from contribgraph.operators import commits as commit_ops
from contribgraph.operators import crawl
from contribgraph.operators.catalog_merge import (merge_link_changes, merge_repo_changes,
                                                  merge_user_changes, with_order)
from contribgraph.operators.graph import undirected_edges
from contribgraph.operators.rank import run_pagerank
from contribgraph.session import is_file, path_exists
from contribgraph.sources.link_files import classify_link_lines
from contribgraph.sources.snapshots import Catalog
from contribgraph.sources.tables import project_commits
from contribgraph.streaming.batch_tables import (committed_folder, last_batch, read_batches, read_latest,
                                                 read_summed, write_batch)

DELETED = "_deleted"


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A landing folder is used as it is. A single file becomes a glob that
    matches exactly that file, since the source lists folders or globs.
    """
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return f"{folder}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(spark, path))


def _start(writer: DataStreamWriter, out_dir: str, until_caught_up: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out_dir}/_progress")
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    return writer.start()


# Commit counts per contributor and repository -------------------------------------------

def link_counts_stream(spark: SparkSession, commit_log_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep commits per (committer email, repository) current as commits land.

    A stateful aggregation with no watermark, so rows that arrive late still
    count. Each batch upserts the pairs whose count changed.
    """
    commits = project_commits(read_stream(spark, commit_log_path, schemas.COMMIT_LOG, max_files_per_trigger))
    counts = commit_ops.contribution_links(commits)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out_dir}/links", batch_id))
    return _start(writer, out_dir, until_caught_up, interval)


def read_link_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``email, repo_name, commits`` of :func:`link_counts_stream`."""
    return read_latest(spark, f"{out_dir}/links", schemas.LINKS, ["email", "repo_name"])


# Ranks of the growing graph ----------------------------------------------------------------

def rank_refresh_stream(spark: SparkSession, commit_log_path: str, out_dir: str, refresh_every: int = 10,
                        threshold: float = 1.0, max_files_per_trigger: int | None = None,
                        until_caught_up: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep link counts current as commits land, and rank the graph again every ``refresh_every`` batches.

    Counts are kept as in :func:`link_counts_stream`. Call :func:`refresh_ranks`
    when the stream has stopped, so that the ranks cover its last batches.
    """
    if refresh_every < 1:
        raise ValueError("refresh_every must be at least 1")
    commits = project_commits(read_stream(spark, commit_log_path, schemas.COMMIT_LOG, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/links", batch_id)
        if (batch_id + 1) % refresh_every == 0:
            refresh_ranks(batch.sparkSession, out_dir, threshold)

    return _start(commit_ops.contribution_links(commits).writeStream.outputMode("update").foreachBatch(write),
                  out_dir, until_caught_up, interval)


def refresh_ranks(spark: SparkSession, out_dir: str, threshold: float = 1.0) -> None:
    """Rank the graph of all commits that :func:`rank_refresh_stream` has counted, unless that is done.

    Starts from the ranks of the refresh before (1 for new vertices) and takes
    steps until the total change of one is below ``threshold``. With damping
    ``d`` the ranks are then within ``d / (1 - d) * threshold`` of settled ones,
    however often they were refreshed. A refresh that was cut short goes on from
    its last written steps.
    """
    latest = last_batch(spark, f"{out_dir}/links")
    if latest is None or committed_folder(spark, f"{out_dir}/ranks", latest):
        return
    before = last_batch(spark, f"{out_dir}/ranks")
    initial = None if before is None else spark.read.schema(schemas.RANKS).parquet(
        committed_folder(spark, f"{out_dir}/ranks", before))
    run = run_pagerank(undirected_edges(read_link_counts(spark, out_dir)), initial=initial, threshold=threshold,
                       state_dir=f"{out_dir}/rank_steps/{latest}")
    write_batch(run.ranks.select("id", "rank"), f"{out_dir}/ranks", latest)


def read_refreshed_ranks(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, rank`` of the latest finished refresh."""
    latest = last_batch(spark, f"{out_dir}/ranks")
    if latest is None:
        return spark.createDataFrame([], schemas.RANKS)
    return spark.read.schema(schemas.RANKS).parquet(committed_folder(spark, f"{out_dir}/ranks", latest))


# Distinct committer identities ------------------------------------------------------------

def committer_identities_stream(spark: SparkSession, commit_log_path: str, out_dir: str,
                                max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                                interval: str = "1 minute") -> StreamingQuery:
    """Append each new (email, name) identity once to a Parquet table.

    Streaming de-duplication keeps the identities seen so far as state (null
    is a value); the file sink's log makes each append exactly-once.
    """
    commits = project_commits(read_stream(spark, commit_log_path, schemas.COMMIT_LOG, max_files_per_trigger))
    identities = commits.select("email", "name").dropDuplicates(["email", "name"])
    writer = (identities.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/identities"))
    return _start(writer, out_dir, until_caught_up, interval)


def read_committer_identities(spark: SparkSession, out_dir: str) -> DataFrame:
    """Identities written so far by :func:`committer_identities_stream`."""
    path = f"{out_dir}/identities"
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schemas.COMMITTERS)
    return spark.read.schema(schemas.COMMITTERS).parquet(path)


# Link-file lines ----------------------------------------------------------------------------

def link_lines_stream(spark: SparkSession, lines_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Sum commit counts per (email, repository) from link lines as they land.

    Each batch writes the partial sums of its well-formed lines and, apart,
    the lines whose count is not an integer. A replayed batch adds only the
    outputs that were not finished before, so no line counts twice.
    """
    lines = read_stream(spark, lines_path, schemas.LINK_LINES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_link_lines(batch).persist()
        sums = (classified.where(F.col("verdict") == "ok").groupBy("email", "repo_name")
                .agg(F.sum("commits").cast("bigint").alias("commits")))
        write_batch(sums, f"{out_dir}/links", batch_id)
        write_batch(classified.where(F.col("verdict") == "bad_count").select(*schemas.LINK_LINES.fieldNames()),
                    f"{out_dir}/quarantine", batch_id)
        classified.unpersist()

    return _start(lines.writeStream.foreachBatch(write), out_dir, until_caught_up, interval)


def read_link_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Summed ``email, repo_name, commits`` of :func:`link_lines_stream`."""
    return read_summed(spark, f"{out_dir}/links", schemas.LINKS, ["email", "repo_name"])


def read_link_line_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines set aside by :func:`link_lines_stream` because their count is not an integer."""
    return read_batches(spark, f"{out_dir}/quarantine", schemas.LINK_LINES).drop("batch_id")


# Crawl outcomes -------------------------------------------------------------------------------

def _summary_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], schemas.REPO_PAGES)
    return crawl.attempt_summary(crawl.page_outcomes(empty)).schema


def crawl_outcomes_stream(spark: SparkSession, pages_path: str, out_dir: str,
                          max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Resolve fetch attempts into per-repository outcomes as pages land.

    The state per repository is the earliest final attempt and the latest
    attempt, which merge in any arrival order: a later attempt that lands
    first is replaced when an earlier final one lands. Each batch upserts the
    repositories whose state changed.
    """
    pages = read_stream(spark, pages_path, schemas.REPO_PAGES, max_files_per_trigger)
    summary = crawl.attempt_summary(crawl.page_outcomes(pages))
    writer = summary.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out_dir}/outcomes", batch_id))
    return _start(writer, out_dir, until_caught_up, interval)


def read_crawl_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current outcome per repository of :func:`crawl_outcomes_stream`."""
    summary = read_latest(spark, f"{out_dir}/outcomes", _summary_schema(spark), ["repo_name"])
    return crawl.finish_outcomes(summary)


# Catalog change feed --------------------------------------------------------------------------

_ENTITIES = (
    ("repo", "repos", ["repo_name"], schemas.REPOS, merge_repo_changes),
    ("user", "users", ["email"], schemas.USERS, merge_user_changes),
    ("link", "links", ["email", "repo_name"], schemas.LINKS, merge_link_changes),
)


#: The change log and the starting tables are partitioned by a hash of the key. A bucket gets about so many starting rows.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1024
BUCKET = "key_bucket"


def _with_deleted(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(DELETED, BooleanType())])


def _key_bucket(buckets: int, *key: Column) -> Column:
    """Bucket of a key: repository name, email, or both in this order for a link. Nulls don't count."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _bucketed(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])


def _save_start(spark: SparkSession, start: Catalog, path: str) -> int:
    """Write the starting tables once, by key bucket; a restart finds them saved. Returns the number of buckets."""
    if not path_exists(spark, f"{path}/layout/_SUCCESS"):
        rows = max(getattr(start, table).count() for _, table, *_ in _ENTITIES)
        (spark.range(1).select(F.lit(min(rows // BUCKET_ROWS + 1, MAX_BUCKETS)).alias("buckets"))
         .write.mode("append").parquet(f"{path}/layout"))
    buckets = spark.read.schema("buckets int").parquet(f"{path}/layout").first()["buckets"]
    for _, table, keys, schema, _ in _ENTITIES:
        if not path_exists(spark, f"{path}/{table}/_SUCCESS"):
            rows = getattr(start, table).select(*schema.fieldNames())
            key = [F.col(name) for name in ("repo_name", "email") if name in keys]
            (rows.withColumn(BUCKET, _key_bucket(buckets, *key)).hint("rebalance", BUCKET)
             .write.partitionBy(BUCKET).parquet(f"{path}/{table}"))
    return buckets


def _start_table(spark: SparkSession, out_dir: str, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(_bucketed(schema)).parquet(f"{out_dir}/start/{table}")


def catalog_changes_stream(spark: SparkSession, changes_path: str, start: Catalog, out_dir: str,
                           max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                           interval: str = "1 minute") -> StreamingQuery:
    """Apply the catalog change feed to the repository, user and link tables as it lands.

    Changes apply by ``(seq, change_id)``, not by arrival. Each batch appends
    its changes to a change log, then recomputes only the keys it touched
    from the starting rows and the full logged history of those keys, and
    upserts the results (with a deletion marker for keys that end absent).
    Log and starting tables are laid out by key bucket, and a batch reads only
    the buckets of its own keys.
    A change that lands late, or twice, therefore gives the same tables as
    one replay of the whole feed.
    """
    n_buckets = _save_start(spark, start, f"{out_dir}/start")
    changes = read_stream(spark, changes_path, schemas.CATALOG_CHANGES, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log_dir = f"{out_dir}/changes"
        logged = _bucketed(schemas.CATALOG_CHANGES)
        bucket = _key_bucket(n_buckets, F.when(F.col("entity") != "user", F.col("repo_name")),
                             F.when(F.col("entity") != "repo", F.col("email")))
        write_batch(batch.withColumn(BUCKET, bucket).hint("rebalance", BUCKET), log_dir, batch_id, (BUCKET,))
        arrived = session.read.schema(logged).parquet(committed_folder(session, log_dir, batch_id))
        buckets = [row[0] for row in arrived.select(BUCKET).distinct().collect()]
        log = read_batches(session, log_dir, logged, upto=batch_id).where(F.col(BUCKET).isin(buckets)).drop("batch_id", BUCKET)
        for entity, table, keys, schema, merge in _ENTITIES:
            not_null = F.lit(True)
            for k in keys:
                not_null = not_null & F.col(k).isNotNull()
            touched = arrived.where((F.col("entity") == entity) & not_null).select(*keys).distinct()
            history = with_order(log.where(F.col("entity") == entity).join(touched, keys, "left_semi"))
            before = _start_table(session, out_dir, table, schema).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)
            merged = merge(before.join(touched, keys, "left_semi"), history)
            rows = touched.join(merged.withColumn(DELETED, F.lit(False)), keys, "left").select(
                *schema.fieldNames(), F.coalesce(F.col(DELETED), F.lit(True)).alias(DELETED))
            write_batch(rows, f"{out_dir}/{table}", batch_id)

    return _start(changes.writeStream.foreachBatch(apply), out_dir, until_caught_up, interval)


def read_catalog_state(spark: SparkSession, out_dir: str) -> Catalog:
    """Current tables of :func:`catalog_changes_stream`: starting rows overlaid by upserts."""
    out = {}
    for _, table, keys, schema, _ in _ENTITIES:
        latest = read_latest(spark, f"{out_dir}/{table}", _with_deleted(schema), keys)
        kept = _start_table(spark, out_dir, table, schema).drop(BUCKET).join(latest.select(*keys), keys, "left_anti")
        out[table] = kept.unionByName(latest.where(~F.col(DELETED)).select(*schema.fieldNames()))
    return Catalog(out["repos"], out["users"], out["links"])
