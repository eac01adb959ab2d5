"""Streams fed in pieces, out of order and across restarts, against the batch jobs.

Each test splits a table into arrival files, lands half of them, runs the
stream until it has caught up, lands the rest (some rows delivered twice) and
starts the stream again on the same folder. The final table must equal the
batch operator over every row that landed.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import commits as commit_ops
from contribgraph.operators import crawl
from contribgraph.operators.catalog_merge import (merge_link_changes, merge_repo_changes,
                                                  merge_user_changes, with_order)
from contribgraph.operators.graph import undirected_edges
from contribgraph.plans.catalog_jobs import catalog_links
from contribgraph.sources.link_files import parse_link_lines
from contribgraph.sources.snapshots import Catalog
from contribgraph.sources.tables import project_commits, read_table
from contribgraph.streaming import jobs
from contribgraph.streaming.batch_tables import compact, read_batches, read_summed, write_batch
from tests.brute import power_iteration


def _chunks(table: pa.Table, order: list[int], pieces: int) -> list[pa.Table]:
    ordered = table.take(pa.array(order))
    size = max(1, -(-len(order) // pieces))
    return [ordered.slice(i, size) for i in range(0, len(order), size)]


def _land(folder: str, chunks: list[pa.Table], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"arrival-{start + i:03d}.parquet"))


def _feed_in_two_runs(run, table: pa.Table, order: list[int], landing: str, repeat: int = 50) -> None:
    """Land the first half, run, land the rest plus re-delivered rows, run again."""
    chunks = _chunks(table, order, 6)
    half = len(chunks) // 2
    _land(landing, chunks[:half], 0)
    run()
    again = table.take(pa.array(order[:repeat]))
    _land(landing, chunks[half:] + [again], half)
    run()


def _same(a, b) -> None:
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_link_counts_resume_without_loss_or_double_count(spark, tiny_dir, scratch):
    table = pq.read_table(os.path.join(tiny_dir, "commit_log.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _feed_in_two_runs(lambda: jobs.link_counts_stream(spark, landing, out, 1).awaitTermination(),
                      table, order, landing)
    landed = project_commits(spark.read.schema(schemas.COMMIT_LOG).parquet(landing))
    _same(jobs.read_link_counts(spark, out), commit_ops.contribution_links(landed))


def test_refreshed_ranks_stay_near_settled_ones(spark, tiny_dir, scratch):
    """Ranks refreshed on the way, across a restart with late rows, end within the error of one long run."""
    table = pq.read_table(os.path.join(tiny_dir, "commit_log.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    landing, out, threshold = f"{scratch}/landing", f"{scratch}/out", 0.5
    refreshes = []

    def run():
        jobs.rank_refresh_stream(spark, landing, out, 5, threshold, 1).awaitTermination()
        jobs.refresh_ranks(spark, out, threshold)
        refreshes.append(dict(jobs.read_refreshed_ranks(spark, out).collect()))

    _feed_in_two_runs(run, table, order, landing)
    landed = project_commits(spark.read.schema(schemas.COMMIT_LOG).parquet(landing))
    edges = undirected_edges(commit_ops.contribution_links(landed))
    settled, _, _ = power_iteration(edges.collect(), threshold=1e-9)
    assert refreshes[1].keys() == settled.keys()
    assert sum(abs(refreshes[1][v] - settled[v]) for v in settled) <= 5.67 * threshold
    assert min(refreshes[1].values()) >= 0.15
    # The first refresh after the restart started from the ranks saved before it.
    steps = sorted(int(name) for name in os.listdir(f"{out}/rank_steps"))
    resumed = next(step for step in steps if step > 2)
    start = dict(spark.read.parquet(f"{out}/rank_steps/{resumed}/ranks/iteration=0/start=0").select("id", "rank").collect())
    assert start == {v: refreshes[0].get(v, 1.0) for v in start}


def test_identities_are_written_once(spark, tiny_dir, scratch):
    table = pq.read_table(os.path.join(tiny_dir, "commit_log.parquet"))
    order = list(reversed(range(table.num_rows)))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _feed_in_two_runs(lambda: jobs.committer_identities_stream(spark, landing, out, 1).awaitTermination(),
                      table, order, landing)
    landed = project_commits(spark.read.schema(schemas.COMMIT_LOG).parquet(landing))
    got = jobs.read_committer_identities(spark, out)
    assert got.count() == got.distinct().count()
    _same(got, commit_ops.distinct_committers(landed))


def test_link_lines_sum_and_quarantine(spark, tiny_dir, scratch):
    table = pq.read_table(os.path.join(tiny_dir, "link_lines.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: -i)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _feed_in_two_runs(lambda: jobs.link_lines_stream(spark, landing, out, 2).awaitTermination(),
                      table, order, landing)
    links, quarantine = parse_link_lines(spark.read.schema(schemas.LINK_LINES).parquet(landing))
    expected = links.groupBy("email", "repo_name").agg(F.sum("commits").cast("bigint").alias("commits"))
    _same(jobs.read_link_line_counts(spark, out), expected)
    _same(jobs.read_link_line_quarantine(spark, out), quarantine)


def test_crawl_outcomes_with_later_attempts_first(spark, tiny_dir, scratch):
    table = pq.read_table(os.path.join(tiny_dir, "repo_pages.parquet"))
    attempts = table.column("attempt").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: (-(attempts[i] or 0), i))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _feed_in_two_runs(lambda: jobs.crawl_outcomes_stream(spark, landing, out, 1).awaitTermination(),
                      table, order, landing)
    landed = spark.read.schema(schemas.REPO_PAGES).parquet(landing)
    _same(jobs.read_crawl_outcomes(spark, out), crawl.crawl_outcomes(landed))


def test_catalog_changes_apply_by_sequence_not_arrival(spark, tiny_dir, scratch):
    table = pq.read_table(os.path.join(tiny_dir, "catalog_changes.parquet"))
    seqs = table.column("seq").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: (-seqs[i], i))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    start = Catalog(read_table(spark, tiny_dir, "repo_catalog"), read_table(spark, tiny_dir, "user_catalog"),
                    catalog_links(spark, tiny_dir))
    _feed_in_two_runs(lambda: jobs.catalog_changes_stream(spark, landing, start, out, 1).awaitTermination(),
                      table, order, landing)
    feed = with_order(spark.read.schema(schemas.CATALOG_CHANGES).parquet(landing))
    state = jobs.read_catalog_state(spark, out)
    _same(state.repos, merge_repo_changes(start.repos, feed.where(F.col("entity") == "repo")))
    _same(state.users, merge_user_changes(start.users, feed.where(F.col("entity") == "user")))
    _same(state.links, merge_link_changes(start.links, feed.where(F.col("entity") == "link")))


def test_replayed_batch_counts_once_and_compaction_keeps_sums(spark, scratch):
    table = f"{scratch}/sums"
    rows = [("a", "r", 1), ("b", "r", 2)]
    for batch_id, data in enumerate([rows, rows, [("a", "r", 5)]]):
        df = spark.createDataFrame(data, schemas.LINKS)
        write_batch(df, table, batch_id)
    write_batch(spark.createDataFrame([("a", "r", 5)], schemas.LINKS), table, 2)
    expected = {("a", "r"): 7, ("b", "r"): 4}
    got = {(r.email, r.repo_name): r.commits
           for r in read_summed(spark, table, schemas.LINKS, ["email", "repo_name"]).collect()}
    assert got == expected
    compact(spark, table, schemas.LINKS, ["email", "repo_name"], 1, how="summed")
    got = {(r.email, r.repo_name): r.commits
           for r in read_summed(spark, table, schemas.LINKS, ["email", "repo_name"]).collect()}
    assert got == expected
    assert read_batches(spark, table, schemas.LINKS).count() == 3
