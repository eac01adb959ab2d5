"""Find and remove training documents that hold passages of a benchmark.

Benchmark items are cut into windows of ten words. The windows are sent to all
executors as a hash table; documents are scanned where they lie, without a
shuffle, and every hash hit is confirmed on the words themselves. A benchmark
larger than one table's limit is scanned in several passes, one for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.text_arrays import Words, letters_and_digits, text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

WINDOW_WORDS = 10
#: Benchmark text that one broadcast table is made from, at most.
PART_BYTES = 4 << 20

_HITS = pa.schema([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
_FILTER_BITS = 20


def benchmark_windows(items: list[tuple[str | None, str | None]], window_words: int) -> dict:
    """Length -> hash -> window text -> ids of the items that hold it.

    An item with fewer words than a window is one window of its own length.
    """
    words = Words(pa.array([text for _, text in items], pa.string()), letters_and_digits())
    counts = np.diff(words.bounds)
    found: dict[int, dict[int, dict[bytes, set]]] = {}
    for length in {min(int(n), window_words) for n in counts if n}:
        for first, key in zip(*words.windows(length)):
            item = words.doc[first]
            if min(counts[item], window_words) == length:
                (found.setdefault(length, {}).setdefault(int(key), {})
                 .setdefault(words.text(first, length), set()).add(items[item][0]))
    return found


def _scan(batches: Iterator[pa.RecordBatch], windows: dict) -> Iterator[pa.RecordBatch]:
    is_word = letters_and_digits()
    low = np.uint64((1 << _FILTER_BITS) - 1)
    filters = {}
    for length, table in windows.items():
        filters[length] = np.zeros(1 << _FILTER_BITS, bool)
        filters[length][np.fromiter(table, np.uint64, len(table)) & low] = True
    for batch in text_steps(batches):
        words = Words(batch.column("text"), is_word)
        hit = np.zeros(len(words.hash) + 1, np.int32)
        items: list[set] = [set() for _ in range(batch.num_rows)]
        for length, table in windows.items():
            first, keys = words.windows(length)
            maybe = filters[length][keys & low]
            for i, key in zip(first[maybe], keys[maybe]):
                names = table.get(int(key))
                names = names and names.get(words.text(i, length))
                if names:
                    hit[i] += 1
                    hit[i + length] -= 1
                    items[words.doc[i]] |= names
        covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        doc = words.doc[covered]
        offsets = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
        positions = pa.ListArray.from_arrays(pa.array(offsets), pa.array((covered - words.bounds[doc]).astype(np.int32)))
        names = pa.array([sorted(x for x in found if x is not None) for found in items], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds)), positions, names],
                                         names=["doc_id", *_HITS.names])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_words, hit_words, items`` for every document.

    ``hit_words`` lists the positions of words inside a benchmark window,
    ``items`` the ids (as text, sorted) of the items whose windows occur.
    Null and empty texts have no words and no hits; null or wordless items
    match nothing; an item without an id still marks words. An empty benchmark
    leaves every document clean. Only the named columns are read.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, hit_words array<int>, items array<string>"
    bench = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    found = None
    for part in range(parts):
        rows = bench.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in rows], window_words))
        hits = docs.mapInArrow(lambda batches, w=windows: _scan(batches, w.value), schema)
        found = hits if found is None else found.unionByName(hits)
    if parts == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hits = saved(benchmark_hits(documents, benchmark).where(F.size("hit_words") > 0).select("doc_id"), "contaminated")
    return documents.join(hits, "doc_id", "left_anti").select(*documents.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and of which items."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    hits = benchmark_hits(documents, benchmark)
    return hits.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("hit_words") > 0).alias("contaminated"))
