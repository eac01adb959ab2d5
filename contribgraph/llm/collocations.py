"""Phrases whose words stand together far more often than chance, per language.

Counts of all phrases of up to four words come from a suffix tree that is never
built whole. Every position of a text is a suffix, cut off after four words.
Suffixes are parted by their first words into ranges that fit a task's memory;
each task builds the subtree of its range on its own, and a phrase's count is
the total of the leaves below it.

Most suffixes can't hold a frequent phrase. A pair of words is counted under a
hash first, and a suffix ends where its next pair stays rare. Hashes that meet
only keep a suffix longer than needed, so the result is exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contribgraph.llm.text_arrays import Words, mix, powers, text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

#: Longest phrase, in words.
DEPTH = 4
#: Hashed pair counts: one bit each reaches the tasks, 64 MB whatever the size of the corpus.
PAIR_BITS = 29
#: Bits of one row of Spark's bitmap aggregate.
_BLOCK = 32768
#: Leaves of a subtree that one task sorts.
SUBTREE_LEAVES = 2_000_000
#: Text that one step counts at once. Its arrays take about eighty times as much memory.
_STEP_BYTES = 1 << 20

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_WORD_COLUMNS = [f"w{i + 1}" for i in range(DEPTH)]


class _Suffixes:
    """Words of a batch of texts with their language, and how far each one's phrase can reach."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch.column("text"), _IN_WORD)
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode()
        names = langs.dictionary.to_pylist()
        self.lang = pa.DictionaryArray.from_arrays(pa.array(langs.indices.to_numpy()[words.doc], pa.int32()), langs.dictionary)
        seeds = np.array([zlib.crc32(name.encode()) for name in names] or [0], np.uint64)
        self.seed = seeds[self.lang.indices.to_numpy()]
        # Grows by at least one from piece to piece and from text to text.
        self.piece = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])[words.start] + words.doc

    def text(self, rows: np.ndarray) -> pa.Array:
        """The folded words at those positions."""
        inside = self.words.data[_IN_WORD[self.words.data]]
        ends = np.cumsum(self.words.end - self.words.start)
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(inside)).take(pa.array(rows))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether a word and the next form a pair, and the number of the pair's hash."""
        h = self.words.hash
        if len(h) < 2:
            return np.zeros(len(h), bool), np.zeros(len(h), np.int64)
        factors = powers(3)
        hashes = mix(h[:-1] * factors[1] + h[1:] * factors[2] + self.seed[:-1]) >> np.uint64(64 - PAIR_BITS)
        return np.append(self.piece[:-1] == self.piece[1:], False), np.append(hashes.astype(np.int64), 0)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
    for batch in text_steps(batches, step_bytes=_STEP_BYTES):
        yield _Suffixes(batch)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _steps(batches):
        _, first, n = np.unique(mix(found.words.hash + found.seed), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([found.lang.take(pa.array(first)).cast(pa.string()), found.text(first).cast(pa.string()), pa.array(n)],
                                         names=["lang", "phrase", "f"])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _steps(batches):
        together, pair = found.pairs()
        pair, n = np.unique(pair[together], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])


def _leaves(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of two to four words, cut off where the next pair is rare, with their counts in a step."""
    for found in _steps(batches):
        together, pair = found.pairs()
        together &= (frequent[pair >> 3] >> (pair & 7).astype(np.uint8) & 1).astype(bool)
        reach = np.ones(len(together), np.int64)
        for _ in range(DEPTH - 1):
            reach = np.where(together, 1 + np.append(reach[1:], 0), 1)
        reach = np.minimum(reach, DEPTH)
        at = np.flatnonzero(reach > 1)
        length = reach[at]
        total = found.seed[at] + mix(length)
        for i, factor in enumerate(powers(DEPTH + 1)[1:]):
            some = length > i
            total[some] += found.words.hash[at[some] + i] * factor
        _, first, n = np.unique(mix(total), return_index=True, return_counts=True)
        at, length = at[first], length[first]
        texts = found.text(np.arange(len(reach)))
        columns = [texts.take(pa.array(at + i, mask=length <= i)).cast(pa.string()) for i in range(DEPTH)]
        yield pa.RecordBatch.from_arrays([found.lang.take(pa.array(at)).cast(pa.string()), *columns, pa.array(n)],
                                         names=["lang", *_WORD_COLUMNS, "f"])


def _subtree(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Inner nodes of sorted leaves, with the total of the leaves below.

    A node at the edge of a batch may go on in the next one, so it is given
    whatever its count; all others are complete and given if frequent.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        f = batch.column("f").to_numpy()
        changed = np.zeros(len(f), bool)
        changed[0] = True
        keys = ["lang", *_WORD_COLUMNS]
        for depth, name in enumerate(keys):
            codes = pc.fill_null(batch.column(name).dictionary_encode().indices, -1).to_numpy()
            changed[1:] |= codes[1:] != codes[:-1]
            if depth < 2:
                continue
            start = np.flatnonzero(changed)
            total = np.add.reduceat(f, start)
            give = total >= min_count
            give[[0, -1]] = True
            give &= codes[start] >= 0
            rows = pa.array(start[give])
            columns = [batch.column(k).take(rows) if i <= depth else pa.nulls(len(rows), pa.string()) for i, k in enumerate(keys)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total[give])], names=[*keys, "f"])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each pair hash that is counted often enough, packed."""
    often = saved(texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= min_count).select((F.col("pair") + 1).alias("at")), "frequent-pairs")
    blocks = often.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    packed = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for row in blocks.toLocalIterator():
        start = (row["block"] - 1) * _BLOCK // 8
        packed[start:start + _BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def phrase_counts(documents: DataFrame, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """How often words and phrases occur in ``documents`` (``text``, ``lang``).

    Returns all words, and all phrases of two to four words with at least
    ``min_count`` occurrences, as ``lang, phrase, f``. Overlapping occurrences
    count. A-Z are lower-cased; sentence signs and line ends part phrases, spaces
    and tabs part words. A null language is ``und``, a null text is empty.
    """
    texts = documents.select("lang", "text")
    words = saved(texts.mapInArrow(_word_counts, "lang string, phrase string, f long")
                  .groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "word-counts")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))
    keys = ["lang", *_WORD_COLUMNS]
    schema = ", ".join(f"{key} string" for key in keys) + ", f long"
    leaves = saved(texts.mapInArrow(lambda batches: _leaves(batches, frequent.value), schema)
                   .groupBy(*keys).agg(F.sum("f").alias("f")), "suffix-leaves")
    groups = leaves.count() // SUBTREE_LEAVES + int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrases = (leaves.repartitionByRange(groups, *keys).sortWithinPartitions(*keys)
               .mapInArrow(lambda batches: _subtree(batches, min_count), schema)
               .groupBy(*keys).agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
               .select("lang", F.concat_ws(" ", *_WORD_COLUMNS).alias("phrase"), "f"))
    return words, saved(phrases, "phrase-counts")


def _joined(words: F.Column, start: F.Column | int, length: F.Column) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, min_count: int = 30, covered_percent: int = 80) -> DataFrame:
    """Frequent phrases with the score of their weakest cut: ``lang, phrase, a, l, r, n, score``.

    A phrase of count ``a`` is cut into two parts of counts ``l`` and ``r``; the
    score is ``2,000,000 * a / (l + r)``, rounded down, so 1,000,000 means that
    neither part occurs without the other. A phrase is left out where a longer
    one holds it and has at least ``covered_percent`` of its count. ``n`` counts
    all words of the language. See :func:`phrase_counts` for what counts.
    """
    words, phrases = phrase_counts(documents, min_count)
    known = phrases.unionByName(words.where(F.col("f") >= min_count))
    split = F.split("phrase", " ")
    size = F.size(split)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), split.alias("w"),
                          F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("w"), 1, F.col("k")).alias("left"),
                       _joined(F.col("w"), F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    wide = F.lit(2_000_000).cast("decimal(7,0)") * F.col("a").cast("decimal(19,0)")
    # Whole-number division: a rounded quotient could reach the next score.
    score = F.call_function("div", wide, F.col("l").cast("decimal(19,0)") + F.col("r").cast("decimal(19,0)"))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))

    inner = phrases.where(size > 2).select("lang", F.col("f").alias("longer"), split.alias("w"),
                                           F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    inner = (inner.select("lang", "longer", "w", "m", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("m") + 1)).alias("i"))
             .select("lang", "longer", _joined(F.col("w"), F.col("i"), F.col("m")).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    covered = 100 * F.col("longer").cast("decimal(19,0)") >= covered_percent * F.col("a").cast("decimal(19,0)")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)
            .join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of each language of the ``documents`` table, ranked from 1."""
    found = collocations(spark.read.parquet(table_path(tables_dir, "documents")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
