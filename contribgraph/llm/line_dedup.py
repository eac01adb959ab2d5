"""Remove repeated and nearly repeated lines across a corpus.

A line goes when an equal line, or one within a single character edit, stands
earlier in the corpus. Near lines are found by their deletion neighbourhood:
two lines are one edit apart exactly if deleting one character from both, or
from the longer one, gives the same text. Every line would have one such
variant per character, so only lines that can have a partner produce them: one
edit leaves the first or the second half of a line as it was, and lines whose
halves occur nowhere else are set aside beforehand, without losing a match.
Hash matches are confirmed by the edit distance of the two lines.

In a short line one edit can make another statement, so there only a sign or a
white space may differ, and no line with digits counts ("1.5" isn't "15").
Short lines can have a partner only if their letters occur in another line too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.text_arrays import mix, powers, prefix_sums, stretch_hashes, text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

#: In lines with fewer characters than this, only signs and white space may differ.
NEAR_MIN_CHARS = 20
_SHORT = np.uint64(0x5851F42D4C957F2D)  # keeps the keys of short lines apart


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Of each character: 0 for signs and white space, 1 for letters, 2 for digits and other numbers."""
    return np.fromiter((1 if c.isalpha() else 2 * c.isalnum() for c in map(chr, range(0x110000))), np.uint8, 0x110000)


def _letter_keys(lines: list[str]) -> np.ndarray:
    """Hashes of the letters of each line; 0 for lines without letters or with digits."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    ends = np.cumsum([len(x) for x in lines], dtype=np.int64)
    letters, digits = (np.append(0, np.cumsum(kinds == kind))[np.append(0, ends)] for kind in (1, 2))
    keys = mix(stretch_hashes(prefix_sums(_symbols(codes[kinds == 1])), letters[:-1], letters[1:]) ^ _SHORT)
    return np.where((np.diff(letters) > 0) & (np.diff(digits) == 0), keys, np.uint64(0))


def _symbols(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, two hashes and half keys (of short lines, a letter key) of every line that isn't blank."""
    for batch in text_steps(batches):
        docs, numbers, lines = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for number, line in enumerate((text or "").split("\n")):
                if line and not line.isspace():
                    docs.append(i)
                    numbers.append(number)
                    lines.append(line)
        n = np.array([len(x) for x in lines], np.int64)
        ends = np.cumsum(n)
        starts = ends - n
        symbols = _symbols(np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32))
        sums = prefix_sums(symbols)
        halves = np.zeros((len(lines), 4), np.uint64)
        for i, shorter in enumerate((n, n - 1)):  # the shorter line of a pair has the length of this one, or one less
            half = np.maximum(shorter, 0) // 2
            tag = mix(shorter.astype(np.uint64) * np.uint64(2))
            halves[:, 2 * i] = mix(stretch_hashes(sums, starts, starts + half) + tag)
            halves[:, 2 * i + 1] = mix(stretch_hashes(sums, ends - half, ends) + tag + np.uint64(1))
        short = np.flatnonzero(n < NEAR_MIN_CHARS)
        halves[short] = 0
        halves[short, 0] = _letter_keys([lines[i] for i in short])
        offsets = np.append(0, np.cumsum((halves != 0).sum(axis=1))).astype(np.int32)
        keys = halves[halves != 0].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(docs, pa.int64())), pa.array(numbers, pa.int32()),
             pa.array(mix(stretch_hashes(sums, starts, ends)).astype(np.int64)),
             pa.array(mix(stretch_hashes(prefix_sums(mix(symbols)), starts, ends)).astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
            names=["doc_id", "line", "hash", "check", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which a line meets the lines one edit away, with the part it plays there.

    Part 0: the line less one character, and where that stood. Equal keys: one character differs.
    Part 1: the line less one character. Part 2: the whole line. Equal keys: 1 has one character more than 2.
    Short lines lose signs and white space only, and meet only each other.
    """
    for batch in text_steps(batches):
        lines = batch.column("text").to_pylist()
        n = np.array([len(x) for x in lines], np.int64)
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        sums = prefix_sums(_symbols(codes))
        short = n < NEAR_MIN_CHARS
        row = np.repeat(np.arange(len(lines)), n)
        ends = np.cumsum(n)
        starts = ends - n
        at = np.flatnonzero(~short[row] | (_kinds()[codes] == 0))
        row = row[at]
        # What follows the deleted character moves one place to the front, which divides its part by the base.
        before = stretch_hashes(sums, starts[row], at)
        after = stretch_hashes(sums, at + 1, ends[row])
        rejoined = mix(before + after * powers(int(n.max(initial=0)) + 1)[at - starts[row]])
        place = mix((at - starts[row]).astype(np.uint64) + np.uint64(7))
        keys = np.concatenate([mix(rejoined ^ place), rejoined, mix(stretch_hashes(sums, starts, ends))])
        part = np.repeat(np.array([0, 1, 2], np.int8), [len(at), len(at), len(lines)])
        source = np.concatenate([row, row, np.arange(len(lines))])
        keys ^= np.where(short[source], _SHORT, np.uint64(0))
        source = pa.array(source)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.astype(np.int64)), pa.array(part), batch.column("doc_id").take(source), batch.column("line").take(source)],
            names=["key", "part", "doc_id", "line"])


def _without_lines(batches: Iterator[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    """Take the lines numbered in the column ``mark`` out of the texts."""
    for batch in batches:
        texts = []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column(mark).to_pylist()):
            if dropped:
                gone = set(dropped)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line, near`` for every line that repeats an earlier one.

    Lines are numbered from 0 within a text and ordered by ``doc_id``, then
    number. ``near`` tells lines one edit away from the equal ones. Two lines
    under :data:`NEAR_MIN_CHARS` characters are near only if they have letters,
    no digits, and differ in a sign or white space; a shorter line is never near
    a longer one across that limit. Blank lines are never reported; a null or
    empty text has no lines.
    """
    docs = documents.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = saved(docs.mapInArrow(_line_keys, f"doc_id {id_type}, line int, hash long, check long, halves array<long>"), "lines")
    place = F.struct("doc_id", "line")
    distinct = saved(lines.groupBy("hash", "check").agg(F.min(place).alias("first"), F.first("halves").alias("halves")),
                     "distinct-lines")

    halves = distinct.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    maybe = halves.join(common, "half", "left_semi").select("first.doc_id", "first.line").distinct()
    wanted = maybe.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    texts = saved(docs.join(wanted, "doc_id")
                  .select("doc_id", F.split("text", "\n").alias("_all"), F.explode("lines").alias("line"))
                  .select("doc_id", "line", F.get("_all", F.col("line")).alias("text")), "line-texts")

    variants = texts.mapInArrow(_variants, f"key long, part byte, doc_id {id_type}, line int")
    earliest = [F.min(F.when(F.col("part") == i, place)).alias(f"_{i}") for i in range(3)]
    # Few variants meet; the others don't have to be shuffled again to find that out.
    meeting = saved(variants.groupBy("key").agg(*earliest, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "equal-variants")
    partner = F.when(F.col("part") == 0, F.col("_0")).when(F.col("part") == 1, F.col("_2")).otherwise(F.col("_1"))
    pairs = (variants.join(meeting, "key").withColumn("partner", partner).where(F.col("partner") < place)
             .groupBy("doc_id", "line").agg(F.min("partner").alias("partner")))
    near = saved(pairs.join(texts, ["doc_id", "line"])
            .join(texts.select(place.alias("partner"), F.col("text").alias("_earlier")), "partner")
            .where(F.levenshtein("text", "_earlier", 1) >= 0)
            .select(place.alias("first"), F.lit(True).alias("near")), "near-lines")

    judged = distinct.join(near, "first", "left").select("hash", "check", "first", F.coalesce("near", F.lit(False)).alias("near"))
    return (lines.join(judged, ["hash", "check"]).where((place != F.col("first")) | F.col("near"))
            .select("doc_id", "line", "near"))


def drop_repeated_lines(documents: DataFrame, keep_emptied: bool = False) -> DataFrame:
    """The documents without repeated lines, with all their columns.

    A document that loses its whole text this way is dropped unless
    ``keep_emptied``; documents that had none keep their null or empty text.
    """
    mark = "_dropped" + "_" * max(map(len, documents.columns))  # longer than any column's name
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_list("line").alias(mark))
    marked = documents.join(gone, "doc_id", "left").select(*documents.columns, mark)
    cleaned = marked.mapInArrow(lambda batches: _without_lines(batches, mark), marked.schema)
    if not keep_emptied:
        cleaned = cleaned.where(F.col(mark).isNull() | F.col("text").rlike(r"\S"))
    return cleaned.drop(mark)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after line dedup; a text whose lines all stood elsewhere before is left empty."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_repeated_lines(documents.select("doc_id", "text"), keep_emptied=True)
