"""Remove passages that repeat across documents, by suffix sorting around shared anchors.

A passage of 50 bytes or more that also stands in a document with a smaller id
is cut. No task can sort all suffixes of a corpus, so the sorting is split up
by content. The anchor of 50 bytes is the smallest hash of 16 bytes in them;
equal bytes have equal anchors, wherever they stand. Neighbouring 50-byte
strings mostly share their anchor, and together they are a piece. Pieces whose
anchor stands in a single document are dropped after one shuffle. The rest are
gathered by anchor, with equal pieces merged. There the suffixes are sorted, and
the tree of common-prefix intervals is walked with a stack. An interval whose
suffixes follow different bytes can't be extended to the left, so it is a
maximal repeat, and its members are all its occurrences.

At the edges of a passage, pieces reach into the text around it. If very many
documents share the passage, as many different pieces have its anchor. Such
crowded anchors are found in a sample of the documents. Their pieces are cut
again, at every fourth byte counted from the anchor, and go by the bytes that all
50-byte strings of a cut have in common. What reaches well into the text around
the passage is then known by that text. Equal strings have equal anchors at equal
distances, so they still meet, and all repeats come from the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.text_arrays import flat_bytes, mix, prefix_sums, stretch_hashes, text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

REPEAT_BYTES = 50
ANCHOR_BYTES = 16
#: Places at which an anchor can begin inside a repeat.
PLACES = REPEAT_BYTES - ANCHOR_BYTES + 1
#: 50-byte strings in a piece, at most.
PIECE_STRINGS = 64
#: Pieces that are sorted together, at least, if there are as many.
SORTED_TOGETHER = 4096
#: One of so many documents is looked at to find crowded anchors.
SAMPLED = 16
#: 50-byte strings in a piece of a crowded anchor, at most.
FINE_STRINGS = 4
#: Values that tell a piece's lead.
LEADS = FINE_STRINGS + 1
#: Crowded anchors are marked by their last bits in a table of this many flags, however many there are.
CROWD_FLAGS = 1 << 23


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))


def _string_hashes(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the 16 bytes that begin at each place, or only at some."""
    word = _words(data)
    first, second = (word[:-8], word[8:]) if at is None else (word[at], word[at + 8])
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second))


def _common_bytes(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the bytes that all strings of a fine piece share, from the start of the last such string."""
    word = _words(data)
    shared = REPEAT_BYTES - FINE_STRINGS + 1
    total = np.zeros(len(last), np.uint64)
    for at in [*range(0, shared - 8, 8), shared - 8]:
        total = mix(total + np.uint64(0x9E3779B97F4A7C15) + word[last + at])
    return total


def _anchors_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Anchors of the 50 bytes from each start."""
    if not len(starts):
        return np.empty(0, np.uint64)
    return _sliding(np.minimum, _string_hashes(data), PLACES)[starts]


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of 50-byte strings, and anchor of the pieces of all texts, in order."""
    if len(data) < REPEAT_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    lowest = _sliding(np.minimum, _string_hashes(data), PLACES)
    inside = np.repeat(offsets[1:], np.diff(offsets))[:len(lowest)] - np.arange(len(lowest)) >= REPEAT_BYTES
    new = np.append(True, lowest[1:] != lowest[:-1])
    new[offsets[offsets < len(new)]] = True
    new[1:] |= inside[1:] != inside[:-1]
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(lowest)))
    start, count = start[inside[start]], count[inside[start]]
    parts = -(-count // PIECE_STRINGS)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count = np.repeat(start, parts) + part * PIECE_STRINGS, np.repeat(count, parts) - part * PIECE_STRINGS
        count = np.minimum(count, PIECE_STRINGS)
    return start, count, lowest[start]


def is_crowded(anchor: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Whether each anchor is marked in the flags of :func:`crowded_anchors`."""
    if not len(flags):
        return np.zeros(len(anchor), bool)
    slot = anchor.astype(np.uint64) % np.uint64(CROWD_FLAGS)
    return flags[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def fine_pieces(data: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces cut by the distance of their strings from the anchor: start, number of strings, key, and lead.

    The lead is how far behind the start the last string of a full cut begins;
    with it, :func:`_common_bytes` gives the key again.
    """
    def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece = np.repeat(np.arange(len(start)), lengths)
        return piece, start[piece] + np.arange(len(piece)) - (np.cumsum(lengths) - lengths)[piece]

    piece, at = spread(count + PLACES - 1)
    found = _string_hashes(data, at) == anchor[piece]
    row = len(data) + 1  # keeps the places of different pieces apart
    anchors = piece[found] * row + at[found]
    piece, at = spread(count)
    nearest = anchors[np.searchsorted(anchors, piece * row + at)] - piece * row
    cut = (nearest - at) // FINE_STRINGS
    new = np.append(True, (piece[1:] != piece[:-1]) | (cut[1:] != cut[:-1]) | (nearest[1:] != nearest[:-1]))[:len(at)]
    first = np.flatnonzero(new)
    lead = (nearest - at)[first] % FINE_STRINGS
    return at[first], np.diff(np.append(first, len(at))), _common_bytes(data, at[first] + lead), lead


def _keyed_pieces(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings and key of all pieces, and 0, or 1 more than the lead of a fine piece."""
    start, count, key = pieces(data, offsets)
    cut = is_crowded(key, crowded)
    if not cut.any():
        return start, count, key, np.zeros(len(start), np.int64)
    fine = fine_pieces(data, start[cut], count[cut], key[cut])
    whole = (start[~cut], count[~cut], key[~cut], np.full((~cut).sum(), -1))
    start, count, key, lead = (np.concatenate(x) for x in zip(whole, fine))
    order = np.argsort(start, kind="stable")
    return start[order], count[order], key[order], lead[order] + 1


def _piece_rows(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All pieces (start in the text, count of strings and lead, packed), with the key that deals them out.

    An anchor in several texts of this step is known to be shared. One text's
    pieces go to where the anchor is looked up, the others to arbitrary tasks,
    so that a very common anchor doesn't fill one.
    """
    for batch in text_steps(batches):
        data, offsets = flat_bytes(batch.column("text"))
        start, count, key, lead = _keyed_pieces(data, offsets, crowded)
        doc = np.searchsorted(offsets, start, "right") - 1
        order = np.argsort(key, kind="stable")  # texts stay in order under each key
        first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(key)])
        runs = np.diff(np.append(first, len(key)))
        first_doc, last_doc = np.empty_like(doc), np.empty_like(doc)
        first_doc[order] = np.repeat(doc[order][first], runs)
        last_doc[order] = np.repeat(doc[order][first + runs - 1], runs)
        dealt = np.where(doc == first_doc, key, mix(key + mix(doc + 1)))
        packed = (((start - offsets[doc]) * PIECE_STRINGS + count - 1) * LEADS + lead) * 2 + (first_doc != last_doc)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), pa.array(dealt.astype(np.int64)), pa.array(packed)],
                                         names=["doc_id", "anchor", "piece"])


def _shared_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor stands in several documents."""
    waiting, shared_key = None, None
    rows = lambda doc, piece: pa.RecordBatch.from_arrays([pa.array(doc), pa.array(piece >> 1)], names=["doc_id", "piece"])
    for batch in batches:
        doc, key, piece = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if waiting is not None:
            doc, key, piece = (np.concatenate(x) for x in zip(waiting, (doc, key, piece)))
        if not len(key):
            continue
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        many = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        many[0] |= key[0] == shared_key
        stop = len(key)
        waiting, shared_key = None, key[-1]
        if not many[-1]:
            stop = first[-1]
            waiting, shared_key = (doc[stop:], key[stop:], piece[stop:]), None
        kept = ((piece & 1 == 1) | np.repeat(many, np.diff(np.append(first, len(key)))))[:stop]
        yield rows(doc[:stop][kept], piece[:stop][kept])
    if waiting is not None:
        known = waiting[2] & 1 == 1
        yield rows(waiting[0][known], waiting[2][known])


def _contents(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches by their bytes and length."""
    return mix(stretch_hashes(prefix_sums(mix(np.arange(1, 257))[data]), start, end) + (end - start).astype(np.uint64))


def _piece_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and content hash of all pieces."""
    for batch in text_steps(batches):
        data, offsets = flat_bytes(batch.column("text"))
        start, count, key = pieces(data, offsets)
        content = _contents(data, start, start + count - 1 + REPEAT_BYTES)
        yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(content.astype(np.int64))], names=["anchor", "content"])


def crowded_anchors(documents: DataFrame, most: int = SORTED_TOGETHER) -> np.ndarray:
    """Flags of anchors that have more than about ``most`` different pieces, judged by a sample; empty if none has.

    An anchor that shares its flag with a crowded one is cut finely too, which changes no result.
    """
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    found = (sample.mapInArrow(_piece_contents, "anchor long, content long").distinct()
             .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most / SAMPLED))
    slot = F.pmod("anchor", F.lit(CROWD_FLAGS))
    words = (found.select(F.floor(slot / 64).alias("word"), F.expr("shiftleft(1L, int(pmod(anchor, 64)))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    flags = np.zeros(CROWD_FLAGS // 64 if len(words) else 0, np.uint64)
    flags[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint64)
    return flags


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes of a batch, and text, start, end, lead and content hash of its shared pieces."""
    data, offsets = flat_bytes(batch.column("text"))
    column = batch.column("pieces")
    packed = column.flatten().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy(zero_copy_only=False))
    packed, lead = np.divmod(packed, LEADS)
    start = packed // PIECE_STRINGS + offsets[doc]
    end = start + packed % PIECE_STRINGS + REPEAT_BYTES
    return data, offsets, doc, start, end, lead, _contents(data, start, end)


def _piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different piece of a step once, with its first document."""
    for batch in text_steps(batches):
        data, _, doc, start, end, lead, content = _places(batch)
        ids = batch.column("doc_id").to_numpy()[doc]
        order = np.lexsort((ids, content))
        own = order[np.append(True, content[order][1:] != content[order][:-1])[:len(order)]]
        anchor = _anchors_at(data, start[own])
        fine = lead[own] > 0
        anchor[fine] = _common_bytes(data, (start + lead - 1)[own][fine])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(anchor.astype(np.int64)),
             pa.array([data[s:e].tobytes() for s, e in zip(start[own], end[own])], pa.binary())],
            names=["doc_id", "anchor", "bytes"])


def _piece_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_steps(batches):
        _, offsets, doc, start, end, _, content = _places(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(content.astype(np.int64)),
             pa.array((start - offsets[doc]).astype(np.int32)), pa.array((end - offsets[doc]).astype(np.int32))],
            names=["doc_id", "content", "start", "end"])


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, texts and places of every maximal repeat of at least ``least`` bytes.

    A maximal repeat can't be made longer on either side without losing one of
    its occurrences; all occurrences are given.
    """
    n = np.array([len(t) for t in texts])
    words = -(-int(n.max()) // 8)
    width = int(n.max()) + 8 * words
    table = np.zeros((len(texts), width), np.uint8)
    for i, t in enumerate(texts):
        table[i, :len(t)] = np.frombuffer(t, np.uint8)
    counts = np.maximum(n - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = table.ravel()
    eight = np.ndarray(len(flat) - 7, ">u8", flat, strides=(1,))
    # Suffixes that share their first bytes with no other one are in no repeat.
    known = np.zeros(len(text), np.uint64)
    for i in range(least // 8):
        known = mix(known + eight[text * width + place + 8 * i].astype(np.uint64))
    slot = (known >> np.uint64(44)).astype(np.int64)
    several = np.bincount(slot)[slot] > 1
    text, place = text[several], place[several]
    if not len(text):
        return
    keys = [eight[text * width + place + 8 * i].astype(np.uint64) for i in range(words)]
    order = np.lexsort(keys[::-1])  # the suffix array
    text, place = text[order], place[order]
    common = np.zeros(len(order), np.int64)  # with the suffix before
    equal = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        differ = key[order][1:] ^ key[order][:-1]
        same = np.full(len(differ), 8)
        for i in range(8):
            same = np.where((differ >> np.uint64(8 * i)) > 0, 7 - i, same)
        common[1:] += np.where(equal, same, 0)
        equal &= differ == 0
    left = (n[text] - place)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(place > 0, table[text, place - 1].astype(np.int64), -1 - text)  # a text's first byte follows nothing
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))

    stack: list[tuple[int, int]] = []  # open intervals: common length, first suffix
    for i in [*np.flatnonzero((common >= least) | np.append(common[:-1] >= least, False) | (np.roll(common, 1) >= least)), len(order)]:
        length = common[i] if i < len(order) else 0
        first = i - 1
        while stack and stack[-1][0] > length:
            known, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield known, text[first:i], place[first:i]
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _repeats_in(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """The first document of each different piece, and what of the piece stands in earlier documents.

    The rows are sorted by anchor, bytes and document. A piece that isn't the
    only one of its anchor is compared with the others.
    """
    own = np.flatnonzero(np.append(True, (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])))
    anchor, content, ids = anchor[own], content[own], ids[own]
    texts = texts.take(pa.array(own))
    new = np.append(True, anchor[1:] != anchor[:-1])
    varied = np.flatnonzero(~(new & np.append(new[1:], True)))
    earlier: dict[int, list[dict]] = {}
    if len(varied):
        for length, text, place in maximal_repeats(texts.take(pa.array(varied)).to_pylist(), REPEAT_BYTES):
            member = varied[text]
            late = ids[member] > ids[member].min()
            for i, start in zip(member[late].tolist(), place[late].tolist()):
                spans = earlier.setdefault(i, [])
                if not any(s["from"] <= start and start + length <= s["to"] for s in spans):
                    spans.append({"from": start, "to": start + int(length)})
    spans = pa.array([earlier.get(i) for i in range(len(own))], pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
    return pa.RecordBatch.from_arrays([pa.array(content), pa.array(ids), spans], names=["content", "first_id", "earlier"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_repeats_in` for sorted rows, cut where an anchor ends."""
    waiting: list[pa.RecordBatch] = []
    rows = 0

    def whole(table: pa.Table) -> pa.RecordBatch:
        texts = table["bytes"].combine_chunks()
        data, offsets = flat_bytes(texts)
        content = _contents(data, offsets[:-1], offsets[1:]).astype(np.int64)
        return _repeats_in(table["anchor"].to_numpy(), content, table["doc_id"].to_numpy(), texts)

    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= SORTED_TOGETHER:
            table = pa.Table.from_batches(waiting)
            key = table["anchor"].to_numpy()
            cuts = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
            start = 0
            while True:
                stop = cuts[np.searchsorted(cuts, start + SORTED_TOGETHER)] if start + SORTED_TOGETHER < len(key) else len(key)
                if stop == len(key):
                    break
                yield whole(table.slice(start, stop - start))
                start = stop
            waiting, rows = table.slice(start).to_batches(), len(key) - start
    if rows:
        yield whole(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated stretches out of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, kept, done, runs, run_end = (text or "").encode(), [], 0, 0, -1
            for span in sorted(spans or [], key=lambda s: s["from"]):
                if span["from"] > run_end:
                    runs += 1
                    kept.append(raw[done:span["from"]])
                run_end = max(run_end, span["to"])
                done = max(done, run_end)
            kept = b"".join([*kept, raw[done:]])
            rows.append((len(raw), len(raw) - len(kept), runs, kept))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    Texts are taken as UTF-8. A byte is removed if it lies in 50 bytes that
    also stand in the given text of a document with a smaller id. ``kept`` is
    what remains (it can begin or end inside a character), ``n_spans`` the
    number of stretches that went. A null text counts as empty; texts of fewer
    than 50 bytes stay as they are. Ids have to be unique integers; other
    columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(docs))
    shared = (docs.mapInArrow(lambda batches: _piece_rows(batches, crowded.value), "doc_id long, anchor long, piece long")
              .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shared_pieces, "doc_id long, piece long"))
    shared = saved(shared.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces")), "shared-pieces")

    dealt = docs.repartition(partitions, "doc_id")
    with_pieces = dealt.join(shared, "doc_id").select("doc_id", "text", "pieces")
    repeats = saved(with_pieces.mapInArrow(_piece_texts, "doc_id long, anchor long, bytes binary")
                    .repartition("anchor").sortWithinPartitions("anchor", "bytes", "doc_id")
                    .mapInArrow(_repeats, "content long, first_id long, earlier array<struct<from: int, to: int>>"), "repeats")

    # A piece is cut whole after its first document, and there where it holds earlier passages.
    whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("end") - F.col("start")).alias("to")))
    spans = (with_pieces.mapInArrow(_piece_places, "doc_id long, content long, start int, end int").join(repeats, "content")
             .withColumn("cut", F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.col("earlier")))
             .select("doc_id", "start", F.inline("cut"))
             .select("doc_id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to")))
    # Stored before the texts are shuffled again to be cut, so that they aren't on disk twice.
    spans = saved(spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans")), "repeated-spans")
    return (dealt.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return cut_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
