"""Training sequences without padding: documents cut into pieces of power-of-two length.

Each document's tokens are split by the binary digits of their number: as many
pieces of the longest length as fit, then one for each remaining digit. Every
piece is a sequence of its own, so none crosses documents or holds padding, and
a trainer draws each batch from sequences of one length.

Texts are tokenized by their words: a word always gives the same ids, so each
Python worker encodes a word once and joins the remembered ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contribgraph.llm.text_arrays import text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

#: Words whose ids a worker remembers before it starts afresh; longer ones aren't kept.
REMEMBERED = 2_000_000
REMEMBERED_CHARS = 40

#: Signs that are a token of their own behind a word.
_SIGNS = frozenset(".,;:!?")
#: Letters before this one have the same class and small letter in every Unicode version.
_SETTLED = "\u0130"
#: Plain words that are encoded in one call.
_AT_ONCE = 1000

_encoders: dict[str, WordEncoder] = {}


def _splits_at_spaces(definition: str) -> bool:
    """Whether the tokenizer drops white space, so that words can be encoded one by one."""
    parts = json.loads(definition)
    cutters = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    added = parts.get("added_tokens") or []
    return (cutters[0].get("type") == "Split" and cutters[0].get("behavior") == "Removed" and cutters[0].get("invert") is True
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added))


def _plain(word: str) -> bool:
    """Whether the word is made of common letters only, and so is cut nowhere."""
    return word.isalpha() and max(word) < _SETTLED


class WordEncoder:
    """Ids of texts as little-endian 32-bit numbers, with the ids of words seen before."""

    def __init__(self, definition: str):
        if not _splits_at_spaces(definition):
            raise ValueError("only tokenizers that drop white space can encode word by word")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or None
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, without added begin or end tokens; null is empty.

        Arrow finds the different words of all texts, so Python looks up each of
        them once; their ids are then dealt out to where the words stand.
        """
        found = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " "), " ")
        coded = found.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = words[:]
        self._learn(new)
        ids = list(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, at = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        data = pool[np.repeat(at[order] - ends + counts, counts) + np.arange(total)].tobytes()
        bounds = np.concatenate([[0], ends])[found.offsets.to_numpy() - found.offsets[0].as_py()].tolist()
        return [data[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; one that is a known word with a capital or a sign takes its ids from that."""
        parts, whole = {}, []
        for word in filter(None, words):
            sign = word[-1] if word[-1] in _SIGNS else ""
            stem = word[:-1] if sign else word
            if stem and _plain(stem):
                parts[word] = stem.lower(), sign
            else:
                whole.append(word)
        stems = {part for pair in parts.values() for part in pair if part not in self.known}
        plain = [stem for stem in stems if stem not in _SIGNS]
        whole += stems & _SIGNS
        for at in range(0, len(plain), _AT_ONCE):
            some = plain[at:at + _AT_ONCE]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) != len(some):
                whole += some
                continue
            data = ids.tobytes()
            self.known.update(zip(some, (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, sign) in parts.items():
            self.known[word] = self.known[stem] + self.known[sign]


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept for the tasks that follow."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: the longest ones first, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Documents as token pieces: ``doc_id, start, length, ids, doc_tokens, task, nth``.

    ``ids`` holds little-endian unsigned 32-bit ids. A document ends with
    ``end_id``, so null and empty texts are one piece of one token. ``task`` and
    ``nth`` number the pieces of each length, see :func:`in_length_buckets`.
    Repeated rows are packed each; other columns are ignored. ``longest`` must
    be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    WordEncoder(definition)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, task, seen = _encoder(shared.value), TaskContext.get().partitionId(), {}
        for batch in text_steps(batches):
            rows = []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    nth = seen[length] = seen.get(length, -1) + 1
                    rows.append((i, start, length, ids[4 * start:4 * (start + length)], total, nth))
                    start += length
            which, start, length, ids, total, nth = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(which)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"])

    docs = documents.select("doc_id", "text")
    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, "
                                "doc_tokens long, task int, nth long")


def in_length_buckets(pieces: DataFrame) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset`` 0; sequences of one length have ids in a row.

    ``pieces`` needs ``length, task, nth``; the last two are dropped. Ids run from
    0, shortest sequences first, so a range of ids is a bucket to draw batches from.
    """
    stored = saved(pieces, "token-pieces")
    # One row per task and length, of which there are 13 up to 4,096 tokens.
    counts = sorted(tuple(r) for r in stored.groupBy("length", "task").agg(F.max("nth") + 1).collect())
    firsts = np.cumsum([0, *[n for *_, n in counts]]).tolist()
    first = stored.sparkSession.createDataFrame([(length, task, at) for (length, task, _), at in zip(counts, firsts)],
                                                "length long, task int, first long")
    return (stored.join(F.broadcast(first), ["length", "task"])
            .withColumns({"sequence_id": F.col("first") + F.col("nth"), "offset": F.lit(0).cast("long")})
            .select(*[c for c in stored.columns if c not in ("task", "nth")], "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Where every token of the ``documents`` table goes, with a checksum of each piece instead of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = token_pieces(documents, os.path.join(folder, "word_bpe_49k.json"), end_id)
    return in_length_buckets(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
