"""Count a tokenizer's tokens per document without keeping token ids.

Byte-level tokenizers cut a text into pre-tokens (words with their leading
space, numbers, runs of signs) and merge pieces only inside them. A pre-token
therefore always gives the same number of tokens, so each task counts the
pieces of each distinct pre-token once, joins those counts to the pre-token
frequencies of its documents, and adds up. Words stay where they are read: a
shuffle of all pre-tokens would move more than the texts themselves.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contribgraph.llm.text_arrays import text_steps
from contribgraph.session import table_path

#: How byte-level tokenizers cut a text: English endings, words, numbers, signs, white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pre-tokens whose counts a task remembers before it starts afresh; longer ones aren't kept.
REMEMBERED = 500_000
REMEMBERED_CHARS = 64


def check_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer cuts texts as :data:`PRE_TOKENS` does."""
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    if parts.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError("only byte-level tokenizers without a normalizer or prefix space can be counted by pre-token")


class PieceCounter:
    """Token counts of texts, with the counts of pre-tokens seen before."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t["content"] for t in json.loads(definition).get("added_tokens") or []]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pieces: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a text that spells out an added token goes to the tokenizer whole."""
        totals = np.zeros(len(texts), np.int64)
        frequencies = []
        for i, text in enumerate(texts):
            if text and self.added and self.added.search(text):
                totals[i] = len(self.tokenizer.encode(text, add_special_tokens=False))
                text = None
            frequencies.append(Counter(PRE_TOKENS.findall(text or "")))
        new = list(set().union(*frequencies) - self.pieces.keys())
        if len(self.pieces) + len(new) > REMEMBERED:
            self.pieces = {}
            new = list(set().union(*frequencies))
        self.pieces.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        for i, words in enumerate(frequencies):
            totals[i] += sum(n * self.pieces[word] for word, n in words.items())
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.pieces[word]
        return totals


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every document; null and empty texts count 0.

    ``tokenizer_file`` is a tokenizer definition in JSON that the driver reads;
    its text travels with the tasks. Begin and end tokens aren't added, and
    nothing is cut off or padded. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    check_tokenizer(definition)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(shared.value)
        for batch in text_steps(batches):
            totals = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    docs = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and which exceed a context of ``limit``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    counts = token_counts(documents, os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
