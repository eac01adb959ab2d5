"""Token pieces put together again give each document's tokens."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contribgraph.llm.packing import in_length_buckets, token_pieces

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_round_trip(spark, documents, rows, vocabulary):
    odd = ["Don't stop... 'tis 3,000!", "a b\tc\r\nd  e", "été İIΣ <|endoftext|>x", "日本語。 Word, word. WORD?!"]
    texts = {r[0]: r[1] for r in rows} | {100 + i: text for i, text in enumerate(odd)}
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(more)
    packed = in_length_buckets(token_pieces(docs, vocabulary, END)).collect()

    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] <= 4096 and row["length"].bit_count() == 1 and row["offset"] == 0
        pieces[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
    for doc_id, text in texts.items():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        found = sorted(pieces[doc_id])
        assert sum((ids for _, ids, _ in found), []) == expected
        assert [start for start, *_ in found] == np.cumsum([0, *[len(ids) for _, ids, _ in found]])[:-1].tolist()
        assert {total for *_, total in found} == {len(expected)}
    assert sorted(row["sequence_id"] for row in packed) == list(range(len(packed)))
    lengths = [row["length"] for row in sorted(packed, key=lambda row: row["sequence_id"])]
    assert lengths == sorted(lengths)


def test_no_documents_give_no_pieces(no_documents, vocabulary):
    assert in_length_buckets(token_pieces(no_documents, vocabulary, END)).count() == 0


def test_the_longest_piece_must_be_a_power_of_two(documents, vocabulary):
    with pytest.raises(ValueError):
        token_pieces(documents, vocabulary, END, longest=3000)
