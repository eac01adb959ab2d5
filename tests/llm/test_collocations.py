"""Phrase counts and scores against plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from contribgraph.llm.collocations import PAIR_BITS, _leaves, collocations, phrase_counts

WORDS = ["New", "york", "the", "of", "city", "is", "big", "é", "a\x01b", "ÀB", "x-y", "3"]


def _texts():
    """Random word strings with set phrases, odd spaces and signs; made up for the test."""
    rng = random.Random(3)
    texts = [None, "", " \t", ".,;", "one"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 30)):
            parts.append(rng.choice([*WORDS, "new york", "new york city", "the  city\tof", f"rare{rng.random()}"]))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]))
        texts.append("".join(parts))
    return [(i, text, ["en", "fr", None][i % 3], 1) for i, text in enumerate(texts)]


def _expected(rows, min_count, covered):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for phrase, a in candidates.items():
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            longer = [b for p, b in candidates.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * b >= covered * a for b in longer):
                found.add((lang, " ".join(phrase), a, left, right, total[lang], score))
    return found


def test_collocations_equal_brute_force(spark):
    rows = _texts()
    documents = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, f int").repartition(5)
    found = collocations(documents, min_count=12, covered_percent=60).collect()
    assert len(found) > 20
    assert {tuple(r) for r in found} == _expected(rows * 2, 12, 60)
    assert len(found) == len({(r["lang"], r["phrase"]) for r in found})


def test_no_documents_have_no_phrases(no_documents):
    words, phrases = phrase_counts(no_documents)
    assert words.count() == phrases.count() == collocations(no_documents).count() == 0


def test_memory_of_a_task_stays_small():
    """Five megabytes of made-up words in one batch, with every pair taken for a frequent one."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(800)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    frequent = np.full((1 << PAIR_BITS) // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in _leaves(iter([batch]), frequent)) > 100_000
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
