"""Near-duplicate documents, repeated lines and repeated passages against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from contribgraph.llm import repeated_passages
from contribgraph.llm.components import connected_components
from contribgraph.llm.line_dedup import drop_repeated_lines, repeated_lines
from contribgraph.llm.near_duplicates import drop_near_duplicates, duplicate_groups, parity
from contribgraph.llm.repeated_passages import (_piece_contents, crowded_anchors, cut_repeated_passages, is_crowded,
                                                maximal_repeats)
from tests.llm.conftest import sentence


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    sets = {i: _shingles(text) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_brute_force(documents, rows):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in duplicate_groups(documents).collect()}
    assert found == _groups(rows)


def test_near_duplicates_link_a_chain_of_variants(spark):
    """Neighbours in the chain are similar, its ends aren't."""
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(12):
        words[4 * i] = f"new{i}"
        rows.append((i * 7 % 12, " ".join(words)))
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows)


def test_variants_around_the_needed_similarity(spark):
    """Many versions of one text, each with its own changes: some pairs just reach 75%, some just miss it."""
    rng = random.Random(8)
    rows = []
    for i in range(60):
        words = [f"w{j}" for j in range(120)]
        for at in rng.sample(range(120), rng.randint(1, 5)):
            words[at] = f"v{i}-{at}"
        rows.append((i, " ".join(words)))
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows)


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(2)
    for size in (0, 1, 50, 3000):
        a, b = (np.unique(rng.integers(0, 2 * size + 1, size)).astype(np.uint64) for _ in range(2))
        bits = int(np.unpackbits((parity(a) ^ parity(b)).view(np.uint8)).sum())
        assert bits <= len(np.setxor1d(a, b)) and (bits - len(np.setxor1d(a, b))) % 2 == 0


def test_one_document_of_each_group_stays(documents, rows):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, first) in _groups(rows).items() if i == first}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (200, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {i: 0 for i in range(41)} | {90: 90, 100: 90, 200: 90}


def test_lines_one_edit_apart(spark):
    rows = [(1, "The quick brown fox jumps over it.\nshort\n\nX"), (2, "The quick brown fox jumps ower it.\nshort\nshart"),
            (3, "The quick brown fox jumps over it\nThe quick brown fox jumps over it.."),
            (4, "The quick brwn fox jumps ower it.\nnew"), (5, None), (6, ""), (7, "new\nnew")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, keep_emptied=True).collect()}
    assert cleaned == {1: rows[0][1], 2: "shart", 3: "", 4: "new", 5: None, 6: "", 7: ""}
    assert {r["doc_id"] for r in drop_repeated_lines(docs).collect()} == {1, 2, 4, 5, 6}


def test_equal_lines_of_odd_documents(documents, rows):
    seen, expected = set(), set()
    for i, text, *_ in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                if line in seen:
                    expected.add((i, n))
                seen.add(line)
    found = repeated_lines(documents).collect()
    assert {(r["doc_id"], r["line"]) for r in found if not r["near"]} == expected


def _without_passages(rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        covered = np.zeros(len(raw) + 1, bool)
        for k, s in enumerate(strings):
            if s in seen:
                covered[k:k + 50] = True
        seen.update(strings)
        spans = int((covered[:-1] & ~np.append(False, covered[:-1])[:-1]).sum())
        expected[i] = (len(raw), int(covered.sum()), spans, bytes(b for b, c in zip(raw, covered) if not c))
    return expected


def test_passages_equal_brute_force(documents, rows):
    found = {r["doc_id"]: (*r[1:4], bytes(r["kept"])) for r in cut_repeated_passages(documents).collect()}
    assert found == _without_passages(rows)


def test_passages_with_all_anchors_cut_finely(documents, rows, monkeypatch):
    every = np.full(repeated_passages.CROWD_FLAGS // 64, ~np.uint64(0))
    monkeypatch.setattr(repeated_passages, "crowded_anchors", lambda docs: every)
    repetitive = [(10**6 + i, "ab" * 60 + "x" * (70 + i) + "ab" * 40) for i in range(4)]
    docs = documents.select("doc_id", "text")
    docs = docs.unionAll(docs.sparkSession.createDataFrame(repetitive, "doc_id long, text string"))
    found = {r["doc_id"]: (*r[1:4], bytes(r["kept"])) for r in cut_repeated_passages(docs).collect()}
    assert found == _without_passages([*rows, *repetitive])


def test_a_passage_of_very_many_documents(spark):
    """The pieces at its edges all differ and have the same anchor; they are not sorted as one group."""
    passage = sentence(1, 40)
    rows = [(i, f"{sentence(2 * i + 10, 15)} {passage} {sentence(2 * i + 11, 15)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    different = {pair for batch in _piece_contents([pa.RecordBatch.from_pydict({"text": [text for _, text in rows]})])
                 for pair in zip(*(c.to_pylist() for c in batch.columns))}
    large = {anchor for anchor, n in Counter(anchor for anchor, _ in different).items() if n > 5000}
    flags = crowded_anchors(docs)
    assert large and is_crowded(np.array(sorted(large)), flags).all()
    assert is_crowded(np.array(sorted({anchor for anchor, _ in different})), flags).mean() < 0.01
    found = {r["doc_id"]: (*r[1:4], bytes(r["kept"])) for r in cut_repeated_passages(docs).collect()}
    assert found == _without_passages(rows)


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 14))) for _ in range(rng.randint(1, 5))]
        places = defaultdict(set)
        for i, t in enumerate(texts):
            for s in range(len(t)):
                for e in range(s + 3, len(t) + 1):
                    places[t[s:e]].add((i, s))
        expected = set()
        for string, at in places.items():
            left = {texts[i][s - 1] if s else ("start", i) for i, s in at}
            right = {texts[i][s + len(string)] if s + len(string) < len(texts[i]) else ("end", i) for i, s in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                expected.add((len(string), frozenset(at)))
        found = {(int(n), frozenset(zip(map(int, t), map(int, p)))) for n, t, p in maximal_repeats(texts, 3)}
        assert found == expected


def test_empty_tables(no_documents):
    assert duplicate_groups(no_documents).count() == 0
    assert drop_repeated_lines(no_documents).count() == 0
    assert cut_repeated_passages(no_documents).count() == 0


def test_line_dedup_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "same line", [7]), (2, "same line\nother", None)], "doc_id long, text string, _dropped array<int>")
    assert {tuple(r) for r in drop_repeated_lines(docs).select("doc_id", "text").collect()} == {(1, "same line"), (2, "other")}
    assert drop_repeated_lines(docs).columns == docs.columns


def test_near_lines_equal_all_pairs(spark):
    """Short lines may differ by a sign or white space only, and not if they have digits."""
    def near(a: str, b: str) -> bool:
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        edits = [(i, "") for i in range(len(longer))] if len(longer) > len(shorter) else [(i, c) for i, c in enumerate(shorter)]
        edits = [(longer[i], c) for i, c in edits if longer[:i] + c + longer[i + 1:] == shorter]
        if len(shorter) >= 20:
            return bool(edits)
        letters = any(c.isalpha() for c in a) and not any(c.isdigit() for c in a + b)
        return len(longer) < 20 and letters and any(not (x + y).isalnum() and not x.isalnum() and not y.isalnum() for x, y in edits)

    rng = random.Random(3)
    lines = ["".join(rng.choice("ab.!1 ") for _ in range(rng.randint(1, 5))) for _ in range(500)]
    lines += ["x" * rng.randint(13, 19) + "".join(rng.choice("ab.") for _ in range(4)) for _ in range(200)]
    lines += ["Read more...", "Read more..", "St.", "Nt.", "1.5", "15", "---", "--"]
    first = {}
    for place, line in enumerate(lines):
        if line.strip():
            first.setdefault(line, place)
    expected = {place for place, line in enumerate(lines) if line in first and any(near(line, x) for x in first if x != line and first[x] < first[line])}
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 10:i * 10 + 10])) for i in range(len(lines) // 10 + 1)], "doc_id long, text string")
    assert {r["doc_id"] * 10 + r["line"] for r in repeated_lines(docs).where("near").collect()} == expected


def test_texts_are_shuffled_once_to_be_cut(documents):
    """What is cut stands in a table by then, so the last step deals out the texts only once."""
    plan = cut_repeated_passages(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
