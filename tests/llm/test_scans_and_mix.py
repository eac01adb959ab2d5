"""Language, tokens, benchmark passages, licenses, fingerprints, reputation and mixing."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contribgraph.llm.decontamination import benchmark_hits, drop_contaminated
from contribgraph.llm.fingerprints import fingerprints, likeness
from contribgraph.llm.language_id import drop_without_language, identify, languages_of_documents, train
from contribgraph.llm.license_scan import NOTICES, find_notices
from contribgraph.llm.mixing import measured, mixed_blocks, mixed_documents, permuted, weighted_sources
from contribgraph.llm.token_counts import token_counts
from contribgraph.llm.url_reputation import judge_pages
from contribgraph.llm.working_tables import saved
from tests.llm.conftest import sentence


def test_held_out_languages(spark, small_dir):
    found = languages_of_documents(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_texts(spark, documents, rows, no_documents):
    labelled = spark.createDataFrame([("the cat and the dog of the house " * 5, "en"), ("der hund und die katze im haus " * 5, "de")],
                                     "text string, lang string")
    model = train(labelled)
    found = {r["doc_id"]: r for r in identify(documents, model).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        known = any(c.isalpha() for c in text or "")
        assert (found[i]["lang_pred"] == "und") == (not known) and 0 <= found[i]["score"] <= 1
    half = spark.createDataFrame([(1, "the cat and the dog of the house " * 9 + "der hund und die katze im haus " * 9)], "doc_id long, text string")
    assert len(identify(half, model).first()["languages"]) == 2
    assert drop_without_language(documents, model).where("text IS NULL OR text = ''").count() == 0
    assert {r["lang_pred"] for r in identify(documents, train(no_documents)).collect()} == {"und"}


def test_texts_in_no_known_language_go(spark, small_dir):
    """Random letters and other languages go; short and mixed texts in known languages stay."""
    labelled = spark.read.parquet(f"{small_dir}/documents.parquet")
    by_lang = {r["lang"]: r["text"] for r in labelled.groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).collect()}
    parts = [text[:400] for _, text in sorted(by_lang.items())]
    rng = random.Random(1)
    clean = [*(text[:40] for text in parts), " ".join(parts[:2]), " ".join(parts[1:4])]
    foreign = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300)),  # made up for this test
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan."]
    docs = spark.createDataFrame(list(enumerate(clean + foreign)), "doc_id long, text string")
    kept = drop_without_language(docs, train(labelled))
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(clean)))


def test_token_counts_equal_the_tokenizer(spark, documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [r[1] for r in rows] + ["don't  we'll 's''s \n\n x \t1234 <|endoftext|> you've'd", "  a b 　 ", "12½ ²", "'s 's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert token_counts(documents, path).count() == len(rows)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_hits(spark, documents, rows, part_bytes):
    """A benchmark in one part or in several gives the same hits."""
    bench = spark.createDataFrame([(5, sentence(2, 15)), (40, sentence(2, 12).upper() + "!"), (6, "two, words"), (7, None), (8, "..."), (None, "one")],
                                  "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], len(r["hit_words"]), r["items"]) for r in benchmark_hits(documents, bench, part_bytes=part_bytes).collect()}
    assert found[9] == (35, 15, ["40", "5"]) and found[10] == (35, 15, ["40", "5"])
    assert found[8] == (2, 2, ["6"]) and found[6] == found[7] == (1, 1, []) and found[3] == found[4] == (0, 0, [])
    assert sum(hit for _, hit, _ in found.values()) == 34
    assert drop_contaminated(documents, bench).count() == len(rows) - 5
    assert drop_contaminated(documents, bench.limit(0)).count() == len(rows)


def test_licenses_in_long_texts(spark, documents):
    rows = [(i, f"{sentence(i, 50 * i)}\n{notice}\n{sentence(-i, 70)}") for i, (_, notice) in enumerate(NOTICES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in find_notices(docs).collect()}
    assert {(i, name) for i, (name, _) in enumerate(NOTICES)} <= found
    assert find_notices(documents).count() == 0
    with pytest.raises(ValueError):
        find_notices(documents, (("X", "..."),))


def test_notices_under_five_words(spark):
    texts = ["All rights reserved.", sentence(1, 300) + "\n(c) Example. ALL RIGHTS RESERVED\n" + sentence(2, 90), "all rights", "All rights are reserved.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in find_notices(docs).collect()} == {(0, "All-Rights-Reserved"), (1, "All-Rights-Reserved")}
    assert {r["doc_id"] for r in find_notices(docs, (("X", "Rights"),)).collect()} == {0, 1, 2, 3}


def test_licenses_with_similar_headers(spark):
    """Each published header is found as its own license only."""
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.\n"
           "You should have received a copy of the GNU General Public License along with this program.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of conditions and "
           "the following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
           "and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    texts = {
        "GPL-2.0-or-later": gnu.format("program", "", "2"), "GPL-3.0-or-later": gnu.format("program", "", "3"),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser", "2.1"), "LGPL-3.0-or-later": gnu.format("library", "Lesser", "3"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero", "3"), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
                              "products derived from this software without specific prior written permission.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, Example has waived all copyright and related or neighboring rights to this work.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    docs = spark.createDataFrame([(name, f"{sentence(i, 90)}\n{text}\n{sentence(-i, 70)}") for i, (name, text) in enumerate(texts.items())],
                                 "doc_id string, text string")
    assert sorted((r["doc_id"], r["license"]) for r in find_notices(docs).collect()) == sorted((name, name) for name in texts)
    both = spark.createDataFrame([(1, texts["GPL-2.0-or-later"] + "\n" + texts["GPL-3.0-or-later"])], "doc_id long, text string")
    assert {r["license"] for r in find_notices(both).collect()} == {"GPL-2.0-or-later", "GPL-3.0-or-later"}


def test_fingerprints_estimate_shared_text(spark, documents, rows, no_documents):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(documents).collect()}
    assert len(found) == len(rows)
    assert found[0] == found[1] == found[14] != found[2] and found[4] == ""
    pairs = spark.createDataFrame([(found[0], found[2]), (found[4], found[5]), (found[0], found[4])], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(near[0] - 51 / 61) < 0.15  # five of 56 shingles differ
    assert near[1:] == [1, 0]
    assert fingerprints(no_documents).count() == 0


def test_unrelated_short_texts_have_unlike_fingerprints(spark):
    texts = spark.createDataFrame([(i, sentence(1000 + i, 5)) for i in range(200)], "doc_id long, text string")
    found = saved(fingerprints(texts), "short-texts")
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    assert pairs.agg(F.max(likeness(F.col("a.fingerprint"), F.col("b.fingerprint")))).first()[0] <= 0.3



def test_permutation(spark):
    for n in (1, 2, 7, 50):
        rows = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(5))).collect()
        assert sorted(r[0] for r in rows) == list(range(n))


def test_mix_meets_targets(documents, rows, no_documents):
    found = mixed_documents(documents).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixed_documents(documents).collect()))
    words = {i: len(re.findall("[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in found} == words and all(r["taken"] <= 3 * r["size"] for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault(rows[r["doc_id"]][3], []).append(r)
    for own in by_source.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert abs(sum(own[0]["target"] for own in by_source.values()) - sum(words.values())) < 1e-6
    blocks = mixed_blocks(documents).collect()
    assert sum(len(b["text"].split()) for b in blocks) == sum(b["n_words"] for b in blocks) == sum(r["taken"] for r in found)
    assert mixed_documents(no_documents).count() == mixed_blocks(no_documents).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    docs = spark.createDataFrame([(1, "a " * 90, "a"), (2, "b", "b"), (3, "c c", "c"), (4, "", "d")], "doc_id long, text string, source string")
    found = {r["source"]: r["target"] for r in weighted_sources(measured(docs)).collect()}
    assert found == {"a": 84.0, "b": 3.0, "c": 6.0, "d": 0.0}


def test_rules_and_reputation(spark):
    urls = ["http://X.net/a", "https://example.net/en/1?x", "http://www.example.com/de/", "http://example.com/fr", "http://a.org/fr/x#y",
            None, "no scheme", "http://bad.io/1", "http://good.io/1", "http://notexample.com/de/", "http://b.net?q=/"]
    pages = spark.createDataFrame([*enumerate(urls), *[(100 + i, "http://bad.io/") for i in range(60)], *[(200 + i, "http://good.io/") for i in range(60)]],
                                  "page_id long, url string").withColumn("verdict", F.lit("x"))
    outcomes = spark.createDataFrame([*[(100 + i, True) for i in range(60)], *[(200 + i, False) for i in range(60)]], "page_id long, bad boolean")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_pages(pages, outcomes).collect()}
    assert found[0] == ("x.net", "/a", "net/", "block") and found[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("example.com/de/", "block") and found[4][2:] == ("org/fr/", "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None) and found[9][2] is None and found[10][:3] == ("b.net", "", None)
    assert found[7][3] == "block" and found[8][3] == "allow"
    assert {r["verdict"] for r in judge_pages(pages, outcomes.limit(0)).where("rule IS NULL").collect()} == {"allow"}
