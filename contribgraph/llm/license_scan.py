"""Find license notices in documents.

A notice can stand anywhere in a long text, so the text is looked at through
overlapping windows, twice as long as a notice of each size and half
overlapping: every notice lies whole in one. Windows retrieve notices whose
smallest hash under some permutation is theirs too. With 64 bands of one value
each, a window that is only one fifth notice meets it with a probability above
0.999999. The match then has to hold three quarters of the notice's shingles.

Licenses share much of their wording, so one place can match several notices. It
belongs to the one that holds the most shingles there. The largest containment
would not do: the two-clause BSD text stands whole in the three-clause one.

Shingles have five words; a shorter notice is one shingle of its own length, and
texts are compared with it by shingles of that length.

A smallest hash can only agree if its shingle belongs to a notice, so windows
without any shingle of a notice are left out before they are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contribgraph.llm.word_columns import let, shingle_hashes
from contribgraph.session import table_path

SHINGLE_WORDS = 5
BANDS = 64
LEAST_PERCENT = 75
#: Shingles of all notices together; they are sent to every task.
MAX_NOTICE_SHINGLES = 100_000

#: What the headers of the GNU licenses have in common. Programs, libraries and files name themselves before it.
_GNU = ("free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; ")
_OR_LATER = "either version {} of the License, or (at your option) any later version."
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
_BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Notices by license, as they stand in files and at the end of pages. A text can reserve all rights instead.
NOTICES = (
    ("0BSD", _ISC + "."),
    ("AGPL-3.0-only", _GNU.format("Affero General Public License") + "version 3."),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License") + _OR_LATER.format("3")),
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _BSD + " 3." + _BSD_NAMES),
    ("BSD-4-Clause", _BSD + " 3. All advertising materials mentioning features or use of this software must display the following "
                            "acknowledgement: This product includes software developed by the organization. 4." + _BSD_NAMES),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
                "this software to the public domain worldwide."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", _GNU.format("General Public License") + "version 2."),
    ("GPL-2.0-or-later", _GNU.format("General Public License") + _OR_LATER.format("2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", _GNU.format("General Public License") + "version 3."),
    ("GPL-3.0-or-later", _GNU.format("General Public License") + _OR_LATER.format("3")),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0-or-later", _GNU.format("Library General Public License") + _OR_LATER.format("2")),
    ("LGPL-2.1-only", _GNU.format("Lesser General Public License") + "version 2.1."),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License") + _OR_LATER.format("2.1")),
    ("LGPL-3.0-only", _GNU.format("Lesser General Public License") + "version 3."),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License") + _OR_LATER.format("3")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def _words(text: Column) -> Column:
    """The small-letter words of a text; signs part words."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _smallest(hashes: Column) -> Column:
    """The smallest hash under each permutation."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda band: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band))))


def _windows_over(place: Column, half: int) -> Column:
    """The two windows of ``2 * half`` shingles that a place lies in (one, at the front of a text)."""
    window = F.floor(place / half)
    return F.transform(F.array(F.greatest(window - 1, F.lit(0)), window),
                       lambda w: F.struct(F.lit(half).alias("half"), (w * half).cast("int").alias("start")))


def _with_own_place(matches: DataFrame) -> DataFrame:
    """Without the matches that, in more than half of their places, hold less than another license's notice."""
    best = F.max(F.struct("held", "license")).over(Window.partitionBy("doc_id", "place"))
    lost = (best["held"] > F.col("held")) & (best["license"] != F.col("license"))
    return (matches.withColumn("place", F.explode("places")).withColumn("lost", lost.cast("int"))
            .groupBy("doc_id", "license", "notice", "window_start", "containment").agg(F.avg("lost").alias("lost")).where("lost <= 0.5"))


def find_notices(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, window_start`` for every license found in a document.

    ``containment`` is the largest part of a notice's shingles that one window
    holds, ``window_start`` the first word of the first such window. Texts that
    are null or have no words hold no notice. Notices of one license count as
    one; those without words are refused.
    """
    spark = documents.sparkSession
    templates = (spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
                 .withColumn("words", _words(F.col("text"))).withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
                 .withColumn("shingles", F.array_distinct(shingle_hashes(F.col("words"), SHINGLE_WORDS))).collect())
    # Windows go by the next power of two of a notice's length.
    rows = [(t["notice"], t["license"], t["length"], 1 << (len(t["shingles"]) - 1).bit_length(), t["shingles"])
            for t in templates if t["shingles"]]
    by_length: dict[int, dict[int, set[int]]] = {}
    for _, _, length, half, shingles in rows:
        by_length.setdefault(length, {}).setdefault(half, set()).update(shingles)
    if len(rows) < len(templates) or sum(len(own) for sizes in by_length.values() for own in sizes.values()) > MAX_NOTICE_SHINGLES:
        raise ValueError(f"notices need a word each, and have {MAX_NOTICE_SHINGLES} shingles together at most")
    wanted = spark.createDataFrame(rows, "notice int, license string, length int, half int, shingles array<long>")
    bands = wanted.select("*", F.posexplode(_smallest(F.col("shingles"))).alias("band", "value"))

    none = F.array().cast("array<struct<length:int,half:int,window_start:int,window:array<bigint>>>")

    def windows_of(words: Column, length: int, sizes: dict[int, set[int]]) -> Column:
        """The windows of one shingle length that hold a shingle of a notice of their size."""
        known = sorted(set().union(*sizes.values()))
        hits = lambda h: F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: F.get(h, i).isin(known))
        of_size = lambda h, at, size: F.transform(F.filter(at, lambda p: F.get(h, p).isin(sorted(sizes[size]))), lambda p: _windows_over(p, size))
        starts = lambda h, at: F.array_distinct(F.flatten(F.concat(*[of_size(h, at, size) for size in sorted(sizes)])))
        cut = lambda h, at: F.transform(starts(h, at), lambda w: F.struct(
            F.lit(length).alias("length"), w["half"].alias("half"), w["start"].alias("window_start"),
            F.slice(h, w["start"] + 1, w["half"] * 2).alias("window")))
        return let(shingle_hashes(words, length), lambda h: F.when(
            F.size(h) > 0, let(hits(h), lambda at: F.when(F.size(at) > 0, cut(h, at)).otherwise(none))).otherwise(none))

    windows = documents.select("doc_id", F.inline(let(_words(F.col("text")), lambda words: F.concat(
        none, *[windows_of(words, length, sizes) for length, sizes in by_length.items()]))))
    met = (windows.select("*", F.posexplode(_smallest(F.col("window"))).alias("band", "value"))
           .join(F.broadcast(bands), ["length", "half", "band", "value"]))
    places = F.filter(F.transform("window", lambda h, i: F.when(F.array_contains("shingles", h), F.col("window_start") + i)), F.isnotnull)
    matches = (met.withColumn("held", F.size(F.array_intersect("window", "shingles")))
               .withColumn("containment", F.col("held") / F.size("shingles")).where(F.col("containment") >= LEAST_PERCENT / 100)
               .dropDuplicates(["doc_id", "notice", "window_start"])
               .select("doc_id", "license", "notice", "window_start", "containment", "held", places.alias("places")))
    return (_with_own_place(matches).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("window_start").alias("window_start")))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that documents say they are under."""
    return find_notices(spark.read.parquet(table_path(tables_dir, "documents")))
