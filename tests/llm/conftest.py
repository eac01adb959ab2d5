"""Small documents with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, line int, size string, band int, anchor string"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, and null, empty, blank, short and long texts."""
    base = sentence(1, 60)
    changed = " ".join([*base.split()[:30], "other", *base.split()[31:]])
    passage = sentence(2, 15)
    texts = [base, base, changed, None, "", " \n\t ", "one", "One", "two words", passage + " " + sentence(3, 20),
             sentence(4, 20) + "\n" + passage, "é" * 70, "é" * 80, sentence(5, 30_000), base.upper(), sentence(6, 8) + "\n" + sentence(6, 8)]
    return [(i, t, ["en", None][i % 2], ["b", "a", None, "a"][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
