"""Conversation repair against a plain search over all edits; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from contribgraph.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"
SPACE = " \t\n\v\f\r"


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        solid = (text or "").strip(SPACE)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _expected(rows):
    """Report of one conversation, by trying every edit at every turn."""
    faults = _faults(rows)
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            options += [(2 + best(i, n, inserted + 1)[0], "I" + best(i, n, inserted + 1)[1]) for n in may_follow[last] if n != "s"]
        if i < len(rows):
            rest = best(i + 1, last, 0)
            options.append((3 + rest[0], "D" + rest[1]))
            if faults[i] not in ("blank", "duplicate"):
                for n in may_follow[last]:
                    rest = best(i + 1, n, 0)
                    extra = faults[i] == "truncated"
                    if (rows[i][1] or " ")[:1] == n:
                        options.append((extra + rest[0], "K" + rest[1]))
                    if n != "s":
                        options.append((2 + extra + rest[0], "R" + rest[1]))
        return min(options, default=(10 ** 9, ""))

    cost, audit = best(0, "", 0)
    repaired, rest, last = [], list(rows), ""
    for letter in audit:
        role, text = (None, "") if letter == "I" else rest.pop(0)[1:]
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            repaired.append(f"{role}:{text}")
    turns = {t for t, *_ in rows if t is not None}
    initials = [(role or " ")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def _random_conversation(rng, n):
    texts = ["Fine.", "Yes!", "Cut off", "", " \n", "What now? ", "So it is. ", None]
    rows, turn = [], 0
    for i in range(n):
        turn += rng.choice([1, 1, 1, 3])
        text = rng.choice(texts) if rng.random() < 0.4 else f"Sentence {i}" + rng.choice([".", ".", "!", ""])
        rows.append((turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text))
    return rows


def _frame(spark, conversations):
    rows = [(conv, *row, "x", 1) for conv, rows in conversations.items() for row in rows]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_report_equals_a_search_over_all_edits(spark):
    rng = random.Random(5)
    conversations = {i: _random_conversation(rng, rng.randint(1, 9)) for i in range(300)}
    conversations[None] = [(None, "user", "Hello?"), (1, "assistant", "Hello.")]
    conversations[1000] = [(3, "user", "Again."), (3, "user", "Again."), (3, "user", "Again.")]
    found = {r[0]: tuple(r[1:]) for r in repair_report(_frame(spark, conversations)).collect()}
    assert found == {conv: _expected(rows) for conv, rows in conversations.items()}


def test_a_conversation_longer_than_a_task_is_repaired_as_one(spark):
    rng = random.Random(6)
    conversations = {1: _random_conversation(rng, 5), 2: _random_conversation(rng, 190),
                     3: [(i, "user", f"Turn {i}.") for i in range(101)], 4: _random_conversation(rng, 3)}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        turns = _frame(spark, conversations)
        pieces = {r[0] >> 33 for r in repair_conversations(turns).where("conv_id = 2").select("place").distinct().collect()}
        found = {r[0]: tuple(r[1:]) for r in repair_report(turns).collect()}
    finally:
        spark.conf.unset(setting)
    assert len(pieces) > 2
    assert found == {conv: _expected(rows) for conv, rows in conversations.items()}


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == 0
    named = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(repair_report(none, named).collect(), key=str) == [(7, *[0] * 6, "", empty), (None, *[0] * 6, "", empty)]
