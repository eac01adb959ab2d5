"""Repair of broken conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing. Faulty logs lack turns, repeat them, or name the
wrong speaker. The repair keeps, re-labels, deletes and inserts turns at the
lowest total cost, and says for every turn what it did.

The cost of what follows a turn depends only on which speaker came last, so a
turn is a small min-plus matrix over four states. Equal turns in a row form a
run, which is crossed by binary powers of their matrix. Such products can be
taken piece by piece: conversations are sorted over all tasks, each task reports
only the conversations that cross its borders, and then unrolls its own edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from contribgraph.llm.working_tables import saved

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Extra cost of a truncated turn that stays.
TRUNCATED = 1

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
#: The speaker that may come next in each state (the system turn can only be kept), and the state it leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 40
_WHITE_SPACE = " \t\n\v\f\r"

#: Cost of ending in each state: missing turns are inserted.
_END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def _kept_state(state: int, initial: str) -> int | None:
    """State after keeping a turn of that speaker, or None where it can't stand."""
    if initial == "s":
        return _SYSTEM if state == _NOTHING else None
    return _NEXT[state] if initial == {_USER: "u", _ASSISTANT: "a"}[_NEXT[state]] else None


def _choices(state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn as ``(letter, cost, next state)``; ``symbol`` is the speaker's initial and the fault."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        kept = _kept_state(state, initial)
        if kept is not None:
            yield "K", KEEP + extra, kept
        yield "R", REROLE + extra, _NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Vector, ...]:
    """Cheapest way from state to state over ``2**k`` equal turns, inserts included."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    rows = [[_NEVER] * 4 for _ in _STATES]
    for s in _STATES:
        for _, cost, t in _choices(s, symbol):
            rows[s][t] = min(rows[s][t], cost)
    for _ in _STATES:
        rows = [[min(rows[s][t], INSERT + rows[_NEXT[s]][t]) for t in _STATES] for s in _STATES]
    return tuple(map(tuple, rows))


def _product(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(a[s][m] + b[m][t] for m in _STATES) for t in _STATES) for s in _STATES)


@lru_cache(maxsize=1 << 16)
def _before_run(symbol: str, length: int, after: Vector) -> Vector:
    """Cost to go before a run of equal turns, from the cost to go after it."""
    k = 0
    while length:
        if length & 1:
            matrix = _power(symbol, k)
            after = tuple(min(matrix[s][t] + after[t] for t in _STATES) for s in _STATES)
        length, k = length >> 1, k + 1
    return after


def _lowered(vector: Vector) -> Vector:
    """The vector less its minimum: only differences decide, and few different vectors are left to remember."""
    low = min(vector)
    return tuple(v - low for v in vector)


def _costs_after(runs: list[tuple[str, int]], after: Vector) -> list[Vector]:
    """Cost to go after each run, as :func:`_lowered` vectors."""
    found = [_lowered(after)]
    for symbol, length in reversed(runs[1:]):
        found.append(_lowered(_before_run(symbol, length, found[-1])))
    return found[::-1]


@lru_cache(maxsize=1 << 16)
def _edit(symbol: str, state: int, after: Vector) -> tuple[str, int]:
    """Letters of the cheapest edits up to and with one turn, and the state they lead to.

    Among equally cheap edits the first in ASCII order wins, letter by letter.
    """
    letters = ""
    while True:
        cost = _before_run(symbol, 1, after)
        options = [(letter, c + after[t], t) for letter, c, t in _choices(state, symbol)]
        options.append(("I", INSERT + cost[_NEXT[state]], _NEXT[state]))
        letter, _, state = min(o for o in options if o[1] == cost[state])
        letters += letter
        if letter != "I":
            return letters, state


def _unroll(runs: list[tuple[str, int]], state: int, after: Vector) -> tuple[list[str], int]:
    """Letters for every turn of the runs, and the state after the last."""
    letters = []
    for (symbol, length), vector in zip(runs, _costs_after(runs, after)):
        inside = [vector]
        for _ in range(length - 1):
            inside.append(_lowered(_before_run(symbol, 1, inside[-1])))
        for vector in reversed(inside):
            edits, state = _edit(symbol, state, vector)
            letters.append(edits)
    return letters, state


def _conversations(table: pa.Table) -> Iterator[tuple[object, int, int, list[tuple[str, int]]]]:
    """``(conv_id, first row, end, runs)`` of each conversation in a sorted piece of the table."""
    ids, symbols = table["conv_id"].to_pylist(), table["symbol"].to_pylist()
    start = 0
    for conv, rows in groupby(ids):
        end = start + sum(1 for _ in rows)
        yield conv, start, end, [(s, sum(1 for _ in run)) for s, run in groupby(symbols[start:end])]
        start = end


def _borders(table: pa.Table, conv_type: pa.DataType) -> pa.Table:
    """First and last conversation of a piece: id, runs as a matrix, and the last speaker."""
    table = table.sort_by("place")
    found = list(_conversations(table))

    def matrix(runs: list[tuple[str, int]]) -> list[int]:
        columns = []
        for t in _STATES:
            vector = tuple(0 if s == t else _NEVER for s in _STATES)
            for symbol, length in reversed(runs):
                vector = tuple(min(v, _NEVER) for v in _before_run(symbol, length, vector))
            columns.append(vector)
        return [columns[t][s] for s in _STATES for t in _STATES]

    return pa.table({"piece": table["piece"][:1], "first": pa.array([found[0][0]], conv_type),
                     "last": pa.array([found[-1][0]], conv_type), "n": pa.array([len(found)], pa.int64()),
                     "first_costs": [matrix(found[0][3])], "last_initial": [table["symbol"][-1].as_py()[0]]})


def _last_states(table: pa.Table, after: dict[int, Vector]) -> pa.Table:
    """Where a piece's last conversation leads from each state, if it goes on in the next piece."""
    table = table.sort_by("place")
    *_, (_, _, _, runs) = _conversations(table)
    piece = table["piece"][0].as_py()
    return pa.table({"piece": table["piece"][:1], "states": [[_unroll(runs, s, after[piece])[1] for s in _STATES]]})


_EDITS = "place long, step int, edit string, new_role string, illegal boolean"


def _edits(table: pa.Table, after: dict[int, Vector], begin: dict[int, tuple[int, str]]) -> pa.Table:
    """One row per edit of a piece; inserted turns stand before the turn at their place, or after the last one."""
    table = table.sort_by("place")
    piece = table["piece"][0].as_py()
    places, symbols = table["place"].to_pylist(), table["symbol"].to_pylist()
    rows = []
    for _, start, end, runs in _conversations(table):
        state, before = begin.get(piece, (_NOTHING, "")) if start == 0 else (_NOTHING, "")
        goes_on = end == len(places) and piece in after
        letters, final = _unroll(runs, state, after[piece] if goes_on else _END)
        while not goes_on and final in (_SYSTEM, _USER):
            letters[-1] += "I"
            final = _NEXT[final]
        for place, symbol, edits in zip(places[start:end], symbols[start:end], letters):
            for step, letter in enumerate(edits):
                role = None
                if letter in "IR":
                    state = _NEXT[state]
                    role = _ROLES[state]
                elif letter == "K":
                    state = _kept_state(state, symbol[0])
                illegal = letter != "I" and before != "" and before + symbol[0] not in ("su", "ua", "au")
                before = symbol[0] if letter != "I" else before
                rows.append((place, step, letter, role, illegal))
    names = ["place", "step", "edit", "new_role", "illegal"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_()]
    return pa.table([pa.array(column, t) for column, t in zip(zip(*rows), types)], names=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations of ``turns`` (``conv_id, turn, role, text``) sound.

    Returns ``conv_id, place, step, turn, edit, fault, illegal, role, text``.
    ``edit`` is K (keep), R (new role), D (delete) or I (insert an empty turn);
    ``place`` and ``step`` give their order. ``role`` and ``text`` are those of
    the repaired turn, null where it is deleted. ``fault`` is the first of
    ``blank``, ``duplicate`` (same speaker and text earlier) and ``truncated``
    (doesn't end in ``.``, ``!`` or ``?``) that holds; the first two are always
    deleted. ``illegal`` marks a turn whose speaker can't follow the one before.

    Turns are taken by number, null first; equal numbers by role, then by a hash
    of the text. A null text is blank, a null or unknown role can't be kept, rows
    with a null ``conv_id`` form one conversation, repeated rows are duplicates.
    Other columns are ignored; no turns give no rows.
    """
    spark = turns.sparkSession
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE))
    order = ["conv_id", "turn", "role", "digest"]
    ordered = (turns.select("conv_id", "turn", "role", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
                            F.right(solid, F.lit(1)).alias("ending"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("place", F.monotonically_increasing_id()))
    ordered = saved(ordered, "ordered-turns")
    # The earliest of equal turns is looked up by its unique place, so a text that is repeated very often loads no task.
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    initial = F.rpad(F.substring(F.coalesce("role", F.lit("")), 1, 1), 1, " ")
    mark = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("-")
    # A piece is what one task sorted: 33 bits below its number count the rows.
    light = saved(ordered.select("place", "conv_id", "role", "ending").join(first, "place", "left")
                  .withColumn("fault", fault)
                  .select("place", F.shiftright("place", 33).alias("piece"), "conv_id", "fault",
                          F.concat(initial, mark).alias("symbol")), "turn-symbols")
    pieces = light.select("piece", "place", "conv_id", "symbol")
    after, begin = _crossing_conversations(pieces)
    edits = pieces.groupBy("piece").applyInArrow(lambda table: _edits(table, after, begin), _EDITS)
    stays = F.col("edit").isin("K", "R")
    return (edits.join(light.select("place", "fault"), "place").join(ordered, "place")
            .select("conv_id", "place", "step", F.when(F.col("edit") != "I", F.col("turn")).alias("turn"), "edit",
                    F.when(F.col("edit") != "I", F.col("fault")).alias("fault"), "illegal",
                    F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
                    F.when(stays, F.col("text")).when(F.col("edit") == "I", "").alias("text")))


def _crossing_conversations(pieces: DataFrame) -> tuple[dict[int, Vector], dict[int, tuple[int, str]]]:
    """What pieces need to know of their neighbours where a conversation crosses the border.

    Returns the cost to go after each piece whose last conversation goes on, and
    the state and last speaker before each piece whose first one began earlier.
    Two conversations a piece reach the driver, however long they are.
    """
    conv = pieces.schema["conv_id"].dataType
    conv_type = to_arrow_type(conv)
    borders = (pieces.groupBy("piece").applyInArrow(
        lambda table: _borders(table, conv_type),
        f"piece long, first {conv.simpleString()}, last {conv.simpleString()}, n long, first_costs array<long>, last_initial string")
        .orderBy("piece").collect())
    after: dict[int, Vector] = {}
    for here, following in reversed(list(zip(borders, borders[1:]))):
        if here["last"] == following["first"]:
            beyond = after.get(following["piece"], _END) if following["n"] == 1 else _END
            costs = following["first_costs"]
            vector = tuple(min(costs[4 * s + t] + beyond[t] for t in _STATES) for s in _STATES)
            after[here["piece"]] = _lowered(vector)
    begin: dict[int, tuple[int, str]] = {}
    if after:
        crossing = pieces.where(F.col("piece").isin(list(after)))
        leads = dict(crossing.groupBy("piece").applyInArrow(lambda table: _last_states(table, after), "piece long, states array<long>").collect())
        for here, following in zip(borders, borders[1:]):
            if here["piece"] in after:
                state = begin[here["piece"]][0] if here["n"] == 1 and here["piece"] in begin else _NOTHING
                begin[following["piece"]] = leads[here["piece"]][state], here["last_initial"]
    return after, begin


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _reports(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order; holds one batch and the letters of one conversation."""
    cost_of = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    current, open_now = None, False

    def closed():
        low, high, turns, counts, cost, audit, digest, _ = current[1:]
        gaps = high - low + 1 - turns if turns else 0
        row = [current[0], gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], cost,
               "".join(audit), digest.hexdigest()]
        types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return [pa.array([v], t) for v, t in zip(row, types)]

    names = ["conv_id", *[part.split()[0] for part in _REPORT.split(", ")]]
    for batch in batches:
        done = []
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "edit", "fault", "illegal", "role", "text")]
        for conv, turn, edit, fault, illegal, role, text in zip(*columns):
            if not open_now or conv != current[0]:
                if open_now:
                    done.append(closed())
                current = [conv, None, None, 0, dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), 0, [],
                           hashlib.sha256(), False]
                open_now = True
            if turn is not None and turn != current[2]:
                current[1] = turn if current[1] is None else current[1]
                current[2] = turn
                current[3] += 1
            if fault:
                current[4][fault] += 1
            current[4]["illegal"] += illegal
            current[5] += cost_of[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            current[6].append(edit)
            if edit != "D":
                current[7].update(("\n" if current[8] else "").encode() + f"{role}:{text}".encode())
                current[8] = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*done)], names=names)
    if open_now:
        yield pa.RecordBatch.from_arrays(closed(), names=names)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text for each conversation.

    ``conversations`` (``conv_id``) names further conversations to report, such as
    those that lost all turns: they get zeros, no edits and the digest of an
    empty text. ``gaps`` counts turn numbers that are missing between the lowest
    and the highest; ``audit`` joins the edits' letters.
    """
    conv = turns.schema["conv_id"].dataType
    conv_type = to_arrow_type(conv)
    # A digest runs through a text in order: one task streams a conversation, batch by batch.
    found = (repair_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
             .mapInArrow(lambda batches: _reports(batches, conv_type), f"conv_id {conv.simpleString()}, {_REPORT}"))
    if conversations is None:
        return found
    named = conversations.select(F.col("conv_id").alias("_named")).distinct()
    joined = named.join(found, F.col("_named").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("_named").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
