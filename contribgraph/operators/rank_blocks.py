"""Rank steps as a block-sparse matrix times a vector.

Vertices are numbered and cut into parts; a part's ranks are one binary vector.
Edges are cut into blocks of about a million that share a source part. A step
joins each block with the ranks of its part, sums up what the block gives to
every target, and sends these sums to the parts of the targets. So a step
shuffles a slot number and a double per block and target, whatever the ids are.

A part with many edges has several blocks, each with a copy of the part's
ranks, so one hub cannot load one task. Sums are added up in the order of the
blocks, so a step that runs again gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.operators.graph import transition_shares
from contribgraph.operators.reports import global_positions

EDGES_PER_BLOCK = 1_000_000
VERTICES_PER_PART = 200_000
MIN_PARTS = 8
#: A vertex's number is its part (upper 32 bits) and its slot there.
SLOT = 0xFFFFFFFF

BLOCK = "part int, block int, src binary, share binary, starts binary, targets binary"
#: ``ranks`` holds one vector for the start and one for each step taken since; ``changes`` the total change of each step.
STATE = "part int, ranks binary, changes array<double>"
#: Sums for some slots of a part, or (sender -1) the part's own state.
MESSAGE = "part int, sender long, slots binary, sums binary, ranks binary, changes array<double>"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}


@dataclass
class EdgeBlocks:
    """Cached edge blocks, partitioned and sorted on ``(part, block)``, and how many each part has."""

    rows: DataFrame
    sizes: DataFrame
    count: int


def number_vertices(start: DataFrame, n_edges: int) -> DataFrame:
    """``id, rank, part, slot``: vertices in the order of their ids, cut into parts of equal size."""
    placed = global_positions(start, ["id"])
    n = placed.count()
    parts = max(MIN_PARTS, -(-n_edges // EDGES_PER_BLOCK), -(-n // VERTICES_PER_PART))
    size = F.lit(max(1, -(-n // parts)))
    at = F.col("position") - 1
    return placed.select("id", "rank", F.floor(at / size).cast("int").alias("part"), (at % size).cast("int").alias("slot"))


def _number() -> Column:
    return F.shiftleft(F.col("part").cast("long"), 32) + F.col("slot")


def edge_blocks(edges: DataFrame, vertices: DataFrame) -> EdgeBlocks:
    """Blocks of the transition shares of ``edges`` (``src, dst, weight``) between numbered ``vertices``."""
    for end in ("src", "dst"):
        at = vertices.select(F.col("id").alias(end), _number().alias("_number"))
        edges = edges.join(at, end).drop(end).withColumnRenamed("_number", end)
    shares = transition_shares(edges).select("src", "dst", "share").persist()
    part = F.shiftright("src", 32).cast("int").alias("part")
    sizes = (vertices.select("part").distinct().join(shares.groupBy(part).count(), "part", "left")
             .select("part", F.greatest(F.lit(1), F.ceil(F.col("count") / EDGES_PER_BLOCK)).cast("int").alias("n_blocks"))).collect()
    count = sum(row.n_blocks for row in sizes)  # one row for each million edges or fewer
    sizes = edges.sparkSession.createDataFrame(sizes, "part int, n_blocks int")
    placed = (shares.withColumn("part", part).join(F.broadcast(sizes), "part")
              .select("part", F.pmod(F.xxhash64("dst", "src"), "n_blocks").cast("int").alias("block"), "src", "dst", "share"))
    # Every block has a row without an edge, so that parts without edges keep their state.
    none = F.lit(None)
    empty = sizes.select("part", _each_block(), none.cast("long").alias("src"), none.cast("long").alias("dst"),
                         none.cast("double").alias("share"))
    rows = (placed.unionByName(empty).repartition(count, "part", "block").groupBy("part", "block").applyInArrow(_pack, BLOCK)
            .repartition(count, "part", "block").sortWithinPartitions("part", "block").persist())
    rows.count()  # fills the cache, so that the first steps are planned on its partitioning too
    shares.unpersist()
    return EdgeBlocks(rows, sizes, count)


def _each_block() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")


def _pack(edges: pa.Table) -> pa.Table:
    """One block: its edges by target, so that a target's sum is that of a slice."""
    part, block = edges["part"][0].as_py(), edges["block"][0].as_py()
    src, dst, share = (edges.filter(pc.is_valid(edges["src"]))[name].to_numpy() for name in ("src", "dst", "share"))
    order = np.lexsort((src, dst))
    targets, starts = np.unique(dst[order], return_index=True)
    slots = (src[order] & SLOT).astype(np.int32)
    return pa.Table.from_batches([_batch(BLOCK, [(part, block, slots.tobytes(), share[order].tobytes(),
                                                  starts.astype(np.int64).tobytes(), targets.tobytes())])])


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(values, _ARROW[kind]) for values, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Arrow values of each row by column name; binary ones aren't copied."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _array(value: pa.Scalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def first_state(vertices: DataFrame) -> DataFrame:
    """The state before the first step, from numbered vertices."""
    return vertices.select("part", "slot", "rank").groupBy("part").applyInArrow(_first_vector, STATE)


def _first_vector(rows: pa.Table) -> pa.Table:
    ranks = np.empty(rows.num_rows)
    ranks[rows["slot"].to_numpy()] = rows["rank"].to_numpy()
    return pa.Table.from_batches([_batch(STATE, [(rows["part"][0].as_py(), ranks.tobytes(), [])])])


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The state that a segment of steps has written."""
    return spark.read.schema(STATE).parquet(path)


def last_ranks(state: DataFrame) -> DataFrame:
    """The state that starts from the last ranks of ``state``."""
    size = "int(octet_length(ranks) div (size(changes) + 1))"
    return state.select("part", F.expr(f"substring(ranks, 1 + {size} * size(changes), {size})").alias("ranks"),
                        F.array().cast("array<double>").alias("changes"))


def step(blocks: EdgeBlocks, state: DataFrame, damping: float) -> DataFrame:
    """The state after one more step."""
    copies = state.join(F.broadcast(blocks.sizes), "part").select("part", "ranks", "changes", _each_block())
    messages = blocks.rows.join(copies, ["part", "block"]).mapInArrow(_send, MESSAGE)
    return (messages.repartition(blocks.count, "part").sortWithinPartitions("part", "sender")
            .mapInArrow(lambda batches: _receive(batches, damping), STATE))


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block gives to its targets, one message for each part that has some."""
    for row in _rows(batches):
        part, block = row["part"].as_py(), row["block"].as_py()
        history, changes = _array(row["ranks"]), row["changes"].as_py()
        if block == 0:
            yield _batch(MESSAGE, [(part, -1, None, None, history.tobytes(), changes)])
        targets = _array(row["targets"], np.int64)
        if not len(targets):
            continue
        ranks = history[len(history) // (len(changes) + 1) * len(changes):]
        sums = np.add.reduceat(ranks[_array(row["src"], np.int32)] * _array(row["share"]), _array(row["starts"], np.int64))
        begins = np.flatnonzero(np.diff(targets >> 32, prepend=-1))  # targets are sorted
        slots = (targets & SLOT).astype(np.int32)
        yield _batch(MESSAGE, [(int(targets[i] >> 32), (part << 32) + block, slots[i:j].tobytes(), sums[i:j].tobytes(), None, None)
                               for i, j in zip(begins, [*begins[1:], len(targets)])])


def _receive(batches: Iterator[pa.RecordBatch], damping: float) -> Iterator[pa.RecordBatch]:
    """New ranks of each part, whose own state comes before the sums sent to it."""
    part = None

    def ranked() -> pa.RecordBatch:
        ranks = (1.0 - damping) + damping * sums
        change = float(np.abs(ranks - history[-len(ranks):]).sum())
        return _batch(STATE, [(part, history.tobytes() + ranks.tobytes(), [*changes, change])])

    for row in _rows(batches):
        if row["sender"].as_py() == -1:
            if part is not None:
                yield ranked()
            part, history, changes = row["part"].as_py(), _array(row["ranks"]), row["changes"].as_py()
            sums = np.zeros(len(history) // (len(changes) + 1))
        else:
            sums[_array(row["slots"], np.int32)] += _array(row["sums"])
    if part is not None:
        yield ranked()


def named_ranks(state: DataFrame, vertices: DataFrame, only: int | None = None) -> DataFrame:
    """``iteration, id, rank`` of the steps in ``state``, or of ``only`` one of them.

    ``state`` has a column ``first``: the number of steps taken before its own.
    Ids meet ranks part by part, so the rows of a long run aren't joined one by one.
    """
    parts = (vertices.agg(F.max("part")).first()[0] or 0) + 1
    names = (vertices.select("part", "slot", "id").repartition(parts, "part").groupBy("part")
             .agg(F.sort_array(F.collect_list(F.struct("slot", "id"))).getField("id").alias("ids")))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, first = row["ids"].values, row["first"].as_py()
            steps = _array(row["ranks"]).reshape(-1, len(ids))
            for i in range(1, len(steps)):
                if only in (None, first + i):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), first + i, np.int32)), ids, pa.array(steps[i])],
                                                     names=["iteration", "id", "rank"])

    return (state.join(names, "part").select("first", "ranks", "ids")
            .mapInArrow(name, f"iteration int, id {vertices.schema['id'].dataType.simpleString()}, rank double"))
