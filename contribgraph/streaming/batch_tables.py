"""Streaming outputs written once per micro-batch and read back as keyed tables.

Every attempt of a micro-batch writes its rows to a folder of its own,
``<table>/batches/batch_id=<id>/attempt=<random>``. A restarted query replays an
unfinished batch with the same input (the offset log fixes it). What an earlier
attempt finished is kept and not written again, so no row is added twice;
attempts that died midway are never read.

Two ways to read such a table back:

* :func:`read_latest` - an upsert table: per key, the row of the latest batch
  (a map-side ``max_by``), optionally dropping keys whose latest row is a
  deletion marker. A batch writes only the keys it changed.
* :func:`read_summed` - an additive table: per key, the sum of every batch's
  partial sums. Batches write partial sums of their own rows.

Both reads are one grouped aggregation, partial on the map side.
:func:`compact` folds the batches up to some id into a base snapshot
``<table>/bases/upto=<id>``; reads then take the newest base plus the later
batches, so they stay cheap on a long-running stream. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contribgraph.session import list_dir, path_exists

BATCH = "batch_id"


def _finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt in ``folder`` that was written to its end; one that died midway has no ``_SUCCESS``."""
    for name in sorted(list_dir(spark, folder)):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def _write_once(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    if _finished_attempt(df.sparkSession, folder) is None:
        df.write.partitionBy(*partition_by).parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def committed_folder(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """Folder with one micro-batch's finished output."""
    return _finished_attempt(spark, f"{table_dir}/batches/{BATCH}={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, unless an earlier attempt already finished that."""
    _write_once(df, f"{table_dir}/batches/{BATCH}={batch_id}", partition_by)


def _finished(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Id -> finished attempt of the ``prefix=<id>`` folders."""
    ids = sorted(int(n.split("=", 1)[1]) for n in list_dir(spark, folder) if n.startswith(prefix + "="))
    found = {i: _finished_attempt(spark, f"{folder}/{prefix}={i}") for i in ids}
    return {i: path for i, path in found.items() if path}


def last_batch(spark: SparkSession, table_dir: str) -> int | None:
    """Id of the latest finished micro-batch, or None before the first."""
    return max(_finished(spark, f"{table_dir}/batches", BATCH), default=None)


def read_batches(spark: SparkSession, table_dir: str, schema: StructType,
                 upto: int | None = None) -> DataFrame:
    """Rows of the newest base and of every later batch, each with its ``batch_id``.

    Base rows carry the id the base was folded up to. ``upto`` keeps batches
    up to and including that id (and bases no newer). Empty when nothing was
    written.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    bases = {b: path for b, path in _finished(spark, f"{table_dir}/bases", "upto").items() if upto is None or b <= upto}
    base_id = max(bases, default=-1)
    batches = [path for b, path in _finished(spark, f"{table_dir}/batches", BATCH).items()
               if b > base_id and (upto is None or b <= upto)]
    parts = []
    if bases:
        parts.append(spark.read.schema(schema).parquet(bases[base_id])
                     .withColumn(BATCH, F.lit(base_id).cast("bigint")))
    if batches:
        rows = spark.read.schema(full).option("basePath", f"{table_dir}/batches").parquet(*batches)
        parts.append(rows.select(*full.fieldNames()))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _summed(rows: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in values])


def read_latest(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str],
                deleted: str | None = None) -> DataFrame:
    """Per key, the row of the latest batch; keys whose latest row is ``deleted`` drop out."""
    values = [c for c in schema.fieldNames() if c not in keys]
    out = _latest(read_batches(spark, table_dir, schema), keys, values)
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out


def read_summed(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key, the sums of every batch's partial sums (all non-key columns are summed)."""
    return _summed(read_batches(spark, table_dir, schema), keys, schema)


def compact(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str],
            upto: int, how: str = "latest") -> None:
    """Fold the newest base and the batches up to ``upto`` into base ``upto``.

    ``how`` is ``"latest"`` (upsert tables, deletion markers kept) or
    ``"summed"`` (additive tables). Run it between triggers of the stream,
    for a batch id the stream has finished.
    """
    if upto in _finished(spark, f"{table_dir}/bases", "upto"):
        return
    rows = read_batches(spark, table_dir, schema, upto)
    if how == "latest":
        folded = _latest(rows, keys, [c for c in schema.fieldNames() if c not in keys])
    elif how == "summed":
        folded = _summed(rows, keys, schema)
    else:
        raise ValueError(f"unknown compaction: {how}")
    _write_once(folded.select(*schema.fieldNames()), f"{table_dir}/bases/upto={upto}")
