"""Keyed table maintenance as batch merges that return new DataFrames.

Row-at-a-time inserts, updates and deletes become joins and grouped order
statistics over a batch of changes. An ``order`` column (a struct such as
``(seq, change_id)``) stands for the order in which changes apply.

Replays sort the changes by key and order and cut them into parts of similar
size, wherever that falls within a key. All changes of one key in one part
become a single summary: what they do to a row that exists and to one that
doesn't. A key's summaries then apply to its row one after the other. So a key
that holds a third of all changes is spread over as many tasks as a third of
all keys would be, and sends the last task one summary per part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_rows(table: DataFrame, keys: DataFrame, on: str | list[str],
                defaults: dict | None = None) -> DataFrame:
    """Rows of ``table`` for a table of keys.

    Without ``defaults``: a semi-join, each matching row once, misses give
    nothing. With ``defaults`` (column -> value, ``None`` for null): one row
    per distinct key, misses filled with the defaults.
    """
    on = _keys(on)
    k = keys.select(*on).distinct()
    if defaults is None:
        return table.join(k, on, "left_semi")
    joined = k.join(table, on, "left")
    cols = [F.col(c) for c in on]
    for c in table.columns:
        if c in on:
            continue
        if c in defaults:
            value = defaults[c]
            fill = F.lit(value).cast(table.schema[c].dataType)
            cols.append(F.coalesce(F.col(c), fill).alias(c) if value is not None else F.col(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def first_per_key(batch: DataFrame, on: list[str], order: str, values: list[str]) -> DataFrame:
    """The earliest batch row per key by ``order`` (a map-side ``min_by``)."""
    row = F.min_by(F.struct(*values), F.col(order)).alias("_first")
    return batch.groupBy(*on).agg(row).select(*on, *[F.col(f"_first.{v}").alias(v) for v in values])


def insert_missing(table: DataFrame, batch: DataFrame, on: str | list[str], order: str) -> DataFrame:
    """Add batch rows whose key is new; existing rows win, and within the batch the earliest.

    ``batch`` carries the table's columns plus ``order``.
    """
    on = _keys(on)
    values = [c for c in table.columns if c not in on]
    first = first_per_key(batch.where(_not_null(on)), on, order, values)
    new = first.join(table.select(*on), on, "left_anti")
    return table.unionByName(new.select(*table.columns))


def update_rows(table: DataFrame, batch: DataFrame, on: str | list[str], order: str,
                columns: dict[str, Column], fields: str = "fields") -> DataFrame:
    """Overwrite listed columns on matching keys, null included; the latest batch row wins.

    ``columns`` maps a table column to the batch expression with its new
    value. A batch row sets column ``c`` only when its ``fields`` array lists
    ``c``. Unknown keys are ignored and no row is added or removed.
    """
    on = _keys(on)
    aggs = []
    for c, value in columns.items():
        listed = F.coalesce(F.array_contains(F.col(fields), F.lit(c)), F.lit(False))
        aggs.append(F.max_by(F.when(listed, F.struct(value.alias("v"))),
                             F.when(listed, F.col(order))).alias(f"_u_{c}"))
    latest = batch.where(_not_null(on)).groupBy(*on).agg(*aggs)
    joined = table.join(latest, on, "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v"))
                       .otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_rows(table: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Remove rows whose key is listed; no cascade. Absent keys do nothing."""
    on = _keys(on)
    return table.join(keys.select(*on).where(_not_null(on)), on, "left_anti")


def accumulate_links(links: DataFrame, batch: DataFrame) -> DataFrame:
    """Additive upsert: add batch counts to existing pairs and insert new ones.

    A batch without a ``commits`` column, or with a null count, adds 1 per
    row. Batch rows with a null email or repository are ignored. Equal to
    aggregating the union of both inputs.
    """
    if "commits" not in batch.columns:
        batch = batch.withColumn("commits", F.lit(1).cast("bigint"))
    add = (batch.where(F.col("email").isNotNull() & F.col("repo_name").isNotNull())
           .select("email", "repo_name", F.coalesce(F.col("commits").cast("bigint"), F.lit(1).cast("bigint"))
                   .alias("commits")))
    return (links.select("email", "repo_name", "commits").unionByName(add)
            .groupBy("email", "repo_name").agg(F.sum("commits").cast("bigint").alias("commits")))


def _not_null(on: list[str]) -> Column:
    cond = F.lit(True)
    for c in on:
        cond = cond & F.col(c).isNotNull()
    return cond


#: The part of the sorted changes that a change lies in.
_PART = "_part"


def _in_parts(changes: DataFrame, on: list[str], order: str) -> DataFrame:
    """Different changes of non-null keys, numbered by part; a key's later parts hold its later changes."""
    parts = (changes.where(_not_null(on)).repartitionByRange(*on, order)
             .withColumn(_PART, F.spark_partition_id()))
    # One shuffle serves the removal of copies, the windows and the summaries.
    return parts.repartition(_PART, *on).dropDuplicates([_PART, *on, order])


def _latest(on: list[str], condition: Column, order: str) -> Column:
    """Order of the last change of the same key and part that meets ``condition``."""
    return F.max(F.when(condition, F.col(order))).over(Window.partitionBy(_PART, *on))


def _applied(table: DataFrame, summaries: DataFrame, on: list[str],
             step: Callable[[Column, Column], Column]) -> DataFrame:
    """The table after ``step(row, summary)`` for each key's summaries, in order of their parts.

    ``row`` has the table's columns without the key, and ``present``. A key
    has one summary per part at most, which bounds the lists.
    """
    values = [c for c in table.columns if c not in on]
    rest = [c for c in summaries.columns if c not in (_PART, *on)]
    listed = summaries.groupBy(*on).agg(F.collect_list(F.struct(_PART, F.struct(*rest).alias("s"))).alias("_summaries"))
    before = table.select(*on, F.struct(F.lit(True).alias("present"), *values).alias("_row"))
    absent = F.struct(F.lit(False).alias("present"), *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in values])
    row = F.aggregate(F.array_sort("_summaries"),
                      F.coalesce("_row", absent), lambda state, x: step(state, x["s"]))
    after = before.join(listed, on, "full_outer").select(
        *on, F.when(F.col("_summaries").isNull(), F.col("_row")).otherwise(row).alias("_row"))
    return after.where("_row.present").select(*[F.col(c) if c in on else F.col(f"_row.{c}") for c in table.columns])


def replay_changes(table: DataFrame, changes: DataFrame, on: str | list[str], order: str,
                   insert_values: dict[str, Column], update_values: dict[str, Column],
                   fields: str = "fields") -> DataFrame:
    """Replay insert, update and delete changes per key, in ``order``.

    * insert: adds the key with ``insert_values`` when absent; else nothing.
    * update: when present, sets each listed column (null included).
    * delete: removes the key when present.

    Within a part only what follows the last delete counts: the first insert,
    and for each column the last update. Where the key is absent, the insert
    makes the row and only later updates apply. Copies of a change count once.
    """
    on = _keys(on)
    changes = _in_parts(changes, on, order)
    changes = changes.withColumn("_deleted", _latest(on, F.col("op") == "delete", order))
    counts = F.col("_deleted").isNull() | (F.col(order) > F.col("_deleted"))
    inserted = F.struct(F.col(order).alias("at"), *[v.alias(c) for c, v in insert_values.items()])
    aggs = [F.max(F.col("_deleted").isNotNull()).alias("deleted"),
            F.min(F.when(counts & (F.col("op") == "insert"), inserted)).alias("inserted")]
    for c, value in update_values.items():
        listed = (F.col("op") == "update") & F.array_contains(F.col(fields), F.lit(c))
        aggs.append(F.max(F.when(counts & listed, F.struct(F.col(order).alias("at"), value.alias("v")))).alias(f"set_{c}"))
    summaries = changes.groupBy(_PART, *on).agg(*aggs)

    def step(row: Column, s: Column) -> Column:
        present = row["present"] & ~s["deleted"]
        values = []
        for c in table.columns:
            if c in on:
                continue
            value = F.when(present, row[c])
            if c in insert_values:
                value = value.otherwise(s["inserted"][c])
            if c in update_values:
                update = s[f"set_{c}"]
                value = F.when(update.isNotNull() & (present | (update["at"] > s["inserted"]["at"])), update["v"]).otherwise(value)
            values.append(value.cast(table.schema[c].dataType).alias(c))
        return F.struct((present | s["inserted"].isNotNull()).alias("present"), *values)

    return _applied(table, summaries, on, step)


def replay_link_changes(links: DataFrame, changes: DataFrame, order: str) -> DataFrame:
    """Replay add, update and delete changes on a link table, per pair, in ``order``.

    * add: adds ``commits`` (1 if null), inserting the pair when absent.
    * update: when present, sets ``commits``; else nothing.
    * delete: removes the pair when present.

    Within a part only what follows the last delete counts. The last update
    sets the count if it finds the pair present, and the adds after it add up;
    else all adds do. Copies of a change count once.
    """
    on = ["email", "repo_name"]
    changes = _in_parts(changes, on, order)
    changes = changes.withColumn("_deleted", _latest(on, F.col("op") == "delete", order))
    changes = changes.where(F.col("_deleted").isNull() | (F.col(order) >= F.col("_deleted")))
    changes = changes.withColumn("_updated", _latest(on, F.col("op") == "update", order))
    is_add = F.col("op") == "add"
    added = F.coalesce(F.col("commits").cast("bigint"), F.lit(1).cast("bigint"))
    summaries = changes.groupBy(_PART, *on).agg(
        F.max(F.col("_deleted").isNotNull()).alias("deleted"),
        F.min(F.when(is_add, F.col(order))).alias("first_add"),
        F.max(F.when(F.col("op") == "update", F.struct(F.col(order).alias("at"), F.col("commits").cast("bigint").alias("v")))).alias("updated"),
        F.coalesce(F.sum(F.when(is_add, added)), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.when(is_add & (F.col(order) > F.col("_updated")), added)), F.lit(0)).alias("added_since"))

    def step(row: Column, s: Column) -> Column:
        present = row["present"] & ~s["deleted"]
        is_set = s["updated"].isNotNull() & (present | (s["updated"]["at"] > s["first_add"]))
        count = (F.when(is_set, s["updated"]["v"] + s["added_since"]).when(present, row["commits"] + s["added"]).otherwise(s["added"]))
        return F.struct((present | s["first_add"].isNotNull()).alias("present"), count.cast("bigint").alias("commits"))

    counts = links.select(*on, F.col("commits").cast("bigint").alias("commits"))
    return _applied(counts, summaries, on, step)
