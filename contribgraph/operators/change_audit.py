"""What became of every change in a keyed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contribgraph.session import checkpoint_root

KEY = ["entity", "email", "repo_name"]

#: Changes that a replay has a rule for.
_RULED = """entity IN ('repo', 'user') AND op IN ('insert', 'update', 'delete')
            OR entity = 'link' AND op IN ('add', 'update', 'delete')"""


def _with_key(rows: DataFrame, *columns: str) -> DataFrame:
    """One key for all three tables: the part that an entity lacks is empty."""
    return rows.select(
        "entity", F.when(F.col("entity") == "repo", "").otherwise(F.col("email")).alias("email"),
        F.when(F.col("entity") == "user", "").otherwise(F.col("repo_name")).alias("repo_name"), *columns)


def change_outcomes(changes: DataFrame, present: DataFrame) -> DataFrame:
    """``change_id, entity, op, outcome`` for every change, once.

    ``present`` lists the keys (``entity, email, repo_name``) that exist before
    the first change. The outcome is ``unusable`` (a null key, or no rule for
    the operation), ``key_exists`` (an insert of a key that is there),
    ``key_missing`` (an update or delete of one that isn't) or ``applied``.

    Whether a key exists at a change's turn depends only on the last insert, add
    or delete before it. The rows are cut into ranges of key and turn, so a key
    with very many changes lies in several ranges. Only the last such change of
    each range is handed on to the next, which is one row per range at most.
    """
    once = _with_key(changes.dropDuplicates(["change_id"]), "op", "seq", "change_id")
    usable = F.coalesce(F.expr(_RULED) & F.col("email").isNotNull() & F.col("repo_name").isNotNull(), F.lit(False))
    start = _with_key(present).distinct().select(
        *KEY, F.lit("start").alias("op"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("change_id"))
    ranges = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(changes.sparkSession)
    turns = (start.unionByName(once.where(usable))
             .withColumn("leaves", F.when(F.col("op") == "delete", False).when(F.col("op") != "update", True))
             .repartitionByRange(ranges, *KEY, "seq", "change_id").withColumn("range", F.spark_partition_id())
             .checkpoint())

    before = Window.partitionBy("range", *KEY).orderBy("seq", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(*KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    position = F.struct(F.coalesce("seq", F.lit(-2**63)), F.coalesce("change_id", F.lit(-2**63)))
    handed_on = (turns.where("leaves IS NOT NULL OR seq IS NOT NULL").groupBy("range", *KEY)
                 .agg(F.max_by("leaves", F.when(F.col("leaves").isNotNull(), position)).alias("left"))
                 .withColumn("found", F.last("left", ignorenulls=True).over(earlier_ranges))
                 .where("found IS NOT NULL").drop("left"))
    there = F.coalesce("own", "found", F.lit(False))
    outcome = (F.when((F.col("op") == "insert") & there, "key_exists")
               .when(F.col("op").isin("update", "delete") & ~there, "key_missing").otherwise("applied"))
    judged = (turns.withColumn("own", F.last("leaves", ignorenulls=True).over(before)).where("change_id IS NOT NULL")
              .join(F.broadcast(handed_on), ["range", *KEY], "left"))
    return (judged.select("change_id", "entity", "op", outcome.alias("outcome"))
            .unionByName(once.where(~usable).select("change_id", "entity", "op", F.lit("unusable").alias("outcome"))))
