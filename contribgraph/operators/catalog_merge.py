"""Replay rules of the catalog change feed for the repository, user and link tables.

Changes apply per exact key in the order ``(seq, change_id)``, whatever order
they arrived in. Repository and user changes are inserts, updates and
deletes; link changes are additive adds, updates and deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import keyed

ORDER = "_order"
COUNTERS = schemas.REPO_COUNTERS


def with_order(changes: DataFrame) -> DataFrame:
    """Changes with ``_order = (seq, change_id)``, the order in which they apply."""
    return changes.withColumn(ORDER, F.struct("seq", "change_id"))


def repo_insert_values() -> dict:
    """Columns of a repository row created by an insert change."""
    vals = {"weight": F.lit(0.0)}
    vals.update({c: F.col(f"repo_stats.{c}") for c in COUNTERS})
    return vals


def repo_update_values() -> dict:
    """Columns an update change may set on a repository row."""
    vals = {"weight": F.col("weight")}
    vals.update({c: F.col(f"repo_stats.{c}") for c in COUNTERS})
    return vals


def merge_repo_changes(repos: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay repository changes (with ``_order``) onto a repository table."""
    return keyed.replay_changes(repos, changes, "repo_name", ORDER,
                                repo_insert_values(), repo_update_values())


def merge_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay user changes (with ``_order``) onto a user table."""
    return keyed.replay_changes(
        users, changes, "email", ORDER,
        {"weight": F.lit(0.0), "name": F.col("name"), "age": F.col("age")},
        {"name": F.col("name"), "age": F.col("age"), "weight": F.col("weight")})


def merge_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay link changes (with ``_order``) onto a link table."""
    return keyed.replay_link_changes(links, changes, ORDER)
