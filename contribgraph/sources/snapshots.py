"""Saving and loading the catalog and the map as Parquet datasets.

A catalog is three tables (repos, users, links); a map is nodes, edges and
one run-state row. Loading uses fixed schemas, so types survive the round
trip, and a location that was never written opens as empty typed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contribgraph import schemas
from contribgraph.session import path_exists


@dataclass
class Catalog:
    """The three catalog tables."""

    repos: DataFrame
    users: DataFrame
    links: DataFrame


@dataclass
class MapState:
    """A saved map: node positions and ranks, edges, and the run-state row."""

    nodes: DataFrame
    edges: DataFrame
    run: DataFrame


CATALOG_TABLES = {"repos": schemas.REPOS, "users": schemas.USERS, "links": schemas.LINKS}
MAP_TABLES = {"nodes": schemas.NODES, "edges": schemas.EDGES, "run": schemas.RUNS}


def _save(tables: dict[str, DataFrame], path: str) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")


def _load(spark: SparkSession, path: str, layout: dict) -> dict[str, DataFrame]:
    out = {}
    for name, schema in layout.items():
        folder = f"{path}/{name}"
        if path_exists(spark, folder):
            out[name] = spark.read.schema(schema).parquet(folder)
        else:
            out[name] = spark.createDataFrame([], schema)
    return out


def save_catalog(catalog: Catalog, path: str) -> None:
    """Write the three tables under ``path`` (fails if any exists)."""
    _save({"repos": catalog.repos.select(*schemas.REPOS.fieldNames()),
           "users": catalog.users.select(*schemas.USERS.fieldNames()),
           "links": catalog.links.select(*schemas.LINKS.fieldNames())}, path)


def load_catalog(spark: SparkSession, path: str) -> Catalog:
    """Read a saved catalog; missing tables open empty with their schemas."""
    t = _load(spark, path, CATALOG_TABLES)
    return Catalog(t["repos"], t["users"], t["links"])


def save_map(state: MapState, path: str) -> None:
    """Write nodes, edges and the run row under ``path`` (fails if any exists)."""
    _save({"nodes": state.nodes.select(*schemas.NODES.fieldNames()),
           "edges": state.edges.select(*schemas.EDGES.fieldNames()),
           "run": state.run.select(*schemas.RUNS.fieldNames())}, path)


def load_map(spark: SparkSession, path: str) -> MapState:
    """Read a saved map; missing tables open empty with their schemas."""
    t = _load(spark, path, MAP_TABLES)
    return MapState(t["nodes"], t["edges"], t["run"])
