"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-10, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, sorted((_norm(tuple(r)) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        only_got = [r for r in got if r not in expected][:3]
        only_exp = [r for r in expected if r not in got][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; only Spark: {only_got}; only SQL: {only_exp}")
