"""SQL statements of weighted PageRank with the steps written out.

They state what the rank jobs compute, for checking them with another engine.
Each step is one common table expression; the statement for ``n`` steps is
built once at import time from these templates.
"""

from __future__ import annotations


def shares_ctes(edges_sql: str, vertices_sql: str | None = None) -> str:
    """CTEs ``e`` (non-negative, summed edges), ``v`` (vertices) and ``sh`` (shares).

    ``edges_sql`` yields ``src, dst, weight``. With ``vertices_sql`` (yielding
    ``id``), edges are restricted to those vertices.
    """
    if vertices_sql is None:
        v_before = ""
        v_after = "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),"
        restrict = ""
    else:
        v_before = f"v AS (SELECT DISTINCT id FROM ({vertices_sql}) WHERE id IS NOT NULL),"
        v_after = ""
        restrict = "AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)"
    return f"""
raw_e AS ({edges_sql}),
{v_before}
e AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM raw_e
      WHERE weight >= 0 AND src IS NOT NULL AND dst IS NOT NULL {restrict}
      GROUP BY src, dst),
{v_after}
tot AS (SELECT src, sum(weight) AS total FROM e GROUP BY src),
sh AS (SELECT e.src, e.dst, CASE WHEN tot.total = 0 THEN 0.0 ELSE CAST(e.weight AS DOUBLE) / tot.total END AS share
       FROM e JOIN tot ON e.src = tot.src)"""


def step_ctes(steps: int, damping: float = 0.85, start_sql: str | None = None) -> str:
    """CTEs ``r0`` .. ``r<steps>`` of ``id, rank``; ``start_sql`` yields ``id, rank`` overrides."""
    if start_sql is None:
        parts = ["r0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS rank FROM v)"]
    else:
        parts = [f"""r0 AS (SELECT v.id, coalesce(s.rank, CAST(1.0 AS DOUBLE)) AS rank
                 FROM v LEFT JOIN ({start_sql}) s ON s.id = v.id)"""]
    for k in range(1, steps + 1):
        parts.append(f"""r{k} AS (SELECT v.id, {1.0 - damping!r} + {damping!r} * coalesce(sum(p.rank * sh.share), 0.0) AS rank
        FROM v LEFT JOIN sh ON sh.dst = v.id LEFT JOIN r{k - 1} p ON p.id = sh.src GROUP BY v.id)""")
    return ",\n".join(parts)


def fixed_steps_sql(edges_sql: str, steps: int, damping: float = 0.85,
                    vertices_sql: str | None = None, start_sql: str | None = None) -> str:
    """``id, rank`` after ``steps`` steps."""
    return (f"WITH {shares_ctes(edges_sql, vertices_sql)},\n{step_ctes(steps, damping, start_sql)}\n"
            f"SELECT id, rank FROM r{steps}")
