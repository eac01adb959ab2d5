"""Global numbering and top lists against a Python sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from contribgraph.operators.reports import global_positions, top_by_weight


def _table(spark):
    rng = random.Random(5)
    # Made-up rows: a third share one weight, so ties are broken by key across range partitions.
    rows = [(f"k{i:05d}", 0.0 if i % 3 == 0 else float(rng.randint(0, 50))) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "key string, weight double")


def test_global_positions_match_python_order(spark):
    rows, df = _table(spark)
    got = {r.key: r.position for r in global_positions(df, [F.desc("weight"), F.asc("key")], 7).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_top_by_weight_with_and_without_k(spark):
    rows, df = _table(spark)
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    top = top_by_weight(df, "key", 25).collect()
    assert [(r.key, r.position) for r in sorted(top, key=lambda r: r.position)] == \
        [(k, i + 1) for i, (k, _) in enumerate(order[:25])]
    whole = {r.key: r.position for r in top_by_weight(df, "key").collect()}
    assert whole == {k: i + 1 for i, (k, _) in enumerate(order)}
