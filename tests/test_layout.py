"""Layout runs against the one-step SQL applied repeatedly, and seeding rules."""

from __future__ import annotations

from contribgraph.operators import layout as layout_ops
from contribgraph.plans import map_jobs as mj
from contribgraph.sources.tables import read_table
from tests.sql_compare import assert_same, duck


def _three_steps_in_sql(tables_dir: str):
    con = duck(tables_dir)
    for k in range(1, 4):
        con.execute(f"CREATE TABLE step{k} AS {mj.LAYOUT_STEP_SQL}")
        con.execute(f"CREATE OR REPLACE VIEW map_nodes AS SELECT * FROM step{k}")
    return con


def test_three_steps_match_repeated_sql_step(spark, tiny_dir, scratch):
    got = mj.layout_three_steps(spark, tiny_dir, out_dir=f"{scratch}/steps")
    assert_same(got, _three_steps_in_sql(tiny_dir), "SELECT id, x, y, rank FROM step3")


def test_three_steps_on_odd_tables(spark, odd_dir, scratch):
    got = mj.layout_three_steps(spark, odd_dir, out_dir=f"{scratch}/steps")
    assert_same(got, _three_steps_in_sql(odd_dir), "SELECT id, x, y, rank FROM step3")


def test_seed_positions_fill_the_square(spark, tiny_dir):
    vertices = read_table(spark, tiny_dir, "map_nodes").select("id")
    seeded = layout_ops.seed_positions(vertices, seed=9).collect()
    n = len({r.id for r in vertices.collect()})
    assert len(seeded) == n
    assert all(-n / 2 <= r.x < n / 2 and -n / 2 <= r.y < n / 2 and r.rank == 1.0 for r in seeded)
    again = {r.id: (r.x, r.y) for r in layout_ops.seed_positions(vertices.repartition(3), seed=9).collect()}
    assert again == {r.id: (r.x, r.y) for r in seeded}


def test_crowded_spot_is_pushed_apart_without_all_pairs(spark):
    n = 5000
    crowd = spark.range(n).selectExpr("format_string('n%05d', id) AS id", "0D AS x", "0D AS y", "1D AS rank")
    others = spark.createDataFrame([("far", 2.0, 0.0, 1.0), ("n00000b", 0.0, 0.0, 0.5)], crowd.schema)
    got = {r.id: (r.fx, r.fy, r.n) for r in layout_ops.overlap_repulsion(crowd.union(others)).collect()}
    # "far" is 2 away: it and each of the crowd push by (3 - 2) / 2; it and the half-sized node don't reach each other.
    assert got["far"] == (n * 0.5, 0.0, n)
    # The half-sized node stands after the first of the crowd; those pairs push by its rank.
    assert got["n00000b"] == (0.5 - (n - 1) * 0.5, 0.0, n)
    assert len(got) == n + 2
    for i in (0, 1, 2500, n - 1):
        assert got[f"n{i:05d}"] == (i - (n - 1 - i) - 0.5 + (0.5 if i else -0.5), 0.0, n + 1)
