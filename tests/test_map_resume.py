"""The whole map job on a small graph: both phases settle, and a saved map is taken up again."""

from __future__ import annotations

from contribgraph.plans.map_jobs import load_map, resume_map, save_map, stabilize_map


def test_saved_map_resumes(spark, scratch):
    edges = spark.createDataFrame([("a", "b", 2), ("b", "a", 2), ("b", "c", 1), ("c", "b", 1), ("c", "c", 0)],
                                  "src string, dst string, weight long")
    nodes = spark.createDataFrame([("a", None, None, None), ("alone", 5.0, 5.0, 1.0)], "id string, x double, y double, rank double")
    state, _ = stabilize_map(edges, nodes, max_iterations=2, state_dir=f"{scratch}/first")
    save_map(state, f"{scratch}/map")
    resumed, _, reused = resume_map(load_map(spark, f"{scratch}/map"), edges, nodes, f"{scratch}/second", max_iterations=1)
    through, _ = stabilize_map(edges, nodes, max_iterations=3, state_dir=f"{scratch}/through")
    assert reused
    place = lambda s: {r["id"]: [round(r[c], 6) for c in ("x", "y", "rank")] for r in s.nodes.collect()}
    assert place(resumed) == place(through)
    more = edges.union(spark.createDataFrame([("a", "d", 1)], edges.schema))
    assert not resume_map(load_map(spark, f"{scratch}/map"), more, nodes, f"{scratch}/third", max_iterations=1)[2]


def test_both_phases_settle_and_stay_settled_after_a_restart(spark, scratch):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "src string, dst string, weight long")
    nodes = spark.createDataFrame([("a", 0.0, 0.0, 1.0), ("b", 3.0, 0.0, 1.0)], "id string, x double, y double, rank double")
    state, frames = stabilize_map(edges, nodes, layout_error=1e6, max_iterations=5, state_dir=f"{scratch}/settled")
    run = state.run.first()
    assert run["rank_converged"] and run["layout_converged"] and run["iteration"] == 1
    again, same_frames = stabilize_map(edges, nodes, layout_error=1e6, max_iterations=5, state_dir=f"{scratch}/settled")
    assert again.run.first() == run
    assert same_frames.count() == frames.count() == 4
