"""Rounds of the map job against plain Python ranks and single layout steps."""

from __future__ import annotations

import os

import pytest

from contribgraph.operators.layout import layout_step
from contribgraph.plans import map_jobs
from contribgraph.sources.snapshots import load_map
from tests.brute import power_iteration


def _edges(saved):
    return [(r["src"], r["dst"], r["weight"]) for r in saved.edges.collect()]


def _ranks(edges, nodes, threshold=None, steps=None):
    """Ranks of every step from the stored ones; a step is linear, so the start is one more source of rank."""
    ids = set(nodes)
    out = {}
    for s, d, w in edges:
        if s in ids and d in ids and w >= 0:
            out[s] = out.get(s, 0) + w
    ranks, trace = [{v: 1.0 if r is None else r for v, r in nodes.items()}], []
    while True:
        new = dict.fromkeys(ids, 0.15)
        for s, d, w in edges:
            if s in ids and d in ids and w > 0:
                new[d] += 0.85 * ranks[-1][s] * w / out[s]
        trace.append(sum(abs(new[v] - ranks[-1][v]) for v in ids))
        ranks.append(new)
        if (threshold and trace[-1] < threshold) or len(trace) == steps:
            return ranks


def test_the_rank_rule_equals_dense_steps(spark, tiny_dir):
    edges = _edges(map_jobs.load_saved_map(spark, tiny_dir))
    ids = {x for s, d, w in edges if w >= 0 for x in (s, d)}
    assert _ranks(edges, dict.fromkeys(ids), steps=4)[-1] == pytest.approx(power_iteration(edges, max_iterations=4)[0])


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_rank_phase_and_one_round(spark, tables, request):
    folder = request.getfixturevalue(tables)
    saved = map_jobs.load_saved_map(spark, folder)
    edges, nodes = _edges(saved), {r["id"]: r for r in saved.nodes.collect()}
    expected = _ranks(edges, {v: r["rank"] for v, r in nodes.items()}, threshold=1.0)
    phase = map_jobs.map_rank_phase(spark, folder).collect()
    assert {r["id"]: r["rank"] for r in phase} == pytest.approx(expected[-1])
    assert {(r["iterations"], r["converged"]) for r in phase} == {(len(expected) - 1, True)}

    placed = {v: r["rank"] for v, r in nodes.items() if None not in (r["x"], r["y"], r["rank"])}
    one = {r["id"]: r for r in map_jobs.map_one_round(spark, folder).collect()}
    ranks = _ranks(edges, placed, steps=1)[-1]
    assert {v: r["rank"] for v, r in one.items()} == pytest.approx(ranks)
    before = spark.createDataFrame([(v, nodes[v]["x"], nodes[v]["y"], ranks[v]) for v in placed], "id string, x double, y double, rank double")
    moved = {r["id"]: r for r in layout_step(before, saved.edges, 0.5).collect()}
    assert {v: r["x"] for v, r in one.items()} == pytest.approx({v: r["x"] for v, r in moved.items()})


def test_frames_follow_the_rules_and_end_in_the_saved_map(spark, tiny_dir, scratch):
    saved = map_jobs.load_saved_map(spark, tiny_dir)
    frames = map_jobs.map_frames(spark, tiny_dir, max_iterations=3, out_dir=f"{scratch}/map")
    found = {i: {r["id"]: r for r in frames.where(f"iteration = {i}").collect()} for i in range(4)}
    assert not found.pop(3) and sorted(name for name in os.listdir(f"{scratch}/map/frames") if "=" in name) == [f"iteration={i}" for i in range(3)]
    done = load_map(spark, f"{scratch}/map/map")
    final = {r["id"]: r for r in done.nodes.collect()}
    assert done.run.first()["iteration"] == saved.run.first()["iteration"] + 3

    ids = {r["id"] for r in saved.nodes.collect()}
    ranks = _ranks(_edges(saved), {r["id"]: r["rank"] for r in saved.nodes.collect()}, threshold=1.0)
    states = [{v: (r["x"], r["y"], r["radius"]) for v, r in found[i].items()} for i in range(3)]
    states.append({v: (r["x"], r["y"], r["rank"]) for v, r in final.items()})
    for i, state in enumerate(states):
        assert state.keys() == ids
        assert {v: r for v, (_, _, r) in state.items()} == pytest.approx(ranks[min(i, len(ranks) - 1)])
        if i:
            before = [(v, x, y, state[v][2]) for v, (x, y, _) in states[i - 1].items()]
            step = layout_step(spark.createDataFrame(before, "id string, x double, y double, rank double"), saved.edges, 0.5)
            for r in step.collect():
                assert (r["x"], r["y"]) == pytest.approx(state[r["id"]][:2], rel=1e-6, abs=1e-9)
    for frame in found.values():
        widest = max(r["radius"] for r in frame.values())
        assert {r["x_min"] for r in frame.values()} == {min(r["x"] for r in frame.values()) - widest}
        assert {r["y_max"] for r in frame.values()} == {max(r["y"] for r in frame.values()) + widest}
        assert all(r["font_size"] == pytest.approx(r["radius"] * 150 / len(frame)) for r in frame.values())
