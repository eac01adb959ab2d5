"""PageRank jobs against dense numpy power iteration on the same edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.operators import rank as rank_ops
from contribgraph.operators import rank_blocks
from contribgraph.plans import map_jobs as mj
from contribgraph.plans import ranking_jobs as rj
from contribgraph.sources.sinks import write_ranks
from contribgraph.sources.tables import read_table
from tests.brute import parse_line, power_iteration


def _edges(df):
    return [(r.src, r.dst, r.weight) for r in df.collect()]


def test_converged_run_matches_power_iteration(spark, tiny_dir):
    expected, steps, _ = power_iteration(_edges(rj.commit_graph_edges(spark, tiny_dir)), threshold=1.0)
    got = rj.pagerank_converged(spark, tiny_dir).collect()
    assert {r.iterations for r in got} == {steps}
    assert {r.converged for r in got} == {True}
    assert {r.id: r.rank for r in got} == pytest.approx(expected, abs=1e-9)


def test_steps_over_small_blocks_match_power_iteration(spark, scratch, monkeypatch):
    """A hub whose part needs several blocks, a source without weight and a vertex without edges."""
    monkeypatch.setattr(rank_blocks, "EDGES_PER_BLOCK", 40)
    edges = [(a, b, w) for i in range(300) for a, b, w in ((f"u{i}", "hub", i), ("hub", f"u{i}", i), (f"u{i}", f"r{i % 7}", 1))]
    vertices = {x for a, b, _ in edges for x in (a, b)} | {"alone"}
    run = rank_ops.run_pagerank(spark.createDataFrame(edges, "src string, dst string, weight long"), threshold=None, max_iterations=7,
                                vertices=spark.createDataFrame([(v,) for v in vertices], "id string"), state_dir=f"{scratch}/state")
    _, _, trace = power_iteration(edges, max_iterations=7, vertices=vertices)
    got = run.trace().collect()
    assert len(got) == 8 * len(vertices)
    for k, ranks in enumerate(trace):
        assert {r.id: r["rank"] for r in got if r.iteration == k} == pytest.approx(ranks, abs=1e-9)
    # Ids are stored once, not with the ranks of every step.
    assert "id" not in spark.read.parquet(f"{scratch}/state/ranks/iteration=5").columns


def test_repeated_edges_add_up_by_number(spark, monkeypatch):
    """Ids can be long, so pairs of them aren't shuffled to be summed up."""
    edges = [(a, b, w) for a, b, w in (("u1", "r1", 2), ("u1", "r1", 3), ("u2", "r1", 1), ("u1", "r2", 4), ("u2", "r1", 0))]
    edges += [(b, a, w) for a, b, w in edges]
    frame = spark.createDataFrame(edges, "src string, dst string, weight long")
    group, summed = type(frame).groupBy, []

    def noted(df, *cols):
        if [c for c in cols if isinstance(c, str)] == ["src", "dst"]:
            summed.append(df.schema["src"].dataType.simpleString())
        return group(df, *cols)

    monkeypatch.setattr(type(frame), "groupBy", noted)
    got = rank_ops.pagerank(frame, 4)
    assert set(summed) == {"bigint"}
    expected, _, _ = power_iteration(edges, max_iterations=4)
    assert {r.id: r["rank"] for r in got.collect()} == pytest.approx(expected, abs=1e-9)


def test_cap_stops_before_convergence(spark, tiny_dir):
    got = rj.pagerank_converged(spark, tiny_dir, threshold=1e-12, max_iterations=3).collect()
    expected, steps, _ = power_iteration(_edges(rj.commit_graph_edges(spark, tiny_dir)), 1e-12, 3)
    assert steps == 3
    assert {(r.iterations, r.converged) for r in got} == {(3, False)}
    assert {r.id: r.rank for r in got} == pytest.approx(expected, abs=1e-9)


def test_refuses_bad_parameters(spark, tiny_dir):
    with pytest.raises(ValueError):
        rj.pagerank_converged(spark, tiny_dir, threshold=0.0)
    with pytest.raises(ValueError):
        rj.pagerank_converged(spark, tiny_dir, max_iterations=-1)


def test_trace_holds_every_iteration(spark, tiny_dir):
    _, steps, trace = power_iteration(_edges(rj.commit_graph_edges(spark, tiny_dir)), threshold=1.0)
    got = rj.pagerank_trace(spark, tiny_dir).collect()
    assert sorted({r.iteration for r in got}) == list(range(steps + 1))
    for k, ranks in enumerate(trace):
        assert {r.id: r.rank for r in got if r.iteration == k} == pytest.approx(ranks, abs=1e-9)


def test_stopped_run_resumes_with_the_same_result(spark, tiny_dir, scratch):
    edges = rj.commit_graph_edges(spark, tiny_dir)
    state = f"{scratch}/state"
    rank_ops.run_pagerank(edges, max_iterations=2, threshold=None, state_dir=state)
    resumed = rank_ops.run_pagerank(edges, threshold=1.0, state_dir=state)
    expected, steps, _ = power_iteration(_edges(edges), threshold=1.0)
    assert resumed.iterations == steps
    assert {r.id: r.rank for r in resumed.ranks.collect()} == pytest.approx(expected, abs=1e-9)


def test_normalized_rank_of_simple_undirected_graph(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "graph_edges").collect()
    pairs = {tuple(sorted((r.src, r.dst))) for r in rows if r.src is not None and r.dst is not None}
    simple = [(a, b, 1) for a, b in pairs] + [(b, a, 1) for a, b in pairs if a != b]
    n = len({x for p in pairs for x in p})
    expected, _, _ = power_iteration(simple, threshold=1e-6 * n)
    total = sum(expected.values())
    got = {r.id: r.rank for r in mj.pagerank_normalized(spark, tiny_dir).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert got == pytest.approx({k: v / total for k, v in expected.items()}, abs=1e-9)


def test_link_file_ranking_matches_brute_force(spark, tiny_dir, scratch):
    lines = read_table(spark, tiny_dir, "link_lines").collect()
    edges = []
    for r in lines:
        parsed = parse_line(r.line)
        if parsed[0] == "ok" and parsed[3] >= 0:
            edges += [(parsed[1], parsed[2], parsed[3]), (parsed[2], parsed[1], parsed[3])]
    expected, steps, _ = power_iteration(edges, threshold=1.0)
    out = f"{scratch}/ranked"
    got = rj.rank_link_file(spark, tiny_dir, out_dir=out).collect()
    assert {r.iterations for r in got} == {steps}
    assert {r.id: r.rank for r in got} == pytest.approx(expected, abs=1e-9)
    written = [line.rsplit("\t", 1) for line in
               (r.value for r in spark.read.text(f"{out}/ranks").collect())]
    assert {w[0]: float(w[1]) for w in written} == pytest.approx(expected, abs=1e-9)
    with pytest.raises(Exception):
        rj.rank_link_file(spark, f"{scratch}/missing", out_dir=f"{scratch}/other")


def test_ranks_written_highest_first_across_files(spark, tiny_dir, scratch):
    ranks = rj.pagerank_fixed_steps(spark, tiny_dir, 20)
    out = f"{scratch}/ranks"
    write_ranks(ranks.repartition(5), out)
    files = sorted(f.path for f in spark.read.text(out).select(F.input_file_name().alias("path")).distinct().collect())
    lines = []
    for path in files:
        lines += [r.value for r in spark.read.text(path).collect()]
    # Ids are written as stored, and some stored emails end in a tab: split on the last one.
    values = [(float(v.rsplit("\t", 1)[1]), v.rsplit("\t", 1)[0]) for v in lines]
    assert values == sorted(values, key=lambda t: (-t[0], t[1]))
    assert len(values) == ranks.count()


def test_link_file_leaderboard_matches_brute_force(spark, tiny_dir, scratch):
    edges, repos, users = [], set(), set()
    for r in read_table(spark, tiny_dir, "link_lines").collect():
        parsed = parse_line(r.line)
        if parsed[0] == "ok" and parsed[3] >= 0:
            edges += [(parsed[1], parsed[2], parsed[3]), (parsed[2], parsed[1], parsed[3])]
            users.add(parsed[1])
            repos.add(parsed[2])
    ranks, _, _ = power_iteration(edges, max_iterations=20)
    got = rj.leaderboard_from_link_file(spark, tiny_dir, out_dir=f"{scratch}/report").collect()
    for kind, ids in (("repo", repos), ("user", users)):
        mine = sorted((r for r in got if r.kind == kind), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, min(10, len(ids)) + 1))
        assert all(r.label == r.id for r in mine)
        assert {r.id: r.rank for r in mine} == pytest.approx({r.id: ranks[r.id] for r in mine}, abs=1e-9)
        cutoff = round(min(r.rank for r in mine), 9)
        assert all(round(ranks[i], 9) <= cutoff for i in ids - {r.id for r in mine})


def test_file_workflow_ranks_what_the_files_hold(spark, tiny_dir, scratch):
    got = rj.commit_log_file_ranking(spark, tiny_dir, limit=2, out_dir=f"{scratch}/flow").collect()
    edges = []
    for row in spark.read.option("lineSep", "\n").text(f"{scratch}/flow/export/links.tsv").collect():
        kind, *link = parse_line(row.value)
        if kind == "ok" and link[2] >= 2:
            edges += [(link[0], link[1], link[2]), (link[1], link[0], link[2])]
    expected, steps, _ = power_iteration(edges, threshold=1.0)
    assert expected and {r.iterations for r in got} == {steps}
    assert {r.id: r.rank for r in got} == pytest.approx(expected, abs=1e-9)


def _two_links(spark, count=3):
    return spark.createDataFrame([(1, "made-up.tsv", f"a@x.org\tr/one\t{count}"), (2, "made-up.tsv", "b@x.org\tr/one\t1")],
                                 schemas.LINK_LINES)


def test_ranking_refuses_finished_output_and_changed_settings(spark, scratch):
    out = f"{scratch}/ranked"
    rj.rank_link_lines(_two_links(spark), out)
    with pytest.raises(FileExistsError):
        rj.rank_link_lines(_two_links(spark), out)
    with pytest.raises(ValueError, match="other settings"):
        rj.rank_link_lines(_two_links(spark), out, threshold=0.01, trace=True)
    with pytest.raises(ValueError, match="other settings"):
        rj.rank_link_lines(_two_links(spark, 4), out, trace=True)


def test_ranking_recovers_from_a_stop_while_it_writes(spark, scratch, monkeypatch):
    def stopped(ranks, path):
        write_ranks(ranks, path)
        raise KeyboardInterrupt

    out = f"{scratch}/ranked"
    monkeypatch.setattr(rj, "write_ranks", stopped)
    with pytest.raises(KeyboardInterrupt):
        rj.rank_link_lines(_two_links(spark), out)
    monkeypatch.undo()
    ranks = {r.id: r.rank for r in rj.rank_link_lines(_two_links(spark), out).collect()}
    written = [r.value.split("\t") for r in spark.read.text(f"{out}/ranks").collect()]
    assert {name: float(rank) for name, rank in written} == pytest.approx(ranks)
