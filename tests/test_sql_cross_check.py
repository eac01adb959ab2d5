"""Every job that SQL can state is checked against its DuckDB statement.

Runs on the smallest scale folder and on the odd tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from contribgraph.plans import catalog_jobs as cj
from contribgraph.plans import commit_jobs as co
from contribgraph.plans import map_jobs as mj
from contribgraph.plans import ranking_jobs as rj
from tests.sql_compare import assert_same, duck

CASES = {
    "commit_projection": (co.commit_projection, co.COMMIT_PROJECTION_SQL),
    "commit_repo_pairs": (co.commit_repo_pairs, co.COMMIT_REPO_PAIRS_SQL),
    "contribution_links": (co.contribution_links, co.CONTRIBUTION_LINKS_SQL),
    "committer_identities": (co.committer_identities, co.COMMITTER_IDENTITIES_SQL),
    "link_pair_count": (co.link_pair_count, co.LINK_PAIR_COUNT_SQL),
    "strong_links": (co.strong_links, co.STRONG_LINKS_SQL),
    "related_repositories": (co.related_repositories, co.RELATED_REPOSITORIES_SQL),
    "commit_log_to_link_file": (co.commit_log_to_link_file, co.COMMIT_LOG_TO_LINK_FILE_SQL),
    "committer_identity_export": (co.committer_identity_export, co.COMMITTER_IDENTITY_EXPORT_SQL),
    "undirected_edges": (rj.undirected_edges, rj.UNDIRECTED_EDGES_SQL),
    "pagerank_fixed_steps": (rj.pagerank_fixed_steps, rj.PAGERANK_FIXED_STEPS_SQL),
    "pagerank_warm_start": (rj.pagerank_warm_start, rj.PAGERANK_WARM_START_SQL),
    "contribution_leaderboard": (rj.contribution_leaderboard, rj.CONTRIBUTION_LEADERBOARD_SQL),
    "catalog_build_from_commits": (cj.catalog_build_from_commits, cj.CATALOG_BUILD_FROM_COMMITS_SQL),
    "catalog_snapshot_roundtrip": (cj.catalog_snapshot_roundtrip, cj.CATALOG_SNAPSHOT_ROUNDTRIP_SQL),
    "catalog_lookup": (cj.catalog_lookup, cj.CATALOG_LOOKUP_SQL),
    "repos_of_contributors": (cj.repos_of_contributors, cj.REPOS_OF_CONTRIBUTORS_SQL),
    "contributors_of_repos": (cj.contributors_of_repos, cj.CONTRIBUTORS_OF_REPOS_SQL),
    "catalog_insert_missing": (cj.catalog_insert_missing, cj.CATALOG_INSERT_MISSING_SQL),
    "catalog_update_rows": (cj.catalog_update_rows, cj.CATALOG_UPDATE_ROWS_SQL),
    "catalog_delete_rows": (cj.catalog_delete_rows, cj.CATALOG_DELETE_ROWS_SQL),
    "link_accumulate": (cj.link_accumulate, cj.LINK_ACCUMULATE_SQL),
    "catalog_stats": (cj.catalog_stats, cj.CATALOG_STATS_SQL),
    "catalog_change_audit": (cj.catalog_change_audit, cj.CATALOG_CHANGE_AUDIT_SQL),
    "catalog_top_repos": (cj.catalog_top_repos, cj.CATALOG_TOP_REPOS_SQL),
    "catalog_top_users": (cj.catalog_top_users, cj.CATALOG_TOP_USERS_SQL),
    "transition_shares": (mj.transition_shares, mj.TRANSITION_SHARES_SQL),
    "adjacency_maps": (mj.adjacency_maps, mj.ADJACENCY_MAPS_SQL),
    "graph_vertices": (mj.graph_vertices, mj.GRAPH_VERTICES_SQL),
    "pagerank_directed": (mj.pagerank_directed, mj.PAGERANK_DIRECTED_SQL),
    "rank_delta": (mj.rank_delta, mj.RANK_DELTA_SQL),
    "edge_weight_lookup": (mj.edge_weight_lookup, mj.EDGE_WEIGHT_LOOKUP_SQL),
    "node_position_lookup": (mj.node_position_lookup, mj.NODE_POSITION_LOOKUP_SQL),
    "graph_add_edges": (mj.graph_add_edges, mj.GRAPH_ADD_EDGES_SQL),
    "map_graph_changed": (mj.map_graph_changed, mj.MAP_GRAPH_CHANGED_SQL),
    "link_attraction": (mj.link_attraction, mj.LINK_ATTRACTION_SQL),
    "overlap_repulsion": (mj.overlap_repulsion, mj.OVERLAP_REPULSION_SQL),
    "layout_step": (mj.layout_step, mj.LAYOUT_STEP_SQL),
    "layout_settled": (mj.layout_settled, mj.LAYOUT_SETTLED_SQL),
    "map_marks": (mj.map_marks, mj.MAP_MARKS_SQL),
    "map_zoom_tiles": (mj.map_zoom_tiles, mj.MAP_ZOOM_TILES_SQL),
    "map_snapshot_roundtrip": (mj.map_snapshot_roundtrip, mj.MAP_SNAPSHOT_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_smallest_tables(spark, tiny_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, tiny_dir), duck(tiny_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
