"""Tiles of the zoomable map."""

from __future__ import annotations

from contribgraph.operators.layout import map_marks
from contribgraph.operators.tiles import zoom_tiles
from contribgraph.plans import map_jobs as mj

NODES = "id string, x double, y double, rank double"


def test_circles_lie_in_the_tiles_they_reach(spark):
    # The viewport is the square from (-4, -4) to (12, 12).
    nodes = spark.createDataFrame([("big", 0.0, 0.0, 4.0), ("far", 8.0, 8.0, 1.0), ("dot", 8.0, 0.5, 0.001), ("none", 1.0, 1.0, 0.0),
                                   ("unplaced", None, None, 1.0)], NODES)
    found = {}
    for row in zoom_tiles(map_marks(nodes), 2).collect():
        found.setdefault((row.id, row.zoom), set()).add((row.tile_x, row.tile_y))
    assert found == {
        ("big", 0): {(0, 0)}, ("big", 1): {(0, 0)}, ("big", 2): {(0, 0), (0, 1), (1, 0), (1, 1)},
        ("far", 0): {(0, 0)}, ("far", 1): {(1, 1)}, ("far", 2): {(2, 2), (2, 3), (3, 2), (3, 3)},
        ("dot", 2): {(2, 1), (3, 1)}}


def test_maps_without_circles_have_no_tiles(spark):
    assert zoom_tiles(map_marks(spark.createDataFrame([], NODES))).count() == 0
    assert zoom_tiles(map_marks(spark.createDataFrame([("a", 1.0, 1.0, 0.0)], NODES))).count() == 0


def test_one_tile_is_read_alone(spark, tiny_dir, scratch):
    tiles = mj.map_zoom_tiles(spark, tiny_dir, out_dir=f"{scratch}/map").collect()
    for place in {(r.zoom, r.tile_x, r.tile_y) for r in (tiles[0], tiles[-1])}:
        alone = mj.read_tile(spark, f"{scratch}/map", *place).collect()
        assert {r.id for r in alone} == {r.id for r in tiles if (r.zoom, r.tile_x, r.tile_y) == place}
    assert mj.read_tile(spark, f"{scratch}/map", 9, 0, 0).count() == 0
