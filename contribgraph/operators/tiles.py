"""Cut a drawn map into square tiles, one grid per zoom level.

A viewer at zoom ``z`` sees the map as ``2**z`` by ``2**z`` tiles and loads only
those on its screen, each with every circle that reaches into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Circles of a smaller radius than this part of a tile's side are left out: half a pixel of a 256-pixel tile.
LEAST_RADIUS = 1 / 512


def _outside(center: Column, tile: Column, side: Column) -> Column:
    """How far a coordinate lies outside a tile's range on one axis; 0 inside."""
    return F.greatest(tile * side - center, center - (tile + 1) * side, F.lit(0.0))


def zoom_tiles(marks: DataFrame, max_zoom: int = 6) -> DataFrame:
    """``zoom, tile_x, tile_y`` and the circle, for every tile that a circle of ``marks`` reaches into.

    The map is the square over the marks' viewport from its lower left corner;
    tiles count from there. Too small circles are left out, but never at
    ``max_zoom``, so a circle shown at one zoom is shown at every deeper one.
    Each circle makes rows only for tiles within its own reach. Touching a tile
    from outside isn't enough, so circles without a radius have no tile.
    """
    if not 0 <= max_zoom <= 30:
        raise ValueError("max_zoom must be between 0 and 30")
    size = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    circles = (marks.where("radius > 0")
               .select("id", "x", "y", "radius", "font_size", size.alias("_size"),
                       (F.col("x") - F.col("x_min")).alias("_x"), (F.col("y") - F.col("y_min")).alias("_y"))
               .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
               .withColumn("_tiles", F.pow(F.lit(2), F.col("zoom")).cast("int"))
               .withColumn("_side", F.col("_size") / F.col("_tiles"))
               .where((F.col("radius") >= F.col("_side") * LEAST_RADIUS) | (F.col("zoom") == max_zoom)))

    def reach(center: str) -> Column:
        """The tiles from one end of the circle to the other."""
        at = lambda place: F.least(F.greatest(F.floor(place / F.col("_side")).cast("int"), F.lit(0)), F.col("_tiles") - 1)
        return F.sequence(at(F.col(center) - F.col("radius")), at(F.col(center) + F.col("radius")))

    dx, dy = (_outside(F.col(c), F.col(t), F.col("_side")) for c, t in (("_x", "tile_x"), ("_y", "tile_y")))
    return (circles.withColumn("tile_x", F.explode(reach("_x"))).withColumn("tile_y", F.explode(reach("_y")))
            .where(dx * dx + dy * dy < F.col("radius") * F.col("radius"))
            .select("zoom", "tile_x", "tile_y", "id", "x", "y", "radius", "font_size"))
