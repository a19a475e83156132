"""Nearest region boundary for points no region covers.

An exact search that prunes the boundary edges once per occupied cell, not once per
point. Points are grouped into square cells of ``base`` degrees, and each cell keeps
the edges that can be nearest to any of its points. With ``c`` the centre of the box
around the cell's points, ``r`` half its diagonal and ``D`` the distance from ``c`` to
its closest edge, the edge nearest to a point of the cell is at most ``D + 2 * r``
away from ``c``; every other edge is left out.

Cells are pruned from coarse to fine: the coarsest look at all edges, every finer cell
only at those its parent kept. A point is the last and finest cell, with ``r = 0``.
Each step joins cells with edges on the parent cell and compares them in two passes,
one for the least distance and one for the edges within reach of it, so the pairs are
streamed and never stored or shuffled where one side is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.config import checkpoint_root
from geopulse.operators.regions import region_edges

BASE_CELL = 0.1
# Each level's cells are 2**LEVEL_BITS times as wide as those of the next finer one.
LEVEL_BITS = 2
# The coarsest cells are at least this part of the edge set's extent wide.
COARSEST = 1 / 8
BROADCAST_LIMIT = 256 * 1024 * 1024
# Approximate bytes a broadcast row (a cell or a listed edge) takes.
ROW_BYTES = 128
# Relative and absolute room for rounding, so edges at equal distance are all kept.
ROUNDING = 1e-9
EDGE = ["priority", "name", "x1", "y1", "x2", "y2"]


def edge_distance2(px: Column, py: Column) -> Column:
    """Squared Euclidean distance from (px, py) to the row's edge ``x1, y1, x2, y2``."""
    x1, y1 = F.col("x1"), F.col("y1")
    dx, dy = F.col("x2") - x1, F.col("y2") - y1
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, ((px - x1) * dx + (py - y1) * dy) / length2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    qx, qy = x1 + t * dx, y1 + t * dy
    return (px - qx) * (px - qx) + (py - qy) * (py - qy)


def cell_of(base: float) -> dict[str, Column]:
    """The columns ``cx, cy`` of a point's cell."""
    return {"cx": F.floor(F.col("_x") / F.lit(base)), "cy": F.floor(F.col("_y") / F.lit(base))}


def _small(rows: DataFrame, broadcast_limit: int) -> DataFrame:
    """The stored rows, marked for broadcast when their number allows it."""
    return F.broadcast(rows) if rows.count() * ROW_BYTES <= broadcast_limit else rows


def _cells(occupied: DataFrame, level: int) -> DataFrame:
    """The occupied cells of a level: cell, parent cell, and the centre and half
    diagonal of the box around the cell's points."""
    def at(name: str, k: int) -> Column:
        return F.shiftright(name, LEVEL_BITS * k)

    boxes = (occupied.groupBy(at("cx", level).alias("cx"), at("cy", level).alias("cy"))
                     .agg(F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
                          F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y")))
    return boxes.select("cx", "cy", at("cx", 1).alias("px"), at("cy", 1).alias("py"),
                        ((F.col("min_x") + F.col("max_x")) / 2).alias("mid_x"),
                        ((F.col("min_y") + F.col("max_y")) / 2).alias("mid_y"),
                        (F.hypot(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")) / 2).alias("r"))


def cell_edges(placed: DataFrame, edges: DataFrame, levels: int, broadcast_limit: int) -> DataFrame:
    """``cx, cy`` and edge for every edge that can be nearest to a point of an occupied cell."""
    occupied = (placed.groupBy("cx", "cy")
                      .agg(F.min("_x").alias("min_x"), F.max("_x").alias("max_x"),
                           F.min("_y").alias("min_y"), F.max("_y").alias("max_y")).checkpoint())
    distance = F.sqrt(edge_distance2(F.col("mid_x"), F.col("mid_y")))
    kept = edges
    for level in reversed(range(levels)):
        parent = [] if level == levels - 1 else ["px", "py"]
        cells = _small(_cells(occupied, level).checkpoint(), broadcast_limit)
        pairs = kept.join(cells, parent) if parent else kept.crossJoin(cells)
        reach = (F.min(distance) + 2 * F.col("r")) * (1 + ROUNDING) + ROUNDING
        reached = _small(pairs.groupBy(*cells.columns).agg(reach.alias("reach")).checkpoint(), broadcast_limit)
        pairs = kept.join(reached, parent) if parent else kept.crossJoin(reached)
        kept = pairs.where(distance <= F.col("reach")).select(F.col("cx").alias("px"), F.col("cy").alias("py"),
                                                              *EDGE).checkpoint()
    return kept.withColumnsRenamed({"px": "cx", "py": "cy"})


def nearest_regions(points: DataFrame, regions: DataFrame, keys: list[str], x: str = "longitude",
                    y: str = "latitude", base: float = BASE_CELL,
                    broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """For each point (identified by ``keys``), the nearest usable region and its
    distance in degrees to the region's closest ring edge (ties to lower priority).

    Points must have non-NULL coordinates. Returns ``*keys, nearest, distance``.
    """
    checkpoint_root(points.sparkSession)
    edges = region_edges(regions).select(*EDGE).checkpoint()
    ext = edges.agg(F.min(F.least("x1", "x2")).alias("a"), F.max(F.greatest("x1", "x2")).alias("b"),
                    F.min(F.least("y1", "y2")).alias("c"), F.max(F.greatest("y1", "y2")).alias("d"),
                    F.count(F.lit(1)).alias("n")).first()
    # Stored with a number of its own, as equal keys may stand for several points.
    located = points.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y"),
                            F.monotonically_increasing_id().alias("_id")).checkpoint()
    if not ext["n"]:
        return located.select(*keys, F.lit(None).cast("string").alias("nearest"),
                              F.lit(None).cast("double").alias("distance"))
    levels, size = 1, base
    while size < COARSEST * max(ext["b"] - ext["a"], ext["d"] - ext["c"]):
        levels, size = levels + 1, size * 2**LEVEL_BITS
    listed = _small(cell_edges(located.withColumns(cell_of(base)), edges, levels, broadcast_limit), broadcast_limit)
    d2 = edge_distance2(F.col("_x"), F.col("_y"))
    # Grouped without the cell, so that adaptive execution may split a crowded cell's join.
    least = (located.withColumns(cell_of(base)).join(listed, ["cx", "cy"])
                    .groupBy(*located.columns).agg(F.min(d2).alias("_d2")))
    closest = (least.withColumns(cell_of(base)).join(listed, ["cx", "cy"]).where(d2 == F.col("_d2"))
                    .groupBy("_id", *keys, "_d2").agg(F.min(F.struct("priority", "name")).alias("_region")))
    return closest.select(*keys, F.col("_region.name").alias("nearest"), F.sqrt("_d2").alias("distance"))
