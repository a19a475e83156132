"""Planar area of overlapping polygons, each point counted once, by a sweep over horizontal slabs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators.regions import load_regions, open_ring, region_parts, ring_edges

BANDS = 1024  # the height of the whole area is cut into so many pieces of work
PAIRS = 1 << 22  # edges compared with each other at once


def crossings(edges: np.ndarray, low: float, high: float) -> np.ndarray:
    """The heights between ``low`` and ``high`` at which two edges (``x1, y1, x2, y2``) cross."""
    found = [np.zeros(0)]
    step = max(1, PAIRS // max(1, len(edges)))
    x1, y1, x2, y2 = edges.T
    rise, run = y2 - y1, x2 - x1
    for k in range(0, len(edges), step):
        a = slice(k, k + step)
        near = (np.minimum(x1, x2)[a, None] <= np.maximum(x1, x2)) & (np.maximum(x1, x2)[a, None] >= np.minimum(x1, x2))
        near &= (y1[a, None] < y2) & (y2[a, None] > y1)
        i, j = np.nonzero(near)
        i, j = (i + k)[i + k < j], j[i + k < j]
        # Both edges as x over y: they meet where the lines have the same x.
        slope_i, slope_j = run[i] / rise[i], run[j] / rise[j]
        with np.errstate(divide="ignore", invalid="ignore"):
            y = (x1[j] - slope_j * y1[j] - x1[i] + slope_i * y1[i]) / (slope_i - slope_j)
        found.append(y[(y > np.maximum(np.maximum(y1[i], y1[j]), low)) & (y < np.minimum(np.minimum(y2[i], y2[j]), high))])
    return np.concatenate(found)


def covered_area(edges: np.ndarray, polygon: np.ndarray, ring: np.ndarray, low: float, high: float) -> float:
    """The area between two heights that at least one polygon covers.

    ``edges`` run upwards. Ring 0 bounds a polygon and the others are its holes; a point is inside a
    ring that surrounds it an odd number of times. Between two neighbouring heights at which an
    edge begins, ends or meets another one, the covered width changes evenly, so its value half-way gives the area.
    """
    heights = np.unique(np.concatenate([np.clip(edges[:, [1, 3]].ravel(), low, high), crossings(edges, low, high)]))
    first, last = np.searchsorted(heights, np.clip(edges[:, 1], low, high)), np.searchsorted(heights, np.clip(edges[:, 3], low, high))
    total, begin = 0.0, 0
    # Slabs are taken together as long as the pairs of slab and edge fit in memory.
    ends = np.cumsum(np.bincount(first, minlength=len(heights) + 1) - np.bincount(last, minlength=len(heights) + 1)).cumsum()
    while begin < len(heights) - 1:
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PAIRS)))
        stop = min(stop, len(heights) - 1)
        lo, hi = np.maximum(first, begin), np.minimum(last, stop)
        size = np.maximum(hi - lo, 0)
        edge = np.repeat(np.arange(len(edges)), size)
        slab = lo[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(size) - size, size)
        total += _slab_area(edges, polygon, ring, heights, edge, slab)
        begin = stop
    return total


def _slab_area(edges, polygon, ring, heights, edge, slab) -> float:
    if not len(edge):
        return 0.0
    x1, y1, x2, y2 = edges[edge].T
    x = x1 + (x2 - x1) * ((heights[slab] + heights[slab + 1]) / 2 - y1) / (y2 - y1)
    polygon, ring = polygon[edge], ring[edge]

    def opens(*keys: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], 0)])

    order = np.lexsort((x, ring, polygon, slab))
    x, polygon, ring, slab = (v[order] for v in (x, polygon, ring, slab))
    place = np.arange(len(x))
    turn = place - np.maximum.accumulate(np.where(opens(slab, polygon, ring), place, 0))
    enters = np.where(turn % 2 == 0, 1, -1)
    order = np.lexsort((-enters, x, polygon, slab))
    x, polygon, ring, slab, enters = (v[order] for v in (x, polygon, ring, slab, enters))
    inside = (np.cumsum(np.where(ring == 0, enters, 0)) > 0) & (np.cumsum(np.where(ring > 0, enters, 0)) == 0)
    change = np.diff(inside.astype(np.int64), prepend=0)
    order = np.lexsort((-change, x, slab))
    x, slab, covered = x[order], slab[order], np.cumsum(change[order]) > 0
    width = np.where(covered[:-1], np.diff(x), 0.0)
    return float((width * np.diff(heights)[slab[:-1]]).sum())


def union_areas(edges: DataFrame) -> DataFrame:
    """``kind`` and ``area``: the ground that the polygons of each kind cover together.

    ``edges`` has ``kind``, ``polygon``, ``ring`` and ``x1, y1, x2, y2``. The height of everything is
    cut into bands, and each band is swept on its own with the edges that reach into it.
    """
    upwards = edges.where("y1 != y2").select("kind", "polygon", "ring", *(
        F.when(F.col("y1") < F.col("y2"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (("x1", "x2"), ("y1", "y2"), ("x2", "x1"), ("y2", "y1"))))
    bottom, top = upwards.agg(F.min("y1"), F.max("y2")).first()
    height = ((top - bottom) / BANDS if bottom is not None else 1.0) or 1.0

    def band(y: str):
        return F.least(F.floor((F.col(y) - F.lit(bottom or 0.0)) / F.lit(height)), F.lit(BANDS - 1)).cast("int")

    def sweep(table: pa.Table) -> pa.Table:
        number = table.column("band")[0].as_py()
        low = bottom + number * height
        high = top if number == BANDS - 1 else bottom + (number + 1) * height
        area = covered_area(np.stack([table.column(c).to_numpy() for c in ("x1", "y1", "x2", "y2")], 1), table.column("polygon").to_numpy(),
                            table.column("ring").to_numpy(), low, high)
        return pa.table({"kind": table.column("kind")[:1], "area": [area]})

    return upwards.withColumn("band", F.explode(F.sequence(band("y1"), band("y2")))).groupBy("kind", "band") \
        .applyInArrow(sweep, "kind string, area double").groupBy("kind").agg(F.sum("area").alias("area"))


def region_coverage_gaps(regions: DataFrame) -> DataFrame:
    """One row: the area of all bounding boxes together, of all regions together, and of the ground in boxes that no region covers."""
    # Equal polygons cover the same ground, so one of them is enough.
    polygons = region_parts(regions).select("rings").distinct().select(F.xxhash64("rings").alias("polygon"), F.posexplode("rings").alias("ring", "positions"))
    shapes = polygons.select(F.lit("region").alias("kind"), "polygon", "ring", open_ring(F.col("positions")).alias("pts"))
    corners = F.array(*(F.array(x, y) for x, y in (("min_lon", "min_lat"), ("max_lon", "min_lat"), ("max_lon", "max_lat"), ("min_lon", "max_lat"))))
    boxes = load_regions(regions).select(corners.alias("pts")).distinct() \
        .select(F.lit("box").alias("kind"), F.xxhash64("pts").alias("polygon"), F.lit(0).alias("ring"), "pts")
    edges = shapes.unionByName(boxes).select("kind", "polygon", "ring", F.explode(ring_edges(F.col("pts"))).alias("e")).select("kind", "polygon", "ring", "e.*")

    def area(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("area"))), F.lit(0.0))

    return union_areas(edges).agg(area("box").alias("boxes_area"), area("region").alias("covered_area")) \
        .withColumn("gap_area", F.col("boxes_area") - F.col("covered_area"))
