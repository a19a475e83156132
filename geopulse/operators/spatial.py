"""Distributed point-in-polygon tagging.

The region side is turned into a *band index*: the plane is cut into cells of
``band_height`` degrees of latitude by ``column_width`` degrees of longitude, and
each cell holds, sorted by priority, the region parts whose boundary can decide
the cover test of a point in that cell, each with just the edges that matter
there. Ray casting sends a ray from the point towards +x, so a point in a cell can
only cross edges that overlap the cell's latitude band and reach the cell's left
side or beyond. A point inside a part always has such edges to its right, so
every cell where a point can be covered has the part as a candidate.

Points join the index on their cell: one equi-join, one output row per point,
no Python and no shuffle of the points when the index is broadcast. The index
depends on the regions only; its size is measured before it is broadcast, and
past ``broadcast_limit`` bytes the join falls back to a shuffle join on the cell
key (adaptive execution splits skewed cells).

The cover test counts crossings of the ray with the cell's edges (even-odd rule
per polygon part, so holes are excluded) and treats any point on an edge or
vertex as covered. Each polygon of a MultiPolygon is its own candidate, so the
union of its parts is covered even when they overlap. The first covering
candidate in priority order names the point; with none it gets the default.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators.regions import open_ring, region_parts, ring_edges
from geopulse.schemas import UNKNOWN

BAND_HEIGHT = 0.005
COLUMN_WIDTH = 0.5
BROADCAST_LIMIT = 256 * 1024 * 1024
# Approximate bytes held per edge and per candidate entry in the index.
EDGE_BYTES = 48
CANDIDATE_BYTES = 96


def _cell_keys(lon: Column, lat: Column, band_height: float, column_width: float) -> tuple[Column, Column]:
    return (F.floor(lat / F.lit(band_height)).cast("long"), F.floor(lon / F.lit(column_width)).cast("long"))


@dataclass
class RegionIndex:
    """The band index of a region set and the join strategy chosen for it."""

    cells: DataFrame
    band_height: float
    column_width: float
    broadcast: bool
    estimated_bytes: int


def build_region_index(regions: DataFrame, band_height: float = BAND_HEIGHT,
                       column_width: float = COLUMN_WIDTH,
                       broadcast_limit: int = BROADCAST_LIMIT) -> RegionIndex:
    """Build the band index of the usable regions of a boundary table.

    The index is cached, as it is reused by every batch of points (and every
    micro-batch of a stream). Its size is measured once with a small aggregate
    over the index itself, never over the points.
    """
    parts = region_parts(regions)
    xs = F.transform(F.flatten("rings"), lambda p: p[0])
    ys = F.transform(F.flatten("rings"), lambda p: p[1])
    boxed = parts.select("name", "priority", "part", "rings",
                         F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                         F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))
    rings = boxed.select("name", "priority", "part", "min_x", "max_x", "min_y", "max_y",
                         F.explode("rings").alias("positions"))
    rings = rings.withColumn("pts", open_ring(F.col("positions")))
    e = (rings.select("name", "priority", "part", "min_x", "max_x", "min_y", "max_y",
                      F.explode(ring_edges(F.col("pts"))).alias("e"))
              .select("name", "priority", "part", "min_x", "max_x", "min_y", "max_y",
                      "e.x1", "e.y1", "e.x2", "e.y2"))
    band_lo = F.floor(F.least("y1", "y2") / F.lit(band_height)).cast("long")
    band_hi = F.floor(F.greatest("y1", "y2") / F.lit(band_height)).cast("long")
    col_lo = F.floor(F.col("min_x") / F.lit(column_width)).cast("long")
    col_hi = F.floor(F.greatest("x1", "x2") / F.lit(column_width)).cast("long")
    placed = (e.withColumn("band", F.explode(F.sequence(band_lo, band_hi)))
               .withColumn("col", F.explode(F.sequence(col_lo, col_hi))))
    per_part = (placed.groupBy("band", "col", "priority", "part", "name", "min_x", "max_x", "min_y", "max_y")
                      .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))
    cells = (per_part.groupBy("band", "col")
                     .agg(F.array_sort(F.collect_list(F.struct(
                         "priority", "part", "name", "min_x", "max_x", "min_y", "max_y", "edges"))).alias("candidates"))
                     .cache())
    stats = cells.select(F.count(F.lit(1)).alias("cells"),
                         F.sum(F.size("candidates")).alias("cands"),
                         F.sum(F.aggregate("candidates", F.lit(0), lambda a, c: a + F.size(c["edges"]))).alias("edges")
                         ).first()
    est = int((stats["cells"] or 0) * 32 + (stats["cands"] or 0) * CANDIDATE_BYTES + (stats["edges"] or 0) * EDGE_BYTES)
    return RegionIndex(cells, band_height, column_width, est <= broadcast_limit, est)


_INDEXES: dict = {}


def region_index_for(spark: SparkSession, path: str, refresh: bool = False,
                     prepare: Callable[[DataFrame], DataFrame] | None = None, **options) -> RegionIndex:
    """The band index of the boundary table stored at ``path``, built once per Spark
    application and reused while the table consists of the same files.

    Every job and every micro-batch that tags points against the same boundaries
    shares one cached index instead of parsing the boundaries again. A file with
    another name, size or modification time makes it a new table, which is indexed
    again; ``refresh=True`` does so in any case. ``prepare`` turns a table of another
    form into one of boundaries.
    """
    regions = spark.read.parquet(path)
    files = regions.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = tuple(sorted(map(tuple, files.collect())))
    key = (spark.sparkContext.applicationId, path, version, prepare, tuple(sorted(options.items())))
    index = None if refresh else _INDEXES.get(key)
    if index is None:
        for old in [k for k in _INDEXES if k[:2] == key[:2]]:
            _INDEXES.pop(old).cells.unpersist()
        index = _INDEXES[key] = build_region_index(prepare(regions) if prepare else regions, **options)
    return index


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Planar point-in-polygon test over a polygon's edges, boundary included.

    With ``c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)``, the point lies on an
    edge when ``c = 0`` inside the edge's bounding box; the ray towards +x crosses
    an edge when exactly one end lies above the point and ``c > 0`` agrees with
    the edge pointing upwards. No division, so exact points stay exact.

    One pass over the edges: edges whose latitude range misses the point are
    skipped before any arithmetic; a point on an edge ends the count with -1.
    """
    def step(acc, e):
        in_y = y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        c = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        on_edge = (c == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        crosses = ((e["y1"] > y) != (e["y2"] > y)) & ((c > 0) == (e["y2"] > e["y1"]))
        return (F.when(acc < 0, acc).when(~in_y, acc).when(on_edge, F.lit(-1))
                 .when(crosses, acc + 1).otherwise(acc))

    count = F.aggregate(edges, F.lit(0), step)
    return (count < 0) | (count % 2 == 1)


def covering(points: DataFrame, index: RegionIndex, lon: str = "longitude", lat: str = "latitude") -> tuple[DataFrame, Column]:
    """The points with their cell's ``candidates``, and the expression of those that cover a point, in order of priority."""
    band, col = _cell_keys(F.col(lon), F.col(lat), index.band_height, index.column_width)
    keyed = points.withColumn("_band", band).withColumn("_col", col)
    cells = index.cells.withColumnRenamed("band", "_band").withColumnRenamed("col", "_col")
    if index.broadcast:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, ["_band", "_col"], "left").drop("_band", "_col")
    x, y = F.col(lon), F.col(lat)
    hits = F.filter(
        F.coalesce(F.col("candidates"), F.array().cast(index.cells.schema["candidates"].dataType)),
        lambda c: x.between(c["min_x"], c["max_x"]) & y.between(c["min_y"], c["max_y"]) & covers(c["edges"], x, y))
    return joined, hits


def tag_regions(points: DataFrame, index: RegionIndex, lon: str = "longitude", lat: str = "latitude",
                out: str = "city", default: str | None = UNKNOWN) -> DataFrame:
    """Left-join every point to the first region (lowest priority) that covers it.

    Exactly one output row per input row, with column ``out`` holding the region
    name or ``default`` (NULL coordinates never match). Works on batch and on
    streaming points; the index side is static.
    """
    joined, hits = covering(points, index, lon, lat)
    label = F.get(hits, 0)["name"]
    if default is not None:
        label = F.coalesce(label, F.lit(default))
    return joined.withColumn(out, label).drop("candidates")
