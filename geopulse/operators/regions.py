"""Region boundaries: parsing, validation, edges and planar figures.

A boundary row is ``(name, priority, geojson)`` with a bare GeoJSON Polygon or
MultiPolygon; x is longitude, y latitude, and coordinates are planar. Every step
here is a Spark job over the boundary table, so it scales with the number and
size of the regions; nothing is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def _parsed(regions: DataFrame) -> DataFrame:
    v = F.try_parse_json("geojson")
    gtype = F.when(F.schema_of_variant(v).startswith("OBJECT"), F.try_variant_get(v, "$.type", "string"))
    polygons = (F.when(gtype == "Polygon",
                       F.array(F.try_variant_get(v, "$.coordinates", POLYGON_TYPE)))
                 .when(gtype == "MultiPolygon", F.try_variant_get(v, "$.coordinates", POLYGONS_TYPE)))
    # Keep only well-formed polygons (rings of positions with at least x and y).
    clean = F.filter(polygons, lambda poly: poly.isNotNull())
    return regions.select("name", "priority", "geojson", v.alias("_v"), gtype.alias("gtype"),
                          clean.alias("polygons"))


def _has_ring(polygons: Column) -> Column:
    return F.coalesce(F.exists(polygons, lambda poly: F.exists(poly, lambda ring: F.size(ring) >= 3)),
                      F.lit(False))


def region_reasons(regions: DataFrame) -> DataFrame:
    """Every boundary row with the reason it is unusable, or NULL when it is usable.

    ``missing``: no geometry; ``not_json``: unparsable text; ``not_polygon``: not a
    Polygon or MultiPolygon; ``no_rings``: no ring of three or more positions. An
    unclosed ring is not a reason: it is closed implicitly.
    """
    p = _parsed(regions)
    reason = (F.when(F.col("geojson").isNull(), "missing")
               .when(F.col("_v").isNull(), "not_json")
               .when(~F.coalesce(F.col("gtype").isin("Polygon", "MultiPolygon"), F.lit(False)), "not_polygon")
               .when(~_has_ring(F.col("polygons")), "no_rings"))
    return p.withColumn("reason", reason)


def validate_regions(regions: DataFrame) -> DataFrame:
    """Boundary rows that cannot be used, with one reason each (the quarantine)."""
    return region_reasons(regions).where(F.col("reason").isNotNull()).select("name", "priority", "reason")


def usable_regions(regions: DataFrame) -> DataFrame:
    """``name, priority, polygons`` of every usable region (see :func:`region_reasons`).

    ``polygons`` is polygon -> ring -> position -> [x, y]; rings of fewer than three
    positions are dropped, as they bound no area.
    """
    rings_ok = F.transform(F.col("polygons"), lambda poly: F.filter(poly, lambda ring: F.size(ring) >= 3))
    return (region_reasons(regions).where(F.col("reason").isNull())
            .select("name", "priority", F.filter(rings_ok, lambda poly: F.size(poly) > 0).alias("polygons")))


def open_ring(ring: Column) -> Column:
    """The ring's positions without a closing position equal to the first."""
    n = F.size(ring)
    closed = (n > 1) & (ring[0][0] == ring[n - 1][0]) & (ring[0][1] == ring[n - 1][1])
    return F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)


def load_regions(regions: DataFrame) -> DataFrame:
    """The usable region set with ring, vertex and bounding-box figures per region.

    Rows whose geometry is unusable are left out (see :func:`validate_regions`)
    instead of failing the job. Names are kept exactly as stored.
    """
    geo = _parsed(spread(regions))
    usable = geo.where(F.col("gtype").isin("Polygon", "MultiPolygon") & _has_ring(F.col("polygons")))
    rings = F.flatten(F.col("polygons"))
    positions = F.flatten(rings)
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    n_vertices = F.aggregate(F.transform(rings, lambda r: F.size(open_ring(r))), F.lit(0), lambda a, b: a + b)
    return usable.select(
        "name", "priority",
        F.when(F.col("gtype") == "Polygon", F.lit(1)).otherwise(F.size("polygons")).alias("n_polygons"),
        F.size(rings).alias("n_rings"),
        n_vertices.alias("n_vertices"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def ring_edges(pts: Column) -> Column:
    """Edges ``(x1, y1, x2, y2)`` of an open ring (no closing position), closed implicitly.

    ``pts`` must be a column reference, not a computed expression, so each vertex
    lookup is a constant-time array access.
    """
    n = F.size(pts)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(pts[i][0].alias("x1"), pts[i][1].alias("y1"),
                           pts[(i + 1) % n][0].alias("x2"), pts[(i + 1) % n][1].alias("y2")))


def spread(regions: DataFrame) -> DataFrame:
    """Spread boundary rows over the cluster's task slots before the geometry work.

    A boundary table is small in rows but heavy per row (thousands of vertices), so
    it is parsed by many tasks instead of the one its single file would give.
    """
    try:
        slots = regions.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return regions
    return regions.repartition(max(slots, 1))


def region_parts(regions: DataFrame) -> DataFrame:
    """One row per polygon of every usable region: ``name, priority, part, rings``."""
    return (usable_regions(spread(regions))
            .select("name", "priority", F.posexplode("polygons").alias("part", "rings")))


def region_rings(regions: DataFrame) -> DataFrame:
    """One row per ring: ``name, priority, part, ring, pts`` (open ring of [x, y])."""
    parts = region_parts(regions)
    rings = parts.select("name", "priority", "part", F.posexplode("rings").alias("ring", "positions"))
    return rings.select("name", "priority", "part", "ring", open_ring(F.col("positions")).alias("pts"))


def region_edges(regions: DataFrame) -> DataFrame:
    """One row per edge of every ring: ``name, priority, part, ring, x1, y1, x2, y2``."""
    rings = region_rings(regions)
    return (rings.select("name", "priority", "part", "ring", F.explode(ring_edges(F.col("pts"))).alias("e"))
                 .select("name", "priority", "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2"))


def region_areas(regions: DataFrame) -> DataFrame:
    """Planar area and area-weighted centroid of every usable region, holes subtracted.

    Each ring's signed area and first moments come from the shoelace formula; the
    first ring of a polygon counts positively and its holes negatively, whatever
    their orientation.
    """
    edges = region_edges(regions)
    cross = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    per_ring = (edges.groupBy("name", "priority", "part", "ring")
                     .agg((F.sum(cross) / 2).alias("a"),
                          (F.sum((F.col("x1") + F.col("x2")) * cross) / 6).alias("mx"),
                          (F.sum((F.col("y1") + F.col("y2")) * cross) / 6).alias("my")))
    # Normalise orientation: outer ring positive, holes negative.
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum("a")
    weighted = per_ring.select("name", "priority", (F.abs("a") * F.when(F.col("ring") == 0, 1.0).otherwise(-1.0)).alias("area"),
                               (F.col("mx") * sign).alias("mx"), (F.col("my") * sign).alias("my"))
    totals = weighted.groupBy("name", "priority").agg(F.sum("area").alias("area"), F.sum("mx").alias("mx"),
                                                      F.sum("my").alias("my"))
    return totals.select("name", "priority", "area",
                         F.when(F.col("area") != 0, F.col("mx") / F.col("area")).alias("centroid_lon"),
                         F.when(F.col("area") != 0, F.col("my") / F.col("area")).alias("centroid_lat"))
