"""Point-in-polygon tagging: hand-made edge cases and an exhaustive brute-force check."""

from __future__ import annotations

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopulse.operators import regions as region_ops, spatial
from geopulse.sources.tables import read_table

# Invented shapes for the test: a square with a hole, a triangle overlapping it, a
# MultiPolygon whose parts overlap, an unclosed ring, and unusable rows.
SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [16, 0], [16, 16], [0, 16], [0, 0]],
    [[4, 4], [12, 4], [12, 12], [4, 12], [4, 4]]]}
TRIANGLE = {"type": "Polygon", "coordinates": [[[0, 0], [32, 0], [0, 32], [0, 0]]]}
OVERLAPPING_PARTS = {"type": "MultiPolygon", "coordinates": [
    [[[40, 0], [50, 0], [50, 10], [40, 10], [40, 0]]],
    [[[45, 5], [55, 5], [55, 15], [45, 15], [45, 5]]]]}
UNCLOSED = {"type": "Polygon", "coordinates": [[[60, 0], [70, 0], [70, 10], [60, 10]]]}

REGIONS = [
    ("Holed", 0, json.dumps(SQUARE_WITH_HOLE)),
    ("Tri", 1, json.dumps(TRIANGLE)),
    ("Multi", 2, json.dumps(OVERLAPPING_PARTS)),
    ("Open", 3, json.dumps(UNCLOSED)),
    ("Nothing", 4, None),
    ("Broken", 5, '{"type": "Polygon", "coordinates": [[[0, 0], [1'),
    ("Dot", 6, '{"type": "Point", "coordinates": [1, 2]}'),
    ("Empty", 7, '{"type": "Polygon", "coordinates": []}'),
]

POINTS = [
    (1, 0.0, 0.0, "Holed"),        # shared vertex: lower priority wins
    (2, 8.0, 0.0, "Holed"),        # outer edge
    (3, 8.0, 8.0, "Tri"),          # strictly inside the hole, still inside the triangle
    (4, 4.0, 8.0, "Holed"),        # on the hole's edge
    (5, 2.0, 2.0, "Holed"),
    (6, 20.0, 5.0, "Tri"),
    (7, 31.0, 31.0, "Unknown"),
    (8, 47.0, 7.0, "Multi"),       # where the two parts overlap
    (9, 52.0, 12.0, "Multi"),
    (10, 65.0, 5.0, "Open"),
    (11, 70.0, 10.0, "Open"),      # vertex of the implicitly closed ring
    (12, 60.0, 5.0, "Open"),       # the closing edge
    (13, None, 5.0, "Unknown"),
    (14, 5.0, None, "Unknown"),
    (15, 100.0, 100.0, "Unknown"),
]


def _regions(spark):
    return spark.createDataFrame(REGIONS, "name string, priority int, geojson string")


def test_hand_made_cases(spark):
    index = spatial.build_region_index(_regions(spark))
    pts = spark.createDataFrame([p[:3] for p in POINTS], "id int, longitude double, latitude double")
    got = {r.id: r.city for r in spatial.tag_regions(pts, index).collect()}
    assert got == {p[0]: p[3] for p in POINTS}


def test_shuffle_join_agrees_with_broadcast(spark):
    index = spatial.build_region_index(_regions(spark), broadcast_limit=0)
    assert not index.broadcast
    pts = spark.createDataFrame([p[:3] for p in POINTS], "id int, longitude double, latitude double")
    got = {r.id: r.city for r in spatial.tag_regions(pts, index).collect()}
    assert got == {p[0]: p[3] for p in POINTS}


def test_no_usable_regions_tags_everything_unknown(spark):
    only_bad = spark.createDataFrame([r for r in REGIONS if r[0] in ("Nothing", "Dot")],
                                     "name string, priority int, geojson string")
    index = spatial.build_region_index(only_bad)
    pts = spark.createDataFrame([p[:3] for p in POINTS], "id int, longitude double, latitude double")
    assert {r.city for r in spatial.tag_regions(pts, index).collect()} == {"Unknown"}


def test_validate_and_load_regions(spark):
    df = _regions(spark)
    reasons = {r.name: r.reason for r in region_ops.validate_regions(df).collect()}
    assert reasons == {"Nothing": "missing", "Broken": "not_json", "Dot": "not_polygon", "Empty": "no_rings"}
    loaded = {r.name: r for r in region_ops.load_regions(df).collect()}
    assert set(loaded) == {"Holed", "Tri", "Multi", "Open"}
    assert (loaded["Holed"].n_polygons, loaded["Holed"].n_rings, loaded["Holed"].n_vertices) == (1, 2, 8)
    assert (loaded["Multi"].n_polygons, loaded["Multi"].n_rings, loaded["Multi"].n_vertices) == (2, 2, 8)
    assert loaded["Open"].n_vertices == 4
    assert (loaded["Multi"].min_lon, loaded["Multi"].max_lat) == (40.0, 15.0)


def test_region_areas(spark):
    areas = {r.name: r for r in region_ops.region_areas(_regions(spark)).collect()}
    assert areas["Holed"].area == 256 - 64
    assert (areas["Holed"].centroid_lon, areas["Holed"].centroid_lat) == (8.0, 8.0)
    assert areas["Tri"].area == 512
    assert abs(areas["Tri"].centroid_lon - 32 / 3) < 1e-9
    assert areas["Open"].area == 100


# Plain-Python planar point-in-polygon, written independently of the Spark version.
def _inside_ring(x, y, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[(i + 1) % n][0], ring[(i + 1) % n][1]
        if (y1 > y) != (y2 > y):
            xi = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if xi > x:
                inside = not inside
    return inside


def _on_ring(x, y, ring):
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[(i + 1) % n][0], ring[(i + 1) % n][1]
        if ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0
                and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)):
            return True
    return False


def _brute_force_tagger(rows):
    parsed = []
    for name, priority, text in rows:
        try:
            geo = json.loads(text) if text else None
        except ValueError:
            continue
        if not isinstance(geo, dict) or geo.get("type") not in ("Polygon", "MultiPolygon"):
            continue
        polys = [geo["coordinates"]] if geo["type"] == "Polygon" else geo["coordinates"]
        clean = []
        for poly in polys:
            rings = []
            for ring in poly:
                if len(ring) >= 3:
                    if ring[0][:2] == ring[-1][:2]:
                        ring = ring[:-1]
                    rings.append(ring)
            if rings:
                clean.append(rings)
        if clean:
            parsed.append((priority, name, clean))
    parsed.sort()

    def tag(x, y):
        if x is None or y is None:
            return "Unknown"
        for _, name, polys in parsed:
            for rings in polys:
                if any(_on_ring(x, y, r) for r in rings):
                    return name
                if sum(_inside_ring(x, y, r) for r in rings) % 2 == 1:
                    return name
        return "Unknown"

    return tag


def _segment_distance(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = 0.0 if length2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / length2))
    qx, qy = x1 + t * dx, y1 + t * dy
    return ((px - qx) ** 2 + (py - qy) ** 2) ** 0.5


def test_nearest_region_far_points(spark):
    pts = spark.createDataFrame([(1, 1000.0, -500.0), (2, 8.0, 8.0), (3, 20.0, 40.0)],
                                "id int, longitude double, latitude double")
    from geopulse.operators.nearest import nearest_regions

    got = {r.id: (r.nearest, round(r.distance, 9)) for r in nearest_regions(pts, _regions(spark), ["id"]).collect()}
    assert got[2] == ("Holed", 4.0)        # centre of the hole: 4 from the hole's edges
    assert got[3][0] == "Tri"
    assert got[1][0] is not None and got[1][1] > 500


@pytest.mark.parametrize("broadcast_limit", [256 * 1024 * 1024, 0])
def test_nearest_region_keeps_ties_repeated_keys_and_extreme_points(spark, broadcast_limit):
    from geopulse.operators.nearest import nearest_regions
    from geopulse.operators.regions import region_edges

    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
    other = json.dumps({"type": "Polygon", "coordinates": [_star(12, 3, [2.0, 1.0] * 40)]})
    regions = spark.createDataFrame([("late", 5, square), ("early", 2, square), ("star", 9, other)],
                                    "name string, priority int, geojson string")
    points = [(i % 7 or None, -9.0 + 0.37 * (i % 83), -4.0 + 0.23 * (i % 61)) for i in range(300)]
    points += [(1, 2.0, 0.5), (1, 2.0, 0.5), (None, -0.0, -3.0), (2, 999.0, 3.0), (2, -5e6, 7e5)]
    edges = [tuple(r) for r in region_edges(regions).select("priority", "name", "x1", "y1", "x2", "y2").collect()]
    want = []
    for key, x, y in points:
        d, _, name = min((_segment_distance(x, y, *e[2:]), e[0], e[1]) for e in edges)
        want.append((str(key), name, round(d, 6)))
    want.append(("3", "early", math.inf))  # the square of its distance is beyond a double
    df = spark.createDataFrame(points + [(3, 1e300, 1.0)], "id int, longitude double, latitude double")
    got = nearest_regions(df, regions, ["id"], broadcast_limit=broadcast_limit).collect()
    assert sorted((str(r.id), r.nearest, round(r.distance, 6) if r.distance < math.inf else r.distance)
                  for r in got) == sorted(want)


def test_nearest_region_compares_points_with_few_edges_of_a_detailed_boundary(spark):
    from geopulse.operators import nearest
    from geopulse.operators.regions import region_edges

    ring = json.dumps({"type": "Polygon", "coordinates": [_star(10, 50, [2.0] * 5000)]})
    edges = region_edges(spark.createDataFrame([("round", 1, ring)], "name string, priority int, geojson string"))
    points = spark.range(4000).selectExpr("13 + id % 63 / 63D AS _x", "49.5 + id / 4000D AS _y")
    nearest.checkpoint_root(spark)
    listed = nearest.cell_edges(points.withColumns(nearest.cell_of(0.1)), edges.select(*nearest.EDGE), 3, 2**28)
    sizes = [r["count"] for r in listed.groupBy("cx", "cy").count().collect()]
    assert len(sizes) >= 100 and max(sizes) < 1000


def _star(cx, cy, radii, start=0.0):
    n = len(radii)
    pts = []
    for i, r in enumerate(radii):
        a = start + 2 * math.pi * i / n
        pts.append([round(cx + r * math.cos(a), 6), round(cy + r * math.sin(a), 6)])
    return pts + [pts[0]]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.floats(-2, 2), st.floats(-2, 2),
                          st.lists(st.floats(0.4, 1.5), min_size=3, max_size=12), st.booleans(), st.booleans()),
                min_size=1, max_size=5),
       st.lists(st.tuples(st.floats(-4, 4), st.floats(-4, 4)), min_size=1, max_size=60))
def test_random_polygons_match_brute_force(spark, shapes, points):
    rows = []
    for i, (cx, cy, radii, hole, multi) in enumerate(shapes):
        rings = [_star(cx, cy, radii)]
        if hole:
            rings.append(_star(cx, cy, [0.2] * 5, 0.3))
        geo = {"type": "Polygon", "coordinates": rings}
        if multi:
            geo = {"type": "MultiPolygon", "coordinates": [rings, [_star(cx + 1, cy - 1, radii[:3])]]}
        rows.append((f"r{i}", i, json.dumps(geo)))
    regions = spark.createDataFrame(rows, "name string, priority int, geojson string")
    vertices = [tuple(p) for _, _, g in rows for p in json.loads(g)["coordinates"][0][:2]
                if isinstance(p[0], float)]
    pts = [(j, float(x), float(y)) for j, (x, y) in enumerate(points + vertices)]
    df = spark.createDataFrame(pts, "id int, longitude double, latitude double")
    got = {r.id: r.city for r in spatial.tag_regions(df, spatial.build_region_index(regions)).collect()}
    tag = _brute_force_tagger(rows)
    assert got == {j: tag(x, y) for j, x, y in pts}


def _python_region_figures(text):
    """(n_polygons, n_rings, n_vertices, box, area, centroid) of usable GeoJSON, else None."""
    try:
        geo = json.loads(text) if text else None
    except ValueError:
        return None
    if not isinstance(geo, dict) or geo.get("type") not in ("Polygon", "MultiPolygon"):
        return None
    polys = [geo["coordinates"]] if geo["type"] == "Polygon" else geo["coordinates"]
    rings = [r for p in polys for r in p]
    if not any(len(r) >= 3 for r in rings):
        return None
    open_rings = [r[:-1] if len(r) > 1 and r[0][:2] == r[-1][:2] else r for r in rings]
    xs = [p[0] for r in rings for p in r]
    ys = [p[1] for r in rings for p in r]
    area = mx = my = 0.0
    for poly in polys:
        for i, ring in enumerate(r for r in poly if len(r) >= 3):
            pts = ring[:-1] if ring[0][:2] == ring[-1][:2] else ring
            a = cx = cy = 0.0
            for j in range(len(pts)):
                x1, y1 = pts[j][:2]
                x2, y2 = pts[(j + 1) % len(pts)][:2]
                c = x1 * y2 - x2 * y1
                a += c / 2
                cx += (x1 + x2) * c / 6
                cy += (y1 + y2) * c / 6
            sign = (1 if i == 0 else -1) * (1 if a > 0 else -1 if a < 0 else 0)
            area += abs(a) * (1 if i == 0 else -1)
            mx += cx * sign
            my += cy * sign
    return (len(polys) if geo["type"] == "MultiPolygon" else 1, len(rings), sum(len(r) for r in open_rings),
            (min(xs), min(ys), max(xs), max(ys)), area, (mx / area, my / area) if area else (None, None))


def test_region_figures_match_python(spark, sf0001):
    regions = read_table(spark, sf0001, "regions")
    want = {r.name: _python_region_figures(r.geojson) for r in regions.collect()}
    loaded = {r.name: r for r in region_ops.load_regions(regions).collect()}
    areas = {r.name: r for r in region_ops.region_areas(regions).collect()}
    assert set(loaded) == {n for n, f in want.items() if f is not None} == set(areas)
    for name, row in loaded.items():
        n_poly, n_rings, n_vert, box, area, centroid = want[name]
        assert (row.n_polygons, row.n_rings, row.n_vertices) == (n_poly, n_rings, n_vert), name
        assert (row.min_lon, row.min_lat, row.max_lon, row.max_lat) == box, name
        assert math.isclose(areas[name].area, area, rel_tol=1e-9, abs_tol=1e-12), name
        assert math.isclose(areas[name].centroid_lon, centroid[0], rel_tol=1e-9), name
        assert math.isclose(areas[name].centroid_lat, centroid[1], rel_tol=1e-9), name


def test_boundary_file_replaced_in_place_is_indexed_again(spark, tmp_path):
    path = str(tmp_path / "regions.parquet")

    def index(rows):
        names = ("name", "priority", "geojson")
        pq.write_table(pa.table({c: [r[k] for r in rows] for k, c in enumerate(names)}), path)
        return spatial.region_index_for(spark, path)

    first = index(REGIONS[:2])
    assert spatial.region_index_for(spark, path) is first
    assert index(REGIONS[2:4]) is not first
