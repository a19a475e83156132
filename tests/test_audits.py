"""Alert chains, silences, covered areas, forecasts and redelivered messages on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from geopulse.operators import coverage
from geopulse.operators.alerts import alert_flapping
from geopulse.operators.forecast import forecast_hourly_messages

NOW = {"availableNow": True}
START = dt.datetime(2024, 3, 1)
MESSAGE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def raw(spark, rows):
    """Messages ``(city, seconds after START)``."""
    return spark.createDataFrame([(None, json.dumps({"city": city}).encode(), "raw", 0, k, START + dt.timedelta(seconds=s), 0)
                                  for k, (city, s) in enumerate(rows)], MESSAGE)


def regions(spark, *shapes):
    return spark.createDataFrame([(f"r{k}", k, json.dumps(s) if s else None) for k, s in enumerate(shapes)], "name string, priority int, geojson string")


def box(x, y, w, h):
    return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]


def test_covered_area_counts_shared_ground_once(spark):
    holed = {"type": "Polygon", "coordinates": [box(0, 0, 10, 10), box(2, 2, 4, 4)]}
    bow = {"type": "Polygon", "coordinates": [[[20, 0], [24, 4], [24, 0], [20, 4]]]}  # crosses itself: two triangles of 4 each
    twice = {"type": "MultiPolygon", "coordinates": [[box(4, 4, 4, 1)], [box(4, 4, 4, 1)[::-1]], [box(9, 9, 3, 3)]]}
    row = coverage.region_coverage_gaps(regions(spark, holed, bow, twice, holed, None)).collect()
    assert len(row) == 1
    # Of the hole, the second region covers 2 x 1; of its other square, 8 lie outside the first region.
    assert row[0].covered_area == pytest.approx(100 - 16 + 2 + 8 + 8)
    assert row[0].boxes_area == pytest.approx(100 + 64 - 36 + 16) and row[0].gap_area == pytest.approx(row[0].boxes_area - row[0].covered_area)
    assert tuple(coverage.region_coverage_gaps(regions(spark, None)).first()) == (0.0, 0.0, 0.0)


def test_covered_area_of_crossing_stars_equals_a_fine_grid():
    draw, edges, polygon, rings = random.Random(8), [], [], []
    for k in range(12):
        x, y = draw.uniform(2, 8), draw.uniform(2, 8)
        points = [(x + r * math.cos(a), y + r * math.sin(a)) for a in np.linspace(0, 2 * math.pi, 14)[:-1] for r in [draw.uniform(0.4, 2)]]
        rings.append(points)
        for a, b in zip(points, points[1:] + points[:1]):
            edges.append((*a, *b) if a[1] < b[1] else (*b, *a))
            polygon.append(k)
    area = coverage.covered_area(np.array(edges), np.array(polygon), np.zeros(len(edges), int), 0.0, 10.0)
    grid = (np.arange(1000) + 0.5) / 100
    px, py = np.meshgrid(grid, grid)
    inside = np.zeros(px.shape, bool)
    for points in rings:
        odd = np.zeros(px.shape, bool)
        for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
            odd ^= ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
        inside |= odd
    assert area == pytest.approx(inside.sum() / 1e4, abs=0.05)


def test_forecast_ignores_bursts_and_the_future(spark):
    rows = [("A", day * 86400 + hour * 3600 + k * 97) for day in range(14) for hour in (8, 9, 20) for k in range(12)]
    cutoff = START + dt.timedelta(days=14)
    later = [("A", 14 * 86400 + 30), ("B", 15 * 86400)]
    calm = {r.hour_start: r.forecast for r in forecast_hourly_messages(raw(spark, rows), cutoff).collect()}
    burst = forecast_hourly_messages(raw(spark, [*rows, *[("A", 9 * 86400 + 3 * 3600)] * 500, *later]), cutoff).collect()
    assert len(calm) == len(burst) == 168 and {r.city for r in burst} == {"A"}
    assert {r.hour_start: r.actual for r in burst}[cutoff] == 1
    assert calm[cutoff + dt.timedelta(hours=8)] == pytest.approx(12, rel=0.1) and calm[cutoff + dt.timedelta(hours=3)] == 0
    assert max(abs(r.forecast - calm[r.hour_start]) for r in burst) < 1
    assert forecast_hourly_messages(raw(spark, later), START).count() == 0
