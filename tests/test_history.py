"""Boundaries with history against brute force, and predicted ratings, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geopulse.operators import history, prediction, spatial
from geopulse.sources.tables import read_table

START = dt.datetime(2024, 3, 1)
MESSAGE = "value binary, partition int, offset bigint, timestamp timestamp"
VERSION = "version_id bigint, name string, priority int, valid_from timestamp, geojson string"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def made_up_rows():
    """Versions as ``(id, name, priority, minute, box or None)`` and messages as ``(minute, city, longitude, latitude)``."""
    draw, versions = random.Random(6), []
    for k in range(24):
        x, y = draw.randrange(6), draw.randrange(6)
        box = None if k % 7 == 3 else (x, y, x + draw.randrange(1, 5), y + draw.randrange(1, 5))
        versions.append((k, draw.choice("ABCDEa"), draw.randrange(3), draw.randrange(0, 12), box))
    versions += [(24, "A", 1, 4, (0, 0, 9, 9)), (25, "A", 1, 4, None), (26, "A", 1, 9, (0, 0, 3, 3)), (27, "A", 1, 9, (0, 0, 3, 3))]
    messages = [(draw.randrange(-2, 16), draw.choice(["A", "B", "C", "D", "E", "a", "Unknown", None]),
                 str(draw.randrange(20) / 2) if k % 9 else "east", str(draw.randrange(20) / 2)) for k in range(900)]
    return versions, messages


def tag(versions, minute, x, y):
    held = {}
    for version in sorted(versions, key=lambda v: (v[3], v[0])):
        if version[3] <= minute:
            held[version[1]] = version
    found = [(v[2], v[1]) for v in held.values() if v[4] and v[4][0] <= x <= v[4][2] and v[4][1] <= y <= v[4][3]]
    return min(found)[1] if found else "Unknown"


def tables(spark, versions, messages):
    def polygon(b):
        return json.dumps({"type": "Polygon", "coordinates": [[[b[0], b[1]], [b[2], b[1]], [b[2], b[3]], [b[0], b[3]]]]}) if b else None

    table = spark.createDataFrame([(k, name, p, at(m), polygon(b)) for k, name, p, m, b in versions], VERSION)
    raw = spark.createDataFrame([(json.dumps({"city": city, "longitude": x, "latitude": y}).encode(), 0, k, at(m))
                                 for k, (m, city, x, y) in enumerate(messages)], MESSAGE)
    return table, raw, spatial.build_region_index(history.region_versions(table))


def test_causes_of_drift_equal_brute_force(spark):
    versions, messages = made_up_rows()
    table, raw, index = tables(spark, versions, messages)
    starts, wanted = sorted({v[3] for v in versions}), Counter()
    for minute, city, x, y in messages:
        if x == "east":
            continue
        right, current = (tag(versions, m, float(x), float(y)) for m in (minute, starts[-1]))
        if city == right == current:
            continue
        before = {tag(versions, m, float(x), float(y)) for m in starts if m < minute}
        wanted[city, right, current, "boundary changed" if city == right else "outdated boundary" if city in before else "wrong tag"] += 1
    found = history.explain_tag_drift(raw, table, index).collect()
    assert {tuple(r[:4]): r.messages for r in found} == wanted and len({r.cause for r in found}) == 3


def test_without_boundaries_every_place_is_unknown(spark):
    table, raw, index = tables(spark, [(1, "A", 0, 0, None)], [(1, "A", "1.0", "1.0"), (1, "Unknown", "1.0", "1.0")])
    assert [tuple(r) for r in history.explain_tag_drift(raw, table, index).collect()] == [("A", "Unknown", "Unknown", "wrong tag", 1)]
    none = table.limit(0)
    index = spatial.build_region_index(history.region_versions(none))
    assert history.explain_tag_drift(raw, none, index).count() == 1 and history.restate_window_counts(raw, index).count() == 2


def ratings(spark, rows):
    """Messages ``(minute, city, movie, rating)``."""
    return spark.createDataFrame([(json.dumps({"city": c, "movieId": m, "rating": str(r)}).encode(), 0, k, at(t)) for k, (t, c, m, r) in enumerate(rows)], MESSAGE)


def test_alike_ratings_are_predicted_as_they_were(spark):
    draw = random.Random(2)
    own = {f"m{k}": draw.randrange(1, 11) / 2 for k in range(60)}
    early = [(0, draw.choice("ABC"), m, r) for k, (m, r) in enumerate(own.items()) for _ in range(1 if k % 3 else 100)]
    later = [(10, "D", m, 3.0) for m in own] + [(10, "A", "new", 5.0), (10, "Unknown", "m1", 1.0), (10, "A", "new", "5")]
    found = {(r.city, r.movieId): r for r in prediction.predict_city_ratings(prediction.rating_totals(ratings(spark, early + later), at(10))).collect()}
    assert set(found) == {("D", m) for m in own} | {("A", "new")}
    assert all(abs(found["D", m].predicted - r) < 0.25 for m, r in own.items())
    assert (found["A", "new"].ratings, found["A", "new"].actual) == (1, 5.0) and 0.5 <= found["A", "new"].predicted <= 5
    other = prediction.predict_city_ratings(prediction.rating_totals(ratings(spark, early + [(t, c, m, 1.0) for t, c, m, _ in later]), at(10))).collect()
    assert all(r.predicted == pytest.approx(found[r.city, r.movieId].predicted) for r in other)


def test_nothing_earlier_predicts_the_middle_of_the_scale(spark):
    found = prediction.predict_city_ratings(prediction.rating_totals(ratings(spark, [(1, "A", "m", 4.0)]), at(0))).collect()
    assert [tuple(r) for r in found] == [("A", "m", 1, 4.0, 2.75)]


def test_predictions_are_no_worse_than_the_mean(spark, sf001):
    cutoff = dt.datetime(2024, 3, 8)
    totals = prediction.rating_totals(read_table(spark, sf001, "raw_messages"), cutoff).cache()
    mean = totals.agg(F.sum("total") / F.sum("n")).first()[0]
    error = lambda p: F.sqrt(F.avg((F.col("actual") - p) ** 2))
    ours, plain, rows = prediction.predict_city_ratings(totals).agg(error(F.col("predicted")), error(F.lit(mean)), F.count("*")).first()
    assert rows >= 100 and ours <= 1.05 * plain
