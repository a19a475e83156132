"""Laws of the jobs and properties of the scalable building blocks, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopulse.functions.checks import decimal_floor_scaled
from geopulse.operators import analytics, graph
from geopulse.sources.tables import read_table


def test_histogram_shares_sum_to_one(spark, odd):
    hist = analytics.rating_histogram_per_city(read_table(spark, odd, "raw_messages"))
    sums = [r[1] for r in hist.groupBy("city").agg(F.sum("share")).collect()]
    assert sums and all(abs(s - 1) < 1e-9 for s in sums)


def _python_sessions(events, gap):
    out = {}
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() >= gap:
                out[(key, start)] = (prev, n)
                start, n = t, 0
            prev = t
            n += 1
        out[(key, start)] = (prev, n)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4000)), min_size=1, max_size=60),
       st.sampled_from([30, 120, 700]))
def test_sessions_equal_a_plain_scan(spark, events, gap):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(k, t0 + dt.timedelta(seconds=s)) for k, s in events]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r.k, r.session_start): (r.last_event, r.events)
           for r in analytics.sessionize(df, "k", "t", gap).collect()}
    assert got == _python_sessions(rows, gap)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{1,22})?", fullmatch=True), min_size=1, max_size=30))
def test_decimal_cells_are_exact(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(decimal_floor_scaled(F.col("t")).alias("c")).collect()]
    assert got == [math.floor(Decimal(t) * 10) for t in texts]


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(60))
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    verts = spark.createDataFrame([(n,) for n in nodes], "id int")
    edges = spark.createDataFrame(pairs, "src int, dst int")
    got = {r.id: r.component for r in graph.connected_components(verts, edges).collect()}
    assert got == want


def test_weekly_sketches_merge_the_days(spark, sf001):
    raw = read_table(spark, sf001, "raw_messages")
    weekly = analytics.weekly_distinct_movies(raw).collect()
    dec = analytics.decode_ratings(raw, fields=["movieId", "city"])
    exact = {(r.city, r.w): r.n for r in dec.groupBy(
        "city", F.to_date(F.date_trunc("week", "ingest_timestamp")).alias("w")).agg(
        F.count_distinct("movieId").alias("n")).collect()}
    for r in weekly:
        true = exact[(r.city, r.week_start)]
        assert abs(r.approx_distinct_movies - true) <= max(2, 0.2 * true)


def test_one_component_for_a_long_path_in_any_order(spark):
    path = [0, *range(199, 0, -1)]
    found = graph.connected_components(spark.createDataFrame([(k,) for k in path], "id long"),
                                       spark.createDataFrame(list(zip(path, path[1:], strict=False)), "src long, dst long"))
    assert {r.component for r in found.collect()} == {0}
