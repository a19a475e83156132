"""Approximate jobs stay inside their stated error bounds (exact values computed here)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from geopulse.functions.checks import rating_time, rating_value
from geopulse.operators import analytics
from geopulse.operators.decode import decode_ratings
from geopulse.sources.tables import read_table


def _rank_ok(values, q, got, slack=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(ranks) <= target + slack * n and max(ranks) >= target - slack * n


def test_distinct_movies_within_bounds(spark, sf001):
    raw = read_table(spark, sf001, "raw_messages")
    exact = {(r.city, r.date): r.n for r in decode_ratings(raw, fields=["movieId", "city"]).groupBy(
        "city", F.to_date("ingest_timestamp").alias("date")).agg(F.count_distinct("movieId").alias("n")).collect()}
    got = {(r.city, r.date): r.approx_distinct_movies for r in analytics.approx_distinct_movies(raw).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= max(2, 0.2 * v) for k, v in exact.items())
    big = [(got[k] - v) / v for k, v in exact.items() if v > 100]
    assert not big or math.sqrt(sum(e * e for e in big) / len(big)) <= 0.05


def test_rating_quantiles_within_rank_bounds(spark, sf001):
    raw = read_table(spark, sf001, "raw_messages")
    values = defaultdict(list)
    for r in decode_ratings(raw, fields=["rating", "city"]).select(
            "city", rating_value(F.col("rating")).alias("v")).where("v is not null").collect():
        values[r.city].append(r.v)
    for r in analytics.approx_rating_quantiles(raw).collect():
        vs = values[r.city]
        assert r.n == len(vs)
        assert all(_rank_ok(vs, q, v) for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99))), r


def test_ingest_lag_within_rank_bounds(spark, sf001):
    raw = read_table(spark, sf001, "raw_messages")
    dec = decode_ratings(raw, fields=["datetime", "city"])
    t = rating_time(F.col("datetime"))
    lags = defaultdict(list)
    for r in dec.where(t.isNotNull()).select(
            "city", ((F.unix_micros("ingest_timestamp") - F.unix_micros(t)) / F.lit(1e6)).alias("lag")).collect():
        lags[r.city].append(r.lag)
    for r in analytics.approx_ingest_lag_percentiles(raw).collect():
        vs = lags[r.city]
        assert r.n == len(vs)
        assert all(_rank_ok(vs, q, v) for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99))), r


def test_top_movies_are_exact(spark, sf001):
    raw = read_table(spark, sf001, "raw_messages")
    per_day = defaultdict(Counter)
    for r in decode_ratings(raw, fields=["movieId"]).where("movieId is not null").select(
            F.to_date("ingest_timestamp").alias("d"), "movieId").collect():
        per_day[r.d][r.movieId] += 1
    got = defaultdict(list)
    for r in analytics.approx_top_movies(raw).collect():
        got[r.date].append((r.rank, r.movieId, r.approx_count))
    for day, counts in per_day.items():
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(got[day]) == [(i + 1, m, c) for i, (m, c) in enumerate(want)]
