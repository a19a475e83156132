"""Streaming stages: agreement with the batch jobs, scripted micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from geopulse.operators import quality
from geopulse.plans import jobs
from geopulse.sources.tables import read_table
from tests.compare import normalise

NOW = {"availableNow": True}


def _same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    left, right = normalise(a.columns, a.collect()), normalise(b.columns, b.collect())
    assert left == right, (list((left - right).items())[:3], list((right - left).items())[:3])


def test_late_report_agrees_with_sweep(spark, odd):
    raw = read_table(spark, odd, "raw_messages")
    late = quality.late_rows_report(raw).count()
    sweep = {r.delay_minutes: r.late_records for r in quality.watermark_delay_sweep(raw).collect()}
    assert sweep[10] == late
    delays = sorted(sweep)
    assert all(sweep[a] >= sweep[b] for a, b in zip(delays, delays[1:]))


def test_late_report_small_chunks_agree(spark, odd):
    raw = read_table(spark, odd, "raw_messages")
    small = quality.with_max_prior_timestamp(raw, chunk=7)
    big = quality.with_max_prior_timestamp(raw)
    _same(small.select("partition", "offset", "max_prior_timestamp"),
          big.select("partition", "offset", "max_prior_timestamp"))


# Scripted micro-batches: one Parquet file per batch, each run with availableNow on
# one checkpoint. Keys and times below are made up for the test.

RAW_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
T0 = dt.datetime(2024, 1, 1)


def _raw_rows(rows, start_offset):
    out = []
    for i, (city, t) in enumerate(rows):
        out.append((None, json.dumps({"movieId": "1", "rating": "3.0", "city": city}).encode(), "raw", 0,
                    start_offset + i, t, 0))
    return out
