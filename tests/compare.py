"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["regions", "feed_polls", "raw_messages", "aggregate_messages", "landed_aggregates"]
JSON_COLUMNS = {"value", "element"}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json_numbers(value):
    """Parsed JSON with integral floats as ints, so 48 and 48.0 compare equal."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [_json_numbers(v) for v in value]
    if isinstance(value, dict):
        return {k: _json_numbers(v) for k, v in value.items()}
    return value


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, str) and column in JSON_COLUMNS:
        try:
            return json.dumps(_json_numbers(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    return value


def normalise(cols: list[str], rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, cols)) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3f}" if isinstance(v, float) else repr(v)) for v in row)


def _close_multisets(got: Counter, want: Counter) -> bool:
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same(spark_df, folder: str, sql: str, limit_report: int = 5) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows
    (floats equal to nine significant digits)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert list(d_cols) == list(s_cols), (d_cols, s_cols)
    got, want = normalise(s_cols, s_rows), normalise(d_cols, d_rows)
    if got != want and not _close_multisets(got, want):
        extra = list((got - want).items())[:limit_report]
        missing = list((want - got).items())[:limit_report]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
