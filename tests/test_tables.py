"""Stored tables: partition backfills, keyed upserts, landing restarts, retention, topics."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from geopulse.operators import maintenance


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="geopulse-tables-")


def _dated_table(spark, schema, by="date"):
    name = f"checked_{uuid.uuid4().hex[:8]}"
    maintenance.create_dated_table(spark, name, schema, os.path.join(_scratch(), name), by)
    return name


def test_backfill_empties_days_without_rows(spark):
    table = _dated_table(spark, "city string, n bigint, date date")
    days = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    rows = spark.createDataFrame([("X", 7, days[0]), ("X", 8, days[1])], "city string, n bigint, date date")

    def stored():
        return sorted(r.n for r in spark.table(table).collect())

    maintenance.replace_date_partitions(rows.limit(0), table, *days)
    assert stored() == []
    maintenance.replace_date_partitions(rows, table, *days)
    assert stored() == [7, 8]
    maintenance.replace_date_partitions(rows.limit(0), table, days[1], days[1])
    assert stored() == [7]
    maintenance.replace_date_partitions(rows, table, days[1], days[1])
    assert stored() == [7, 8]


def _changelog(spark, rows):
    # Made-up changelog messages: (key, value or None, partition, offset, seconds after t0).
    t0 = dt.datetime(2024, 1, 1)
    data = [(k.encode(), None if v is None else json.dumps(v).encode(), "aggregates", p, o,
             t0 + dt.timedelta(seconds=s), 0) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_retention_drops_expired_days_from_the_table(spark):
    path = os.path.join(_scratch(), "landed")
    rows = [("k", "v", 0, i, dt.datetime(2024, 2, 1) + dt.timedelta(days=i), dt.datetime(2024, 3, 20))
            for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, timestamp timestamp, "
                                     "synced_at timestamp").withColumn("date", F.to_date("timestamp"))
    df.write.partitionBy("date").option("path", path).saveAsTable("retention_check")
    spark.sql("CREATE TABLE managed_check (x int, date date) USING parquet PARTITIONED BY (date)")
    try:
        maintenance.drop_expired_partitions(spark, "managed_check", dt.datetime(2024, 3, 15))
        raise AssertionError("a managed table must be refused")
    except ValueError:
        pass
    spark.sql("DROP TABLE managed_check")
    dropped = maintenance.drop_expired_partitions(spark, "retention_check", dt.datetime(2024, 3, 15))
    kept = [r.date for r in spark.table("retention_check").select("date").distinct().collect()]
    assert dropped and all(d < "2024-02-15" for d in dropped)
    assert min(kept) == dt.date(2024, 2, 16)
    spark.sql("DROP TABLE retention_check")
