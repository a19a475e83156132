"""Keeping stored tables current: keyed upserts, partition backfills and retention.

Stored tables are external catalog tables, partitioned by day. A change writes the new
rows of the days it touches to a new folder and then points the catalog's partitions at
it. Readers of a day see its old rows or its new ones; a write that fails half-way can
simply be made again, and other days are neither read nor written. Replaced files stay
until the storage's own expiry. One writer at a time may change a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import checkpoint_root
from geopulse.functions.json import as_text
from geopulse.operators.decode import decode_aggregates
from geopulse.operators.serving import first_kept_date
from geopulse.schemas import RETENTION_DAYS

WINDOW_COUNT_COLUMNS = ["key", "city", "window_start", "window_end", "ratings_per_minute", "partition", "offset",
                        "updated_at"]
UPSERT_SCHEMA = ("deleted boolean, key string, city string, window_start string, window_end string, ratings_per_minute bigint, "
                 "partition int, offset bigint, updated_at timestamp, day string")
NO_DAY = "none"  # partition of keys that name no day


def changelog_upserts(messages: DataFrame) -> DataFrame:
    """The last message of every key, in publication order (record time, partition,
    offset), with ``deleted`` set when its value is NULL. A combinable ``max_by``
    keeps only one candidate per key in every task before the shuffle."""
    dec = decode_aggregates(messages.withColumn("_null", F.col("value").isNull()), extra=["_null"])
    row = F.struct(F.col("_null").alias("deleted"), "city", "window_start", "window_end", "ratings_per_minute",
                   "partition", "offset", F.col("ingest_timestamp").alias("updated_at"))
    order = F.struct("ingest_timestamp", "partition", "offset")
    return dec.groupBy("key").agg(F.max_by(row, order).alias("r")).select("key", "r.*")


def merge_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest row of every key of the stored rows and the changes.

    The latest message per key wins (a later replay wins even with a lower count). Deleted
    keys stay as rows marked ``deleted``, so that older messages applied again don't bring
    them back, and applying the same messages again changes nothing.
    """
    row = F.struct(*(c for c in changes.columns if c != "key"))
    order = F.struct("updated_at", "partition", "offset")
    return (changes.unionByName(existing.select(*changes.columns))
                   .groupBy("key").agg(F.max_by(row, order).alias("r")).select("key", "r.*"))


def create_dated_table(spark: SparkSession, table: str, schema: str, path: str, by: str = "date") -> None:
    """Register an empty external table at ``path``, partitioned by the column ``by``; an existing one stays as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}'")


def _partitions(spark: SparkSession, table: str) -> set[str]:
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def replace_partitions(rows: DataFrame, table: str, by: str, days: list[str]) -> None:
    """Make ``rows`` the whole content of the given partitions of an external table.

    A day without rows loses its partition. Only names of days pass through the driver.
    """
    spark = rows.sparkSession
    description = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name IN ('Type', 'Location')")
    about = {row.col_name: row.data_type for row in description.collect()}
    if about["Type"] != "EXTERNAL":
        raise ValueError(f"{table} is not an external table; replacing its partitions would delete their files")
    folder = f"{about['Location']}/run={uuid.uuid4().hex}"
    rows.where(F.col(by).cast("string").isin(days)).write.partitionBy(by).parquet(folder)
    written = {row[0] for row in spark.read.schema(rows.schema).parquet(folder).select(F.col(by).cast("string")).distinct().collect()}
    known = _partitions(spark, table)
    for day in days:
        partition = f"PARTITION ({by} = '{day}')"
        if day not in written:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
        elif day in known:
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}/{by}={day}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{folder}/{by}={day}'")


def upsert_window_counts(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """Merge changelog messages into a keyed table of ``UPSERT_SCHEMA``, partitioned by ``day``;
    returns the table as it is afterwards, without the keys that are deleted.

    The day is part of a key's text, so all messages of a key meet in one partition, a
    deletion without a value among them, and only days with messages are rewritten.
    """
    checkpoint_root(spark)
    day = F.coalesce(F.regexp_extract("key", r"(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}$", 1), F.lit(""))
    day = F.when(day == "", NO_DAY).otherwise(day)
    changes = changelog_upserts(messages).withColumn("day", day).checkpoint()
    days = sorted(row.day for row in changes.select("day").distinct().collect())
    merged = merge_rows(spark.table(table).where(F.col("day").isin(days)), changes)
    replace_partitions(merged, table, "day", days)
    return spark.table(table).where(~F.col("deleted")).select(*WINDOW_COUNT_COLUMNS)


def replace_date_partitions(df: DataFrame, table: str, first: dt.date, last: dt.date) -> None:
    """Replace the days from ``first`` to ``last`` of a table partitioned by ``date``. A day
    without rows in ``df`` is empty afterwards; other days stay as they were."""
    days = [(first + dt.timedelta(days=k)).isoformat() for k in range((last - first).days + 1)]
    replace_partitions(df, table, "date", days)


def drop_expired_partitions(spark: SparkSession, table: str, as_of: dt.datetime,
                            days: int = RETENTION_DAYS, partition_col: str = "date") -> list[str]:
    """Drop the date partitions of catalog table ``table`` that retention has expired.

    The partition list comes from the catalog (one row per day), never from the
    data, and each expired day is removed with ``ALTER TABLE ... DROP PARTITION``.
    Only external tables are accepted, where dropping a partition changes the
    catalog and leaves the files to the storage's own expiry. Returns the dropped
    dates.
    """
    table_type = spark.catalog.getTable(table).tableType
    if table_type != "EXTERNAL":
        raise ValueError(f"{table} is a {table_type} table; retention drops partitions of external tables only")
    first_kept = first_kept_date(as_of, days).isoformat()
    dropped = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        day = spec.get(partition_col)
        if day is not None and day < first_kept:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = '{day}')")
            dropped.append(day)
    return dropped


def landed_rows(messages: DataFrame) -> DataFrame:
    """Changelog messages as landed rows: key and value as text, date of record time."""
    return messages.select(as_text("key").alias("key"), as_text("value").alias("value"), "partition", "offset",
                           "timestamp", F.to_date("timestamp").alias("date"))
