"""Tables that the operators share: the documents, intermediate results and size-checked joins."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import geopulse
from geopulse.config import work_dir

# A table joined to whole documents is sent to every executor up to this size, else both sides are shuffled.
BROADCAST_BYTES = 24 << 20

# Stands for a missing document id inside the operators.
NO_ID = -(1 << 63)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(geopulse.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/geopulse", "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(frame: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """The same rows read back from the shared checkpoint folder, so that lost executors cost
    no recomputation and later reads take only the columns they need."""
    path = work_dir(frame.sparkSession, label)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """``id`` and ``version`` with the given columns: rows with one doc_id and different texts
    stay apart, whole repeats of a row share a key."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").alias("version"), *columns)


def doc_id() -> Column:
    """The document id of a key, null where it was missing."""
    return F.nullif(F.col("id"), F.lit(NO_ID)).alias("doc_id")


def size_checked(frame: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Marks a stored table for broadcast if its measured size allows it."""
    total = frame.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(frame) if total <= BROADCAST_BYTES else frame


def with_starts(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Adds ``start``, the sum of ``size`` over all rows before each one in the given order.

    Rows are sorted in ranges; only one total per range passes through the driver.
    """
    spark = rows.sparkSession
    ranged = stored(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    totals = sorted((part, total or 0) for part, total in ranged.groupBy("__range").agg(F.sum(size)).collect())
    before, starts = 0, []
    for part, total in totals:
        starts.append((part, before))
        before += total
    starts = spark.createDataFrame(starts, "__range int, __before long")
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(starts), "__range") \
        .withColumn("start", F.col("__before") + F.coalesce(F.sum(size).over(inside), F.lit(0))).drop("__range", "__before")
