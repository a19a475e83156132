"""Batch and stream readers for the pipeline's Parquet tables.

A data folder holds one Parquet file (or folder) per table: ``regions``,
``feed_polls``, ``raw_messages``, ``aggregate_messages`` and ``landed_aggregates``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder, spread over the cluster's task slots.

    A large table arrives in many splits and is read as is. A table stored in
    fewer splits than there are task slots (for example one big row group) would
    leave most slots idle through the CPU-heavy decoding that follows, so it is
    spread with a round-robin repartition; filters and column pruning still reach
    the scan through it.
    """
    return spread(spark.read.parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the task slots when it has fewer partitions than slots.

    Sessions that expose no partition count (Spark Connect) read the table as is.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(slots) if partitions < slots else df


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a data folder as a stream.

    The schema is taken from the table as it stands, and new files matching the
    table's name are picked up as they arrive. A table stored as one Parquet file is
    delivered in one micro-batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed changelog table (key, value, partition, offset, timestamp, ...).

    Written by the landing stage partitioned by ``date``, so filters on ``date`` or
    ``timestamp`` prune whole day folders.
    """
    return spark.read.parquet(path)
