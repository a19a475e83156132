"""Topic health: late records, producer-retry copies, partition statistics,
changelog regressions and replays.

Per-partition order questions ("the largest timestamp at a smaller offset") are
answered without putting a whole topic partition in one task: offsets are cut
into fixed-size chunks, each chunk is scanned in parallel, and a small per-chunk
summary carries the running maximum across chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.checks import iso_time
from geopulse.functions.json import as_text
from geopulse.functions.time import seconds_between
from geopulse.operators.decode import decode_aggregates

OFFSET_CHUNK = 1 << 18
WATERMARK_SECONDS = 600
SWEEP_MINUTES = [1, 2, 5, 10, 20, 30]


def with_max_prior_timestamp(raw: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Add ``max_prior_timestamp``: the largest record time at a smaller offset of the
    same partition (NULL for the first record of a partition)."""
    msgs = raw.select("partition", "offset", "timestamp").withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    summary = msgs.groupBy("partition", "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
    before = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("partition", "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy("partition", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = msgs.withColumn("_prior", F.max("timestamp").over(inside))
    return (scanned.join(carry, ["partition", "_chunk"], "left")
                   .withColumn("max_prior_timestamp", F.greatest("_prior", "_carry"))
                   .drop("_chunk", "_prior", "_carry"))


def late_rows_report(raw: DataFrame, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Records a watermark of ``watermark_seconds`` would treat as late: more than that
    older than a record already seen at a smaller offset of their partition."""
    prior = with_max_prior_timestamp(raw)
    lateness = seconds_between(F.col("max_prior_timestamp"), F.col("timestamp"))
    return (prior.withColumn("lateness_seconds", lateness)
                 .where(F.col("lateness_seconds") > F.lit(watermark_seconds))
                 .select("partition", "offset", "timestamp", "max_prior_timestamp", "lateness_seconds"))


def watermark_delay_sweep(raw: DataFrame, minutes: list[int] | None = None) -> DataFrame:
    """How many records each candidate watermark delay would treat as late.

    One pass computes every delay's count at once; the result has one row per delay.
    """
    minutes = minutes or SWEEP_MINUTES
    lateness = seconds_between(F.col("max_prior_timestamp"), F.col("timestamp"))
    prior = with_max_prior_timestamp(raw).select(lateness.alias("lateness"))
    counts = prior.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count(F.when(F.col("lateness") > F.lit(m * 60), 1)).alias(f"d{m}") for m in minutes])
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("delay_minutes"), F.col(f"d{m}").alias("late_records"))
                                  for m in minutes]))
    return (counts.select("total", stacked.alias("s"))
                  .select("s.delay_minutes", "s.late_records",
                          (F.col("s.late_records") / F.col("total")).alias("late_share")))


def retry_copy_groups(raw: DataFrame) -> DataFrame:
    """Per (partition, value bytes, timestamp) with a non-NULL value: the lowest offset
    and the number of records. Copies of one record are combined inside each task."""
    return (raw.where(F.col("value").isNotNull())
               .groupBy("partition", "value", "timestamp")
               .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")))


def dedup_raw_messages(raw: DataFrame) -> DataFrame:
    """The raw topic without producer-retry copies: records repeating an earlier
    record's value bytes and time in the same partition are dropped; NULL values are
    never copies. The kept record of each group is the one with the lowest offset."""
    kept = retry_copy_groups(raw).select("partition", "offset", "timestamp", as_text("value").alias("value"))
    nulls = raw.where(F.col("value").isNull()).select("partition", "offset", "timestamp",
                                                      F.lit(None).cast("string").alias("value"))
    return kept.unionByName(nulls)


def raw_partition_stats(raw: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and gaps, time range, retry copies,
    late records and NULL values."""
    base = raw.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    retries = retry_copy_groups(raw).groupBy("partition").agg(F.sum(F.col("copies") - 1).alias("retry_copies"))
    late = late_rows_report(raw).groupBy("partition").agg(F.count(F.lit(1)).alias("late_records"))
    return (base.join(retries, "partition", "left").join(late, "partition", "left")
                .select("partition", "records", "min_offset", "max_offset",
                        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                        "min_timestamp", "max_timestamp",
                        F.coalesce("retry_copies", F.lit(0)).cast("long").alias("retry_copies"),
                        F.coalesce("late_records", F.lit(0)).cast("long").alias("late_records"),
                        "null_values"))


def changelog_regressions(messages: DataFrame) -> DataFrame:
    """Changelog messages whose running count falls below an earlier count of the same
    city and window (publication order: record time, partition, offset).

    The scan runs per (city, window); a window's changelog is bounded by the number
    of triggers during its lifetime, so no group grows with the data volume.
    """
    dec = decode_aggregates(messages).where(
        F.col("city").isNotNull() & F.col("window_start").isNotNull() & F.col("ratings_per_minute").isNotNull())
    w = (Window.partitionBy("city", "window_start").orderBy("ingest_timestamp", "partition", "offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (dec.withColumn("prior_max", F.max("ratings_per_minute").over(w))
               .where(F.col("ratings_per_minute") < F.col("prior_max"))
               .select("partition", "offset", F.col("ingest_timestamp").alias("timestamp"), "city", "window_start",
                       "ratings_per_minute", "prior_max"))


def replayed_changelog_messages(messages: DataFrame) -> DataFrame:
    """Messages republished after a restart: equal key and value bytes to an earlier one.

    The earliest message of each (key, value) is found with a combinable ``min``
    and joined back; adaptive execution splits a heavily repeated group.
    """
    msgs = messages.where(F.col("value").isNotNull()).select("key", "value", "partition", "offset", "timestamp")
    first = (msgs.groupBy("key", "value")
                 .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f"), F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1))
    joined = msgs.join(first, ["key", "value"])
    is_first = ((F.col("timestamp") == F.col("f.timestamp")) & (F.col("partition") == F.col("f.partition"))
                & (F.col("offset") == F.col("f.offset")))
    return joined.where(~is_first).select("partition", "offset", "timestamp",
                                          F.col("f.partition").alias("first_partition"),
                                          F.col("f.offset").alias("first_offset"),
                                          F.col("f.timestamp").alias("first_timestamp"))


def late_window_updates(messages: DataFrame) -> DataFrame:
    """Per city and UTC day: changelog updates, those published after their window
    ended, and the longest such delay."""
    dec = decode_aggregates(messages).withColumn("_end", iso_time(F.col("window_end")))
    rows = dec.where(F.col("city").isNotNull() & F.col("_end").isNotNull())
    delay = seconds_between(F.col("ingest_timestamp"), F.col("_end"))
    late = F.col("ingest_timestamp") > F.col("_end")
    return (rows.groupBy("city", F.to_date("ingest_timestamp").alias("date"))
                .agg(F.count(F.lit(1)).alias("updates"), F.count(F.when(late, 1)).alias("late_updates"),
                     F.max(F.when(late, delay)).alias("max_delay_seconds")))
