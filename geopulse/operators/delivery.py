"""Counting messages that a topic delivers more than once.

A broker may deliver a retried message again, and its own record time says when that was,
not when the rating came. So the publisher puts the message's identity and time in headers,
beside the value. Deliveries are landed as they come; counts are taken from the landed
table by identity, so neither their order nor batches and restarts change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions.json import as_text, json_object
from geopulse.sources.topics import publish_batch

IDENTITY, SENT_AT = "message-id", "sent-at"


def identity_headers(identity: Column, sent_at: Column) -> Column:
    """Headers that carry a message's identity (text) and its time (microseconds since 1970)."""
    pairs = {IDENTITY: identity, SENT_AT: F.unix_micros(sent_at)}
    return F.array(*(F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")) for name, value in pairs.items()))


def publish_identified_stage(messages: DataFrame, transport, checkpoint: str, topic: str, identity: Column, sent_at: Column,
                             trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of rows with a ``value`` as messages that carry their identity and time."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, transport, topic, batch_id, key=None, value=F.col("value"), headers=identity_headers(identity, sent_at))

    writer = messages.writeStream.option("checkpointLocation", checkpoint).queryName("publish_identified").foreachBatch(publish)
    return (writer.trigger(**trigger) if trigger else writer).start()


def deliveries(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent_at`` and ``city`` of every delivery, from a topic read with its headers."""
    named = F.map_from_entries("headers")
    sent = F.timestamp_micros(F.try_element_at(named, F.lit(SENT_AT)).cast("string").cast("long"))
    return messages.select(F.try_element_at(named, F.lit(IDENTITY)).cast("string").alias("message_id"), sent.alias("sent_at"),
                           json_object(as_text("value"), "city string")["city"].alias("city"))


def land_deliveries_stage(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each delivery once to a table partitioned by the date it was sent; the file sink's log covers restarts."""
    rows = deliveries(messages).withColumn("date", F.to_date("sent_at"))
    writer = (rows.writeStream.option("checkpointLocation", checkpoint).option("path", path).queryName("land_deliveries")
              .format("parquet").partitionBy("date"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def count_once(landed: DataFrame) -> DataFrame:
    """Messages per city and minute of their own time, each counted once, next to all their deliveries."""
    messages = landed.groupBy("message_id", "sent_at", "city").agg(F.count(F.lit(1)).alias("times"))
    return messages.groupBy("city", F.date_trunc("minute", "sent_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("ratings_per_minute"), F.sum("times").alias("deliveries"))
