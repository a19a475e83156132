"""Messages against the boundaries of their own time: counts to restate, and why stored cities disagree.

A boundary table with history holds one row per version of a region. Its versions go into the
same index as current boundaries do, each with the time in which it holds, so one join gives
every version that ever covered a message's point. The tag at any moment is then picked from
these few versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.checks import decimal_value
from geopulse.functions.frames import computed_once
from geopulse.operators.counts import encode_window_records
from geopulse.operators.decode import decode_ratings
from geopulse.operators.spatial import RegionIndex, covering
from geopulse.schemas import UNKNOWN


def region_versions(history: DataFrame) -> DataFrame:
    """Boundaries to index, whose ``name`` also says from when until when the version holds.

    A version holds until the next one of the same name, usable or not; of versions with one
    start, the largest id holds. Equal priorities are ordered by name.
    """
    following = F.lead("valid_from").over(Window.partitionBy("name").orderBy("valid_from", "version_id"))
    return history.select(F.struct("name", "valid_from", following.alias("valid_until")).alias("name"),
                          F.struct("priority", "name").alias("priority"), "geojson")


def _first_name(versions: Column) -> Column:
    return F.coalesce(F.get(versions, F.lit(0))["name"], F.lit(UNKNOWN))


def tag_at(versions: Column, at: Column) -> Column:
    """The first region that covered the point at a moment, or ``Unknown``."""
    return _first_name(F.filter(versions, lambda v: (v["valid_from"] <= at) & (v["valid_until"].isNull() | (at < v["valid_until"]))))


def with_versions(raw: DataFrame, index: RegionIndex) -> DataFrame:
    """Every message's ``stored_city``, record time, whether it is ``located`` (both coordinates are
    decimal numbers), and all ``versions`` that cover its point, in order of priority."""
    points = decode_ratings(raw, fields=["longitude", "latitude", "city"]).select(
        F.col("city").alias("stored_city"), "ingest_timestamp",
        decimal_value(F.col("longitude")).alias("longitude"), decimal_value(F.col("latitude")).alias("latitude"))
    joined, hits = covering(points, index)
    return computed_once(joined.select("stored_city", "ingest_timestamp", (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("located"),
                                       F.transform(hits, lambda c: c["name"]).alias("versions")))


def restate_window_counts(raw: DataFrame, index: RegionIndex) -> DataFrame:
    """Per-minute counts that change when messages are tagged with the boundaries valid at their record time.

    Messages without usable coordinates keep their stored city. Each row has the count by stored
    and by new city and the record that corrects the changelog; a count that vanishes has a NULL
    ``value``, which deletes the key.
    """
    tagged = with_versions(raw, index).select(
        "stored_city", F.when(F.col("located"), tag_at(F.col("versions"), F.col("ingest_timestamp"))).otherwise(F.col("stored_city")).alias("new_city"),
        F.date_trunc("minute", "ingest_timestamp").alias("window_start"))
    moved = tagged.groupBy("window_start", "stored_city", "new_city").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("stored_city").alias("city"), F.col("n").alias("old"), none.alias("new")),
                    F.struct(F.col("new_city").alias("city"), none.alias("old"), F.col("n").alias("new")))
    counts = (moved.select("window_start", F.inline(sides)).groupBy("city", "window_start")
                   .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count")).where("old_count != new_count"))
    records = encode_window_records(counts.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE")), "new_count")
    return records.select("city", "window_start", "old_count", "new_count", "key", F.when(F.col("new_count") > 0, F.col("value")).alias("value"))


def explain_tag_drift(raw: DataFrame, history: DataFrame, index: RegionIndex) -> DataFrame:
    """Why located messages' stored cities disagree with the boundaries, and how many do.

    ``right_city`` is the tag at the record time, ``current_city`` that by the latest boundaries.
    The cause is ``boundary changed`` where the stored city was right, ``outdated boundary`` where
    it had been right at the start of some earlier version, else ``wrong tag``.
    """
    stored, versions, at = F.col("stored_city"), F.col("versions"), F.col("ingest_timestamp")
    # A point's tag changes only where a version that covers it starts or ends; before all of
    # these it is the tag at the start of the whole history.
    earliest = history.agg(F.unix_micros(F.min("valid_from"))).first()[0]
    changes = F.flatten(F.transform(versions, lambda v: F.array(v["valid_from"], v["valid_until"])))
    times = F.filter(F.array_append(changes, F.timestamp_micros(F.lit(earliest).cast("long"))), lambda t: t < at)
    tagged = computed_once(with_versions(raw, index).where("located").select(
        "stored_city", tag_at(versions, at).alias("right_city"), _first_name(F.filter(versions, lambda v: v["valid_until"].isNull())).alias("current_city"),
        F.coalesce(F.array_contains(F.transform(times, lambda t: tag_at(versions, t)), stored), F.lit(False)).alias("was_right")))
    right = stored.eqNullSafe(F.col("right_city"))
    cause = F.when(right, "boundary changed").when(F.col("was_right"), "outdated boundary").otherwise("wrong tag")
    return (tagged.where(~(right & stored.eqNullSafe(F.col("current_city"))))
                  .groupBy("stored_city", "right_city", "current_city", cause.alias("cause")).agg(F.count(F.lit(1)).alias("messages")))
