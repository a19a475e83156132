"""Threshold alerts on the per-minute count changelog.

The changelog holds running totals, many per (city, window). An alert is raised
once per known city and window, carrying the *first* count seen above the
threshold; later and replayed messages of the same key never alert again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.checks import iso_time
from geopulse.functions.time import seconds_between
from geopulse.operators.decode import decode_aggregates, decode_ratings, window_key
from geopulse.schemas import ALERT_THRESHOLD, UNKNOWN, WATERMARK


def over_threshold(df: DataFrame, metric: str = "ratings_per_minute", key: str = "city",
                   threshold: int = ALERT_THRESHOLD, exclude: tuple[str, ...] = (UNKNOWN,)) -> DataFrame:
    """Rows whose metric is strictly above ``threshold`` for a known key.

    A NULL key never qualifies, and excluded keys are compared exactly.
    """
    cond = (F.col(metric) > F.lit(threshold)) & F.col(key).isNotNull()
    if exclude:
        cond = cond & ~F.col(key).isin(*exclude)
    return df.where(cond)


def alert_record(window_start: Column, window_end: Column, city: Column, count: Column,
                 window_start_ts: Column) -> tuple[Column, Column]:
    """Key and JSON value of an alert: window texts as given, key time in UTC."""
    key = window_key(city, window_start_ts)
    value = F.to_json(F.struct(window_start.alias("window_start"), window_end.alias("window_end"),
                               city.alias("city"), count.alias("ratings_per_minute")))
    return key, value


def threshold_alerts(messages: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """One alert per known city and window: the first qualifying changelog message.

    "First" is the earliest record time, then the lower count, partition and
    offset. It is chosen with ``min_by``, which Spark combines inside each task
    before the shuffle, so a key repeated many times never lands whole in one task.
    """
    qualifying = over_threshold(decode_aggregates(messages), threshold=threshold).select(
        "city", "window_start", "window_end", "ratings_per_minute", "ingest_timestamp", "window_start_ts",
        "partition", "offset")
    first = first_per_key(qualifying, ["city", "window_start"], "ingest_timestamp",
                          order_by=["ratings_per_minute", "partition", "offset"])
    key, value = alert_record(F.col("window_start"), F.col("window_end"), F.col("city"),
                              F.col("ratings_per_minute"), F.col("window_start_ts"))
    return first.select("city", "window_start", "window_end", "ratings_per_minute",
                        F.col("ingest_timestamp").alias("alert_time"), key.alias("key"), value.alias("value"))


def first_per_key(df: DataFrame, keys: list[str], time_col: str, watermark: str | None = None,
                  order_by: list[str] | None = None) -> DataFrame:
    """The first row per key.

    On a stream: ``dropDuplicatesWithinWatermark`` on ``keys`` with a watermark on
    ``time_col``, so state expires and a key may reappear after the watermark has
    passed its first row's time plus the delay; which row of one micro-batch wins
    is not fixed. On a table: the row smallest by ``time_col`` then ``order_by``,
    chosen with a combinable ``min_by`` (no expiry).
    """
    if df.isStreaming:
        return df.withWatermark(time_col, watermark or "10 minutes").dropDuplicatesWithinWatermark(keys)
    order = F.struct(time_col, *(order_by or []))
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def alerts_with_final_counts(messages: DataFrame) -> DataFrame:
    """Each alert next to the largest count its window reached (replays included)."""
    alerts = threshold_alerts(messages)
    finals = (decode_aggregates(messages)
              .where(F.col("city").isNotNull() & F.col("window_start").isNotNull())
              .groupBy("city", "window_start").agg(F.max("ratings_per_minute").alias("final_count")))
    return (alerts.join(finals, ["city", "window_start"], "left")
                  .select("city", "window_start", F.col("ratings_per_minute").alias("alert_count"),
                          "final_count", (F.col("final_count") - F.col("ratings_per_minute")).alias("difference")))


def alert_summary_daily(messages: DataFrame) -> DataFrame:
    """Alerts per city and UTC day of the alert, with the largest alerting count."""
    return (threshold_alerts(messages)
            .groupBy("city", F.to_date("alert_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("ratings_per_minute").alias("max_alert_count")))


def alert_latency(messages: DataFrame) -> DataFrame:
    """Seconds from a window's start to its alert, for windows whose start reads."""
    start = F.col("window_start_ts")
    with_ts = threshold_alerts(messages).withColumn("window_start_ts", iso_time(F.col("window_start")))
    return (with_ts.where(start.isNotNull())
                   .select("city", "window_start", "alert_time",
                           ((F.unix_micros("alert_time") - F.unix_micros(start)) / F.lit(1e6))
                           .alias("latency_seconds")))


def alert_flapping(messages: DataFrame, delay: str = WATERMARK, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Windows that would alert more than once, as their deduplication state expires in between.

    An alert keeps its window silent for twice ``delay`` (watermark lag and expiry); the
    next qualifying message after that alerts again. Returns for each such window its number
    of ``alerts``, the first and last one, and ``needed_delay_seconds``, the smallest delay
    with a single alert.

    Most windows end with a comparison of their first and last message. For the others, each
    message time finds the alert that would follow it in its own stretch of time and the next,
    so that a busy window is spread over many tasks. The alerts that really happen are then
    followed from the first one on in steps of one, two, four and more.
    """
    wait = F.expr(f"INTERVAL {delay}") * 2
    keys = ["city", "window_start", "no_start"]
    times = (over_threshold(decode_aggregates(messages), threshold=threshold)
             .select("city", F.col("window_start").isNull().alias("no_start"), F.coalesce("window_start", F.lit("")).alias("window_start"),
                     F.col("ingest_timestamp").alias("at")).distinct())
    spans = times.groupBy(*keys).agg(F.min("at").alias("first_alert"), F.max("at").alias("latest")).where(F.col("latest") > F.col("first_alert") + wait)
    spans = spans.checkpoint()
    following = next_after(times.join(spans.select(*keys), keys, "left_semi"), keys, "at", wait).checkpoint()
    alerts = spans.select(*keys, F.col("first_alert").alias("at"))
    while True:
        more = alerts.join(following, [*keys, "at"]).select(*keys, F.col("next").alias("at")).checkpoint()
        if more.isEmpty():
            break
        alerts = alerts.unionByName(more).checkpoint()
        second = following.select(*keys, F.col("at").alias("next"), F.col("next").alias("after"))
        following = following.join(second, [*keys, "next"]).select(*keys, "at", F.col("after").alias("next")).checkpoint()
    counted = alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.max("at").alias("last_alert"))
    return counted.join(spans, keys).select(
        "city", F.when(~F.col("no_start"), F.col("window_start")).alias("window_start"), "alerts", "first_alert", "last_alert",
        (seconds_between(F.col("latest"), F.col("first_alert")) / 2).alias("needed_delay_seconds"))


def next_after(times: DataFrame, keys: list[str], time: str, wait: Column) -> DataFrame:
    """For each time of a key, the first time of that key later than it by more than ``wait`` (``next``).

    Times are cut into stretches. The answer lies in the stretch that ``time + wait`` falls
    into, found by sorting that stretch alone, or is the first time of the next one.
    """
    def stretch(column: Column) -> Column:
        return F.floor(F.unix_micros(column) / F.lit(1 << 30))

    targets = times.select(*keys, F.col(time).alias("t"), F.col(time).alias("target"), F.lit(None).cast("timestamp").alias("source"))
    probes = times.select(*keys, (F.col(time) + wait).alias("t"), F.lit(None).cast("timestamp").alias("target"), F.col(time).alias("source"))
    both = targets.unionByName(probes).withColumn("stretch", stretch(F.col("t"))).withColumn("micros", F.unix_micros("t"))
    later = Window.partitionBy(*keys, "stretch").orderBy("micros").rangeBetween(1, Window.unboundedFollowing)
    found = both.withColumn("near", F.min("target").over(later)).where("source is not null")
    firsts = targets.groupBy(*keys, stretch(F.col("t")).alias("stretch")).agg(F.min("t").alias("first"))
    # Stretches of probes without times of their own take part, so that each finds the next one with times.
    firsts = found.select(*keys, "stretch").distinct().join(firsts, [*keys, "stretch"], "left") \
        .unionByName(firsts.join(found.select(*keys, "stretch"), [*keys, "stretch"], "left_anti"))
    ahead = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.withColumn("far", F.min("first").over(ahead)).select(*keys, "stretch", "far")
    return (found.join(firsts, [*keys, "stretch"]).select(*keys, F.col("source").alias(time), F.coalesce("near", "far").alias("next"))
                 .where("next is not null"))


def explain_alerts(alerts: DataFrame, raw: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """The ratings behind each alert: their number, their movies and the movie with most of them.

    ``alerts`` are rows of :func:`threshold_alerts`, stored, so that they can be counted. Up to
    ``broadcast_rows`` of them go to the messages, of which only matching ones are moved;
    more are joined by city and minute. An alert can start within a minute, so it looks into two.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    start = iso_time(F.col("window_start"))
    known = alerts.select("city", "window_start", F.col("ratings_per_minute").alias("alert_count"), start.alias("start"))
    looked = known.where("start is not null").select(
        "city", "window_start", "start", F.explode(F.array(F.date_trunc("minute", "start"), F.date_trunc("minute", F.col("start") + minute))).alias("minute")).distinct()
    if alerts.count() <= broadcast_rows:
        looked = F.broadcast(looked)
    ratings = decode_ratings(raw, fields=["city", "movieId"]).withColumn("minute", F.date_trunc("minute", "ingest_timestamp"))
    inside = (F.col("ingest_timestamp") >= F.col("start")) & (F.col("ingest_timestamp") < F.col("start") + minute)
    movies = (ratings.join(looked, ["city", "minute"]).where(inside)
              .groupBy("city", "window_start", "movieId").agg(F.count(F.lit(1)).alias("n")))
    named = F.col("movieId").isNotNull()
    found = movies.groupBy("city", "window_start").agg(
        F.sum("n").alias("messages"), F.count("movieId").alias("distinct_movies"),
        F.min_by(F.struct("movieId", "n"), F.when(named, F.struct(-F.col("n"), "movieId"))).alias("top"))
    none = F.lit(0).cast("long")
    return known.join(found, ["city", "window_start"], "left").select(
        "city", "window_start", "alert_count", F.coalesce("messages", none).alias("messages"),
        F.coalesce("distinct_movies", none).alias("distinct_movies"), F.col("top.movieId").alias("top_movie"),
        F.coalesce("top.n", none).alias("top_movie_messages"))
