"""Reports over the raw rating topic: counts by time and city, distributions,
top-k lists, rollups, trends, gap-filled series, sessions and sketches.

Every report first reduces messages with a combinable aggregate (counts, sums,
sketches), so skew in a city or a minute is absorbed before any shuffle. Window
functions only run on those reduced rows, whose number grows with the time span
covered, not with the number of messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.checks import rating_time, rating_value, valid_rating
from geopulse.functions.time import seconds_between, ts_literal, utc
from geopulse.operators.counts import minute_counts, windowed_count
from geopulse.operators.decode import decode_ratings
from geopulse.schemas import UNKNOWN


def _known(col: str = "city") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(UNKNOWN))


def _count() -> Column:
    return F.count(F.lit(1))


def event_time_counts(raw: DataFrame) -> DataFrame:
    """Ratings per city and minute of the payload's own rating time (not record time)."""
    dec = decode_ratings(raw, fields=["datetime", "city"])
    t = rating_time(F.col("datetime"))
    return (dec.where(t.isNotNull())
               .groupBy("city", F.date_trunc("minute", t).alias("window_start"))
               .agg(_count().alias("ratings_per_minute")))


def hourly_city_counts(raw: DataFrame) -> DataFrame:
    """Messages and distinct movies per city and hour of record time."""
    dec = decode_ratings(raw, fields=["movieId", "city"])
    return (dec.groupBy("city", F.date_trunc("hour", "ingest_timestamp").alias("hour_start"))
               .agg(_count().alias("messages"), F.count_distinct("movieId").alias("distinct_movies")))


def sliding_window_counts(raw: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Messages per city in windows of ``size`` sliding by ``slide`` (record time).

    ``size`` is a multiple of ``slide``: messages are counted once per step of
    ``slide``, and each window adds up the steps it covers.
    """
    steps = windowed_count(decode_ratings(raw, fields=["city"]), "ingest_timestamp", ["city"], size=slide, out="n")
    return (steps.groupBy("city", F.window("window_start", size, slide).alias("w")).agg(F.sum("n").alias("ratings"))
                 .select("city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ratings"))


def daily_city_stats(raw: DataFrame) -> DataFrame:
    """Per city and UTC day: messages, distinct movies, valid ratings and their mean."""
    dec = decode_ratings(raw, fields=["movieId", "rating", "city"])
    value = rating_value(F.col("rating"))
    return (dec.groupBy("city", F.to_date("ingest_timestamp").alias("date"))
               .agg(_count().alias("messages"), F.count_distinct("movieId").alias("distinct_movies"),
                    F.count(value).alias("valid_ratings"), F.avg(value).alias("mean_rating")))


def rating_histogram_per_city(raw: DataFrame) -> DataFrame:
    """Distribution of valid rating values per city, with each value's share."""
    dec = decode_ratings(raw, fields=["rating", "city"]).where(valid_rating(F.col("rating")))
    counts = dec.groupBy("city", F.col("rating").cast("double").alias("rating")).agg(_count().alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("city"))
    return counts.select("city", "rating", "messages", (F.col("messages") / total).alias("share"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, with ``rank`` 1..n.

    Planned with a window group limit: each task keeps only its top ``n`` rows per
    group before the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_movies_per_city(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most rated movies of every known city (ties by movie id text)."""
    dec = decode_ratings(raw, fields=["movieId", "city"]).where(_known() & F.col("movieId").isNotNull())
    counts = dec.groupBy("city", "movieId").agg(_count().alias("messages"))
    return (top_n_per_group(counts, ["city"], [F.col("messages").desc(), F.col("movieId").asc()], n)
            .select("city", "rank", "movieId", "messages"))


def top_cities_per_hour(raw: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest known cities of every hour (ties by city text)."""
    hourly = hourly_city_counts(raw).where(_known())
    return (top_n_per_group(hourly, ["hour_start"], [F.col("messages").desc(), F.col("city").asc()], n)
            .select("hour_start", "rank", "city", "messages"))


def busiest_windows(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (known city, minute) windows of the whole history.

    A global top-k: Spark keeps the top ``n`` per task and merges them, never
    sorting the whole table.
    """
    counts = minute_counts(raw).where(_known())
    order = [F.col("ratings_per_minute").desc(), F.col("window_start").asc(), F.col("city").asc()]
    top = counts.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
               .select("rank", "city", "window_start", "ratings_per_minute"))


def unknown_share_hourly(raw: DataFrame) -> DataFrame:
    """Per hour of record time: messages, untagged (``Unknown``) and city-less ones."""
    dec = decode_ratings(raw, fields=["city"])
    agg = (dec.groupBy(F.date_trunc("hour", "ingest_timestamp").alias("hour_start"))
              .agg(_count().alias("messages"),
                   F.count(F.when(F.col("city") == F.lit(UNKNOWN), 1)).alias("unknown"),
                   F.count(F.when(F.col("city").isNull(), 1)).alias("missing_city")))
    return agg.withColumn("unknown_share", F.col("unknown") / F.col("messages"))


def count_rollup(raw: DataFrame) -> DataFrame:
    """Message counts by (city, date, hour) with subtotals per (city, date), per city and
    overall. Messages are counted per hour first, so that grouping sets multiply only those counts."""
    dec = decode_ratings(raw, fields=["city"]).select(
        "city", F.to_date("ingest_timestamp").alias("date"), F.hour("ingest_timestamp").alias("hour"))
    hourly = dec.groupBy("city", "date", "hour").agg(_count().alias("n"))
    rolled = hourly.rollup("city", "date", "hour").agg(F.sum("n").alias("messages"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "hour").when(F.col("_g") == 1, "day")
              .when(F.col("_g") == 3, "city").otherwise("all"))
    return rolled.select(level.alias("level"), "city", "date", F.col("hour").cast("int").alias("hour"), "messages")


def weekly_city_trend(raw: DataFrame) -> DataFrame:
    """Weekly messages per city (weeks from Monday 00:00 UTC) against the previous week."""
    dec = decode_ratings(raw, fields=["city"])
    weekly = (dec.groupBy("city", F.to_date(F.date_trunc("week", "ingest_timestamp")).alias("week_start"))
                 .agg(_count().alias("messages")))
    prev = weekly.select(F.col("city").alias("_pc"), F.date_add("week_start", 7).alias("_pw"),
                         F.col("messages").alias("_pm"))
    joined = weekly.join(prev, F.col("city").eqNullSafe(F.col("_pc")) & (F.col("week_start") == F.col("_pw")), "left")
    previous = F.coalesce(F.col("_pm"), F.lit(0)).cast("long")
    return joined.select("city", "week_start", "messages", previous.alias("previous"),
                         F.when(previous != 0, (F.col("messages") - previous) / previous).alias("change"))


def distinct_movies_per_minute(raw: DataFrame) -> DataFrame:
    """Exact distinct movies next to the message count, per city and minute."""
    dec = decode_ratings(raw, fields=["movieId", "city"])
    return (dec.groupBy("city", F.date_trunc("minute", "ingest_timestamp").alias("window_start"))
               .agg(_count().alias("ratings_per_minute"), F.count_distinct("movieId").alias("distinct_movies")))


def movie_first_last_seen(raw: DataFrame) -> DataFrame:
    """Per movie id text: first and last record time, messages and distinct cities."""
    dec = decode_ratings(raw, fields=["movieId", "city"]).where(F.col("movieId").isNotNull())
    return dec.groupBy("movieId").agg(F.min("ingest_timestamp").alias("first_seen"),
                                      F.max("ingest_timestamp").alias("last_seen"),
                                      _count().alias("messages"), F.count_distinct("city").alias("cities"))


def gap_filled_minute_series(raw: DataFrame, city: str, start, end) -> DataFrame:
    """Per-minute counts of one city over ``[start, end)``, zero for empty minutes.

    The record-time range is a plain predicate, so it reaches the Parquet scan and
    prunes row groups; the minute grid comes from ``range`` and is left-joined.
    """
    spark = raw.sparkSession
    lo, hi = ts_literal(start), ts_literal(end)
    dec = decode_ratings(raw.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)), fields=["city"])
    counts = (dec.where(F.col("city") == F.lit(city))
                 .groupBy(F.date_trunc("minute", "ingest_timestamp").alias("window_start"))
                 .agg(_count().alias("ratings_per_minute")))
    minutes = int((utc(end) - utc(start)).total_seconds() // 60)
    start_us = int((utc(start) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    grid = spark.range(0, max(minutes, 0)).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(60_000_000)).alias("window_start"))
    return (grid.join(counts, "window_start", "left")
                .select("window_start", F.coalesce("ratings_per_minute", F.lit(0)).cast("long")
                        .alias("ratings_per_minute")))


def _minute_index(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(60))


def moving_average_counts(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Trailing average of per-minute counts over ``minutes`` minutes, gaps as zero.

    A range frame over the minute number sums the existing minutes; missing minutes
    add nothing, which is the same as counting them as zero.
    """
    counts = minute_counts(raw).where(_known()).withColumn("_m", _minute_index(F.col("window_start")))
    w = Window.partitionBy("city").orderBy("_m").rangeBetween(-(minutes - 1), 0)
    return counts.select("city", "window_start", "ratings_per_minute",
                         (F.sum("ratings_per_minute").over(w) / F.lit(float(minutes))).alias("moving_avg"))


def count_spikes(raw: DataFrame, minutes: int = 60, sigmas: float = 3.0, floor: int = 5) -> DataFrame:
    """Minutes whose count exceeds the previous ``minutes`` minutes' mean by ``sigmas``
    population standard deviations (missing minutes count as zero) and is at least
    ``floor``."""
    counts = minute_counts(raw).where(_known()).withColumn("_m", _minute_index(F.col("window_start")))
    w = Window.partitionBy("city").orderBy("_m").rangeBetween(-minutes, -1)
    s = F.coalesce(F.sum("ratings_per_minute").over(w), F.lit(0))
    ss = F.coalesce(F.sum(F.col("ratings_per_minute") * F.col("ratings_per_minute")).over(w), F.lit(0))
    stats = counts.select("city", "window_start", "ratings_per_minute", s.alias("_s"), ss.alias("_ss"))
    mean = F.col("_s") / F.lit(float(minutes))
    var = F.greatest(F.col("_ss") / F.lit(float(minutes)) - mean * mean, F.lit(0.0))
    out = stats.select("city", "window_start", "ratings_per_minute", mean.alias("prior_mean"),
                       F.sqrt(var).alias("prior_stddev"))
    return out.where((F.col("ratings_per_minute") > F.col("prior_mean") + F.lit(sigmas) * F.col("prior_stddev"))
                     & (F.col("ratings_per_minute") >= F.lit(floor)))


def cumulative_daily_counts(raw: DataFrame) -> DataFrame:
    """Running total of messages per city within each UTC day, minute by minute."""
    counts = minute_counts(raw)
    w = (Window.partitionBy("city", F.to_date("window_start")).orderBy("window_start")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("city", "window_start", "ratings_per_minute",
                         F.sum("ratings_per_minute").over(w).alias("cumulative"))


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int) -> DataFrame:
    """Session windows per key: runs of events whose gaps are under ``gap_seconds``.

    Events within one stretch of ``gap_seconds`` always share a session, so each
    stretch is first reduced to its first and last event and their number, which
    combines inside every task. Only these summaries are sorted, to join stretches
    whose events continue each other. Returns ``key, session_start, last_event, events``.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(time_col))
    stretches = (events.groupBy(F.col(key).alias("_k"), (micros - F.pmod(micros, gap)).alias("_stretch"))
                       .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), _count().alias("n")))
    in_order = Window.partitionBy("_k").orderBy("_stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = (stretches.withColumn("_new", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
                         .withColumn("_session", F.sum("_new").over(in_order)))
    return (numbered.groupBy("_k", "_session")
                    .agg(F.min("first").alias("session_start"), F.max("last").alias("last_event"),
                         F.sum("n").alias("events"))
                    .select(F.col("_k").alias(key), "session_start", "last_event", "events"))


def activity_bursts(raw: DataFrame, gap_seconds: int = 120, min_messages: int = 20) -> DataFrame:
    """Sessions per known city with gaps under ``gap_seconds`` holding at least
    ``min_messages`` messages; a session ends ``gap_seconds`` after its last message."""
    dec = decode_ratings(raw, fields=["city"]).where(_known())
    sessions = sessionize(dec, "city", "ingest_timestamp", gap_seconds)
    return (sessions.where(F.col("events") >= min_messages)
                    .select("city", "session_start",
                            (F.col("last_event") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                            F.col("events").cast("long").alias("messages")))


def approx_distinct_movies(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct movies per city and UTC day from mergeable HLL sketches.

    With ``lg_config_k = 12`` the relative standard error is about 1.6%. The sketch
    of each (city, day) is also available from :func:`distinct_movie_sketches`, and
    sketches of several days merge with ``hll_union_agg`` without rereading messages.
    """
    return (distinct_movie_sketches(raw, lg_config_k)
            .select("city", "date", F.hll_sketch_estimate("sketch").alias("approx_distinct_movies")))


def distinct_movie_sketches(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One HLL sketch of movie ids per (city, UTC day)."""
    dec = decode_ratings(raw, fields=["movieId", "city"])
    return (dec.groupBy("city", F.to_date("ingest_timestamp").alias("date"))
               .agg(F.hll_sketch_agg("movieId", lg_config_k).alias("sketch")))


def weekly_distinct_movies(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct movies per city and week (from Monday), merged from the
    daily HLL sketches: days combine into weeks without rereading any message."""
    daily = distinct_movie_sketches(raw, lg_config_k)
    weekly = (daily.groupBy("city", F.to_date(F.date_trunc("week", "date")).alias("week_start"))
                   .agg(F.hll_union_agg("sketch").alias("sketch"), F.count(F.lit(1)).alias("days")))
    return weekly.select("city", "week_start", "days",
                         F.hll_sketch_estimate("sketch").alias("approx_distinct_movies"))


def approx_rating_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid ratings per city.

    ``percentile_approx`` keeps a bounded summary per city; its rank error is at
    most ``n / accuracy``.
    """
    dec = decode_ratings(raw, fields=["rating", "city"])
    value = rating_value(F.col("rating"))
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    agg = dec.where(value.isNotNull()).groupBy("city").agg(_count().alias("n"), q.alias("q"))
    return agg.select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_movies(raw: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """About the ``n`` most rated movies per UTC day across all cities.

    A frequent-items sketch per day follows at most ``tracked`` movies, so memory stays
    bounded however many there are. Counts are never too low, and with 10,000 movies
    followed at most 0.1% of the day's messages too high; a day with fewer movies is exact,
    with equal counts in order of the movie id.
    """
    dec = decode_ratings(raw, fields=["movieId"]).where(F.col("movieId").isNotNull())
    top = dec.groupBy(F.to_date("ingest_timestamp").alias("date")).agg(
        F.expr(f"approx_top_k(movieId, {tracked}, {tracked})").alias("top"))
    ranked = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("movieId"))))
    return (top.select("date", F.posexplode(F.slice(ranked, 1, n)).alias("at", "movie"))
               .select("date", (F.col("at") + 1).alias("rank"), "movie.movieId", (-F.col("movie.less")).alias("approx_count")))


def approx_ingest_lag_percentiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per city of record time minus rating time, in seconds."""
    dec = decode_ratings(raw, fields=["datetime", "city"])
    t = rating_time(F.col("datetime"))
    lag = seconds_between(F.col("ingest_timestamp"), t)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = dec.where(t.isNotNull()).groupBy("city").agg(_count().alias("n"), q.alias("q"))
    return agg.select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
