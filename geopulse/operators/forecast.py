"""Forecast of hourly messages per city from the day's shape, robust to single bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.time import ts_literal, utc
from geopulse.operators.decode import decode_ratings
from geopulse.schemas import UNKNOWN

HOURS = 168
BURST = 5  # times the usual messages of a minute
SHAPE_WEIGHT = 200.0  # messages of its own after which a city's daily shape counts as much as everyone's


def forecast_hourly_messages(raw: DataFrame, cutoff: dt.datetime, since: dt.datetime | None = None) -> DataFrame:
    """Messages expected per known city in each of the 168 hours from ``cutoff`` on, next to those that came.

    A city's level is its number of messages over the days since ``since`` (by default, the first
    message of all). The level is spread over the day by the share of each hour of day, which mixes
    the city's own shares with those of all cities, the more its own the more messages it has.
    A minute counts for at most ``BURST`` times what is usual for the city, and one message more, so single bursts shift neither level nor shape. Only messages before ``cutoff`` teach.
    """
    cut = ts_literal(cutoff)
    known = decode_ratings(raw, fields=["city"]).where(F.col("city").isNotNull() & (F.col("city") != UNKNOWN))
    before = known.where(F.col("ingest_timestamp") < cut)
    first = utc(since) if since else before.agg(F.date_format(F.min("ingest_timestamp"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    first = utc(first or cutoff)
    days = max((utc(cutoff) - first).total_seconds() / 86400, 1 / 24)
    minutes = before.groupBy("city", F.date_trunc("minute", "ingest_timestamp").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    # The mean of square roots hardly notices a few large minutes.
    usual = minutes.groupBy("city").agg(F.avg(F.sqrt("n")).alias("root"))
    limit = 1 + BURST * F.col("root") * F.col("root")
    calm = (minutes.join(usual, "city").groupBy("city", F.hour("minute").alias("hour"))
            .agg(F.sum(F.least(F.col("n"), limit)).alias("n")))
    own = calm.groupBy("city").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    everyone = {row.hour: row.n for row in calm.groupBy("hour").agg(F.sum("n").alias("n")).collect()}
    whole = sum(everyone.values()) or 1.0
    shares = F.array(*(F.lit(everyone.get(h, 0.0) / whole) for h in range(24)))
    hours = F.sequence(cut, cut + F.expr(f"INTERVAL {HOURS - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    place = F.hour("hour_start")
    shape = ((F.coalesce(F.try_element_at("by_hour", place), F.lit(0.0)) + SHAPE_WEIGHT * F.get(shares, place)) / (F.col("total") + SHAPE_WEIGHT))
    expected = own.select("city", "total", "by_hour", F.explode(hours).alias("hour_start")).select("city", "hour_start", (F.col("total") / days * shape).alias("forecast"))
    came = (known.where((F.col("ingest_timestamp") >= cut) & (F.col("ingest_timestamp") < cut + F.expr(f"INTERVAL {HOURS} HOURS")))
                 .groupBy("city", F.date_trunc("hour", "ingest_timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("actual")))
    return (expected.join(came, ["city", "hour_start"], "left")
                    .select("city", "hour_start", F.coalesce("actual", F.lit(0).cast("long")).alias("actual"), "forecast"))
