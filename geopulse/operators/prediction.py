"""How a movie will be rated in a city that has not rated it yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.checks import rating_value
from geopulse.functions.time import ts_literal
from geopulse.operators.decode import decode_ratings
from geopulse.schemas import UNKNOWN

LOWEST, HIGHEST = 0.5, 5.0


def rating_totals(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Number, sum and sum of squares of each known city's valid ratings of a movie before ``cutoff``, and number and sum from it on."""
    rated = (decode_ratings(raw, fields=["city", "movieId", "rating"])
             .select("city", "movieId", rating_value(F.col("rating")).alias("r"), (F.col("ingest_timestamp") < ts_literal(cutoff)).alias("early"))
             .where(F.col("r").isNotNull() & F.col("movieId").isNotNull() & F.col("city").isNotNull() & (F.col("city") != UNKNOWN)))

    def total(value: Column, early: bool) -> Column:
        return F.sum(F.when(F.col("early") == early, value).otherwise(0.0))

    return rated.groupBy("city", "movieId").agg(
        F.count(F.when(F.col("early"), 1)).alias("n"), total(F.col("r"), True).alias("total"), total(F.col("r") * F.col("r"), True).alias("squares"),
        F.count(F.when(~F.col("early"), 1)).alias("later"), total(F.col("r"), False).alias("later_total"))


def _spread(groups: DataFrame) -> tuple[float | None, float, float]:
    """Mean of all values, variance within groups and variance between them, from ``n``, ``total`` and ``squares`` of each."""
    own = F.col("total") * F.col("total") / F.col("n")
    k, n, total, squares, sizes, owns = groups.agg(F.count(F.lit(1)), F.sum("n"), F.sum("total"), F.sum("squares"), F.sum(F.col("n").cast("double") * F.col("n")), F.sum(own)).first()
    if not n:
        return None, 0.0, 0.0
    mean = total / n
    within = max(0.0, (squares - owns) / (n - k) if n > k else squares / n - mean * mean)
    between = ((owns - n * mean * mean) / (k - 1) - within) / ((n - sizes / n) / (k - 1)) if k > 1 else 0.0
    return mean, within, max(0.0, between)


def _weight(within: float, between: float) -> Column:
    """How far a group's own mean counts: the more, the more values it has and the more groups differ."""
    return F.col("n") * between / (F.col("n") * between + within) if between else F.lit(0.0)


def predict_city_ratings(totals: DataFrame) -> DataFrame:
    """Actual and expected mean rating of every movie that a city rated only from the cutoff on.

    A movie's level lies between the mean of all earlier ratings and its own mean, by how much
    movies differ against how much ratings of one movie do. What cities give above or below the
    levels of the movies they rated is weighed in the same way and added. Movies never rated
    before start from the overall mean. ``totals`` comes from :func:`rating_totals`; it is read
    several times, so it should be stored.
    """
    early = totals.where("n > 0").select("city", "movieId", "n", "total", "squares")
    movies = early.groupBy("movieId").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    mean, within, between = _spread(movies)
    mean = (LOWEST + HIGHEST) / 2 if mean is None else mean
    levels = movies.select("movieId", (mean + _weight(within, between) * (F.col("total") / F.col("n") - mean)).alias("level"))
    above = early.join(levels, "movieId").select(
        "city", "n", (F.col("total") - F.col("n") * F.col("level")).alias("total"),
        (F.col("squares") - 2 * F.col("level") * F.col("total") + F.col("n") * F.col("level") * F.col("level")).alias("squares"))
    cities = above.groupBy("city").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    _, within, between = _spread(cities)
    habits = cities.select("city", (_weight(within, between) * F.col("total") / F.col("n")).alias("habit"))
    expected = F.coalesce("level", F.lit(mean)) + F.coalesce("habit", F.lit(0.0))
    return (totals.where("n = 0 and later > 0").join(levels, "movieId", "left").join(habits, "city", "left")
                  .select("city", "movieId", F.col("later").alias("ratings"), (F.col("later_total") / F.col("later")).alias("actual"),
                          F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), expected)).alias("predicted")))
