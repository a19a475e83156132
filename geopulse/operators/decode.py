"""Decoding of topic messages and the rules that quarantine untrusted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.checks import (decimal_value, in_lat_range, in_lon_range, iso_time,
                                       sorted_reasons, valid_datetime, valid_rating)
from geopulse.functions.frames import computed_once
from geopulse.functions.json import as_text, json_object
from geopulse.schemas import AGGREGATE_TEXT_SCHEMA, KEY_TIME_FORMAT, RATING_FIELDS, RATING_SCHEMA


def decode_ratings(raw: DataFrame, fields: list[str] | None = None,
                   time_col: str = "timestamp", extra: list[str] | None = None) -> DataFrame:
    """Decode raw topic messages into the declared text fields plus the record time.

    Each value is read as UTF-8 JSON with the six-field string schema: a field is
    its string value, or the JSON text of a number as written. Values that are NULL,
    not exactly one JSON value (text after the object counts) or not an object
    decode to NULL fields; such messages are kept (they are still counted
    downstream). ``fields`` narrows the schema on hot paths so only the needed
    fields are materialised.
    """
    wanted = fields or RATING_FIELDS
    schema = RATING_SCHEMA if fields is None else ", ".join(f"{f} string" for f in wanted)
    # The message position is carried only by the full decode: the generator below
    # stops column pruning, so narrow decodes must not drag unused columns along.
    position = [c for c in ("partition", "offset") if c in raw.columns] if fields is None else []
    keep = position + list(extra or [])
    payload = json_object(as_text("value"), schema, numbers_as_written=True)
    parsed = raw.select(*keep, F.col(time_col).alias("ingest_timestamp"), payload.alias("payload"))
    return computed_once(parsed.select(*keep, "ingest_timestamp", *[F.col(f"payload.{f}").alias(f) for f in wanted]))


def decode_aggregates(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Decode count changelog messages into window bounds, city and a 64-bit count.

    ``ratings_per_minute`` is the JSON integer when it fits 64 bits, else NULL;
    ``window_start_ts`` is the window start read as a zoned ISO-8601 time in UTC.
    """
    text = as_text("value")
    payload = json_object(text, AGGREGATE_TEXT_SCHEMA + ", ratings_per_minute bigint")
    extra = extra or []
    return computed_once(
        messages.select("partition", "offset", F.col("timestamp").alias("ingest_timestamp"),
                        as_text("key").alias("key"), payload.alias("p"), *extra)
                .select("partition", "offset", "ingest_timestamp", "key", *extra,
                        F.col("p.window_start").alias("window_start"),
                        F.col("p.window_end").alias("window_end"),
                        F.col("p.city").alias("city"),
                        F.col("p.ratings_per_minute").alias("ratings_per_minute"))
                .withColumn("window_start_ts", iso_time(F.col("window_start"))))


def window_key(city: Column, window_start: Column) -> Column:
    """Message key of a count or alert: ``city|yyyy-MM-dd HH:mm:ss``; the time alone
    when the city is NULL and the city alone when the time is NULL."""
    return F.concat_ws("|", city, F.date_format(window_start, KEY_TIME_FORMAT))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return json_object(text, "city string").isNotNull()


def coordinate_ok(lon_text: Column, lat_text: Column) -> Column:
    lon, lat = decimal_value(lon_text), decimal_value(lat_text)
    return F.coalesce(in_lon_range(lon) & in_lat_range(lat), F.lit(False))


def raw_message_reasons(raw: DataFrame) -> DataFrame:
    """Every raw message with the sorted list of rules it fails (possibly empty).

    Rules: ``null_value``; ``not_object`` (not JSON or not a JSON object); and for
    objects ``no_city``, ``coordinates`` (missing, not a decimal number or out of
    range), ``rating`` (not a half-star text) and ``datetime`` (not a real
    'yyyy-MM-dd HH:mm:ss' time).
    """
    marked = (raw.withColumn("_obj", is_json_object(as_text("value")))
                 .withColumn("_ts", F.col("timestamp")).withColumn("_value", F.col("value")))
    df = decode_ratings(marked, extra=["_obj", "_ts", "_value"])
    obj = F.col("_obj")
    reasons = sorted_reasons(
        ("null_value", F.col("_value").isNull()),
        ("not_object", F.col("_value").isNotNull() & ~obj),
        ("no_city", obj & F.col("city").isNull()),
        ("coordinates", obj & ~coordinate_ok(F.col("longitude"), F.col("latitude"))),
        ("rating", obj & ~valid_rating(F.col("rating"))),
        ("datetime", obj & ~valid_datetime(F.col("datetime"))),
    )
    return computed_once(df.select("partition", "offset", F.col("_ts").alias("timestamp"),
                                   F.col("_value").alias("value"), reasons.alias("reasons")))


def aggregate_message_reasons(messages: DataFrame) -> DataFrame:
    """Every changelog message with the sorted list of rules it fails (possibly empty).

    Rules: ``null_value``; ``not_object``; for objects ``no_city``, ``bad_count``
    (missing or negative), ``bad_window`` (start unreadable, or end not exactly one
    minute later) and ``key_mismatch`` (key differs from the one the value implies,
    which catches keys written in a local zone).
    """
    dec = decode_aggregates(messages.withColumn("_obj", is_json_object(as_text("value")))
                                    .withColumn("_value", F.col("value")), extra=["_obj", "_value"])
    obj = F.col("_obj")
    end_ts = iso_time(F.col("window_end"))
    start_ts = F.col("window_start_ts")
    bad_window = start_ts.isNull() | end_ts.isNull() | (end_ts != start_ts + F.expr("INTERVAL 1 MINUTE"))
    expected_key = window_key(F.col("city"), start_ts)
    reasons = sorted_reasons(
        ("null_value", F.col("_value").isNull()),
        ("not_object", F.col("_value").isNotNull() & ~obj),
        ("no_city", obj & F.col("city").isNull()),
        ("bad_count", obj & F.coalesce(F.col("ratings_per_minute") < 0, F.col("ratings_per_minute").isNull())),
        ("bad_window", obj & F.coalesce(bad_window, F.lit(True))),
        ("key_mismatch", obj & start_ts.isNotNull() & (F.col("key") != expected_key)),
    )
    return computed_once(dec.select("partition", "offset", F.col("ingest_timestamp").alias("timestamp"),
                                    reasons.alias("reasons")))
