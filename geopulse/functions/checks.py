"""Value checks and parsers used by decoding, validation and analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.schemas import KEY_TIME_FORMAT, VALID_RATINGS

# A decimal number as text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Rating time as the feed writes it.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# ISO-8601 time with seconds, optional fraction and a zone (Z or +hh:mm).
ISO_ZONED_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})$")
MOVIE_ID_PATTERN = r"^[0-9]+$"


def valid_rating(rating: Column) -> Column:
    """True for one of the ten half-star texts '0.5' .. '5.0'."""
    return F.coalesce(rating.isin(VALID_RATINGS), F.lit(False))


def rating_value(rating: Column) -> Column:
    """The rating as a number when its text is valid, else NULL."""
    return F.when(valid_rating(rating), rating.cast("double"))


def rating_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC time; NULL unless it is a real time."""
    return F.when(text.rlike(DATETIME_PATTERN), F.try_to_timestamp(text, F.lit(KEY_TIME_FORMAT)))


def valid_datetime(text: Column) -> Column:
    return F.coalesce(rating_time(text).isNotNull(), F.lit(False))


def valid_movie_id(text: Column) -> Column:
    return F.coalesce(text.rlike(MOVIE_ID_PATTERN), F.lit(False))


def decimal_value(text: Column) -> Column:
    """Text that reads as a plain decimal number, as a double; else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def iso_time(text: Column) -> Column:
    """ISO-8601 text with seconds and a zone, converted to a UTC timestamp; else NULL."""
    return F.when(text.rlike(ISO_ZONED_PATTERN), F.try_to_timestamp(text))


def in_lon_range(lon: Column) -> Column:
    return lon.between(-180.0, 180.0)


def in_lat_range(lat: Column) -> Column:
    return lat.between(-90.0, 90.0)


def sorted_reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the names of failed rules, sorted ascending (empty when all pass)."""
    named = [F.when(failed, F.lit(name)) for name, failed in rules]
    return F.array_sort(F.filter(F.array(*named), lambda x: x.isNotNull()))


def decimal_floor_scaled(text: Column, digits: int = 1) -> Column:
    """``floor(value * 10**digits)`` of a plain decimal text, exactly, as a long.

    Works on the digits themselves (integer part and leading fractional digits),
    so no binary rounding and no wide decimal arithmetic is involved. ``text``
    must match :data:`DECIMAL_PATTERN`.
    """
    negative = text.startswith("-")
    body = F.regexp_replace(text, "^-", "")
    has_point = body.contains(".")
    int_part = F.substring_index(body, ".", 1)
    frac = F.when(has_point, F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    head = F.concat(int_part, F.rpad(frac, digits, "0")).cast("long")
    rest_nonzero = frac.rlike(f"^.{{{digits}}}.*[1-9]")
    return F.when(negative, -head - F.when(rest_nonzero, 1).otherwise(0)).otherwise(head)
