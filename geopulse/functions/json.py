"""JSON helpers: Column -> Column, all evaluated by Spark's built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTAINER = "OBJECT|ARRAY"

# A whole JSON string, or a whole JSON number between separators.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = (r"(?<=[\s:,\[])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[\s,}\]])")
_MARK, _OTHER_CONTROL = "\x01", "\x02"
_END_FIELD = "text_ends_here"


def as_text(col: Column | str) -> Column:
    """Message bytes read as UTF-8 text (NULL stays NULL)."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _last_but_one(pair: Column, end: Column, is_end) -> Column:
    """The first of exactly two elements if the second is ``end``; ``transform`` names the array, so it is parsed once."""
    only = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & is_end(F.get(p, F.lit(1)), end), F.get(p, F.lit(0))))
    return F.get(only, F.lit(0))


def _end_mark(text: Column) -> Column:
    """What follows a text to show where it ends: its own hash, which no text foresees."""
    return F.hex(F.xxhash64(text))


def _only_variant(text: Column, kind: str, is_end) -> Column:
    """The text read as exactly one JSON value of type ``kind``, else NULL.

    Spark's JSON reader stops after the first value, so text after it would go
    unnoticed. Read as the first of two elements of an array, the value must end
    where the text ends and the mark begins.
    """
    opening, closing = ("[", "]") if kind.startswith("array") else ("", "")
    marked = F.concat(F.lit("["), text, F.lit(f',{opening}"'), _end_mark(text), F.lit(f'"{closing}]'))
    return _last_but_one(F.from_json(marked, f"array<{kind}>", _STRICT), _end_mark(text), is_end)


def _numbers_quoted(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters.

    Strings are matched too, so that digits inside them stay as they are. The mark
    is a control character, which JSON text may not contain.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER_CONTROL), f"({_STRING})|({_NUMBER})", f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def json_object(text: Column, schema: str, numbers_as_written: bool = False) -> Column:
    """The fields of a JSON object, or NULL when the text is anything else.

    With ``numbers_as_written``, string fields hold numbers as the text spells them
    (``4.50``, ``1e2``); Spark's reader would print them anew.
    """
    read = _numbers_quoted(text) if numbers_as_written else text
    marked = F.concat(F.lit("["), read, F.lit(f',{{"{_END_FIELD}":"'), _end_mark(text), F.lit('"}]'))
    pair = F.from_json(marked, f"array<struct<{schema}, {_END_FIELD} string>>", _STRICT)
    return _last_but_one(pair, _end_mark(text), lambda last, end: last[_END_FIELD] == end)


def json_array(text: Column) -> Column:
    """The elements of a JSON array as variants, or NULL when the text is anything else."""
    return _only_variant(text, "array<variant>", lambda last, end: (F.size(last) == 1) & (F.try_variant_get(F.get(last, F.lit(0)), "$", "string") == end))


def json_value(text: Column) -> Column:
    """The text as a variant, or NULL when it is not one JSON value."""
    return _only_variant(text, "variant", lambda last, end: F.try_variant_get(last, "$", "string") == end)


def is_container(variant: Column) -> Column:
    """True when a variant holds a JSON object or array."""
    return F.schema_of_variant(variant).rlike(f"^({_CONTAINER})")


def is_object(variant: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def is_number(variant: Column) -> Column:
    """True when a variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(variant).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
                      F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The top-level field ``name`` of a variant object, as a variant (NULL when absent)."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def json_scalar(variant: Column, name: str) -> Column:
    """Scalar at a top-level field as text: strings unquoted, numbers as text.

    NULL for a missing or null field, and for an object or array, like a warehouse's
    JSON_EXTRACT_SCALAR. ``variant`` is a parsed value (``try_parse_json``), so one
    parse serves every field read from it.
    """
    value = field(variant, name)
    return F.when(~is_container(value), F.try_variant_get(value, "$", "string"))


def number_field(variant: Column, name: str) -> Column:
    """A top-level field as a double when it is a JSON number; strings are not converted."""
    value = field(variant, name)
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def canonical_json(text: Column) -> Column:
    """JSON text in a canonical form (object keys sorted, numbers normalised).

    Two texts that are equal as parsed JSON, whatever their field order or spacing,
    map to the same canonical text.
    """
    return F.to_json(F.try_parse_json(text))


def where_json(df: DataFrame, text_col: str, name: str, value: str) -> DataFrame:
    """Rows whose JSON text column has ``value`` at top-level field ``name``.

    Exact, case-sensitive text equality on the scalar (see :func:`json_scalar`);
    the value is bound as a literal, never spliced into SQL text.
    """
    return df.where(json_scalar(F.try_parse_json(F.col(text_col)), name) == F.lit(value))
