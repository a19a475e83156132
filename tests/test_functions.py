"""Column helpers and small operators on rows built here (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from geopulse.functions.json import json_scalar, where_json
from geopulse.operators.alerts import over_threshold
from geopulse.operators.decode import decode_aggregates, decode_ratings


def test_json_scalar_nulls_containers(spark):
    rows = [('{"c": "Vienna", "n": 21, "o": {"a": 1}, "l": [1], "z": null}',), ("not json",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(F.try_parse_json("v").alias("j"))
    got = df.select(*[json_scalar(F.col("j"), k).alias(k) for k in "cnolzm"]).collect()
    assert tuple(got[0]) == ("Vienna", "21", None, None, None, None)
    assert tuple(got[1]) == (None,) * 6 and tuple(got[2]) == (None,) * 6


def test_where_json_is_exact(spark):
    df = spark.createDataFrame([('{"city": "Vienna"}',), ('{"city": "vienna"}',), ('{"city": " Vienna"}',)], "v string")
    assert [r.v for r in where_json(df, "v", "city", "Vienna").collect()] == ['{"city": "Vienna"}']


def test_threshold_is_strict_and_excludes_unknown(spark):
    df = spark.createDataFrame([("A", 20), ("A", 21), ("Unknown", 99), (None, 99), ("unknown", 22)],
                               "city string, ratings_per_minute long")
    assert sorted(r.city for r in over_threshold(df).collect()) == ["A", "unknown"]


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up messages, most of them broken on purpose.
    cases = [('{"city":"A"}', "A"), ('{"city":"A"} trailing', None), ("{'city':'A'}", None), ('{"city":"A"}{"city":"B"}', None),
             ('{"city":"A"}]', None), ('{"city":"A"', None), ("[1]", None), ("null", None), ("", None), (None, None),
             ('{"city":"A","rating":NaN}', None), ('{"city":"A"},null] junk', None), ('{"city":"A"},{"text_ends_here":"0"}] x', None),
             ('{"city":"\x01"}', None), ('{"city":01}', None), ('{"city":"say \\"1, 2\\": 3 ","n":4}', 'say "1, 2": 3 ')]
    rows = [(k, text.encode() if text is not None else None, dt.datetime(2024, 1, 1)) for k, (text, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, "offset bigint, value binary, timestamp timestamp").withColumn("partition", F.lit(0))
    assert {r.offset: r.city for r in decode_ratings(raw).collect()} == {k: city for k, (_, city) in enumerate(cases)}
    keyed = raw.withColumn("key", F.lit(b"k"))
    assert {r.offset: r.city for r in decode_aggregates(keyed).collect()}[1] is None


def test_numbers_are_decoded_as_written(spark):
    text = b'{"source":{"longitude":99.5},"movieId":1e2,"rating":4.50,"longitude":1.25,"latitude":-0.0005}'
    raw = spark.createDataFrame([(text, dt.datetime(2024, 1, 1))], "value binary, timestamp timestamp")
    row = decode_ratings(raw).first()
    assert (row.movieId, row.rating, row.longitude, row.latitude) == ("1e2", "4.50", "1.25", "-0.0005")
