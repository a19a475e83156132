"""DataFrame helpers that shape the optimised plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns passed through a one-row generator.

    Catalyst pushes a filter below a projection by substituting each referenced
    column with the expression that computes it, so a filter on several decoded
    fields would re-run the JSON decoding once per reference, and in a stage that
    is not code-generated. Filters cannot move below a generator: after this call
    the expensive expressions of ``df`` are evaluated exactly once per row, and
    filters on them run on the computed values. Predicates on the source columns
    that feed ``df`` are unaffected and still reach the scan.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols])))).toDF(*cols)
