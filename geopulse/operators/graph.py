"""Connected components of an undirected graph held in DataFrames.

Two steps alternate until no link changes. The first ties the larger neighbours of each
vertex to the smallest vertex of its neighbourhood, the second does the same with the
smaller neighbours and the vertex itself. Both keep components whole, and the links end
as one star per component around its smallest vertex; the number of rounds grows with
the logarithm of the component size, also for long paths in any order. Each round is
combinable ``min`` aggregates and joins on the vertex, so a vertex with very many
neighbours is reduced before the shuffle and its join partition can be split. Links are
checkpointed to the shared checkpoint folder each round, which bounds the lineage and
lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.config import checkpoint_root


def _tie_larger(links: DataFrame) -> DataFrame:
    """Links run from a larger vertex ``src`` to a smaller one ``dst``, here and in the result."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    tied = links.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return tied.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``component`` is the smallest id in it.

    ``vertices`` has one column ``id`` (any orderable type, e.g. a struct);
    ``edges`` has ``src`` and ``dst`` of the same type. Edges are used in both
    directions.
    """
    checkpoint_root(vertices.sparkSession)
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _tie_smaller(_tie_larger(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return vertices.select("id").distinct().join(links.withColumnRenamed("src", "id"), "id", "left") \
        .select("id", F.coalesce("dst", "id").alias("component"))
