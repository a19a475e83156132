"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. A target of ``r`` times the source's size is
met by ``floor(r)`` whole copies of every document and a balanced sample that takes each
document once more with probability ``r - floor(r)``. The sample moves these
probabilities through the null space of two constraints, the number of words and the
number of documents, so each move keeps both totals of the source and settles at least
one document, large ones first. Hashed buckets of a source move on their own; what is left
of them, at most two documents each, meets in larger buckets until two documents of the
source remain. Of these, whole ones are taken so that the source's total comes closest to
its target; documents are never cut.

Documents without words take part with size 0; a source without words has target 0.
A null source is a source of its own, the last in order. Repeated rows take part one by
one. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.tables import doc_id, documents, keyed, size_checked, stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BUCKET_ROWS = 8192
SETTLED = 1e-9
GIANT = 8  # times the average size
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target``, from rows of ``source`` and ``size``.

    Sources share the total by weight, in order of their names; a target above ``most``
    times its source's size stops there and the others share the rest by weight. The
    common level follows from one running sum over the sources, ordered by the level at
    which each of them stops.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy(F.col("stop") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    rows = rows.withColumn("weight", weight).withColumn("stop", most * F.col("source_size"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", rest / shares)
    return rows.select("source", "source_size", "n_docs",
                       F.least(F.col("stop").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _settle_giants(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide documents far larger than the rest first, as long as the others can make up for them.

    No move could keep both totals with such a document, so it would be left to the end. The
    chances of all others shift alike instead, which keeps the number of words.
    """
    chance = chance.copy()
    between = (chance > SETTLED) & (chance < 1 - SETTLED)
    giants = np.flatnonzero(between & (size > GIANT * size[between].mean())) if between.any() else []
    for k in sorted(giants, key=lambda k: (-size[k], k)):
        between[k] = False
        total = size[between].sum()
        if not total:
            break
        less, more = (1 - chance[k]) * size[k] / total, chance[k] * size[k] / total
        fits, spares = chance[between].min() - less > SETTLED, chance[between].max() + more < 1 - SETTLED
        if fits and (not spares or random.random() < chance[k]):
            chance[between] -= less
            chance[k] = 1
        elif spares:
            chance[between] += more
            chance[k] = 0
        else:
            between[k] = True
    return chance


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 with the sum of ``chance * size`` unchanged, and that of ``chance`` but for
    giants, until at most two documents, of the smallest, are left in between."""
    chance = _settle_giants(chance.astype(float), size, random)
    waiting = random.permutation(np.flatnonzero((chance > SETTLED) & (chance < 1 - SETTLED)))
    waiting = list(waiting[np.argsort(size[waiting], kind="stable")])
    draws = iter(random.random(2 * len(waiting) + 8).tolist())
    units: list[tuple[int, float, float]] = []
    while True:
        while len(units) < 3 and waiting:
            k = int(waiting.pop())
            units.append((k, float(chance[k]), float(size[k])))
        if len(units) == 3:
            a, b, c = (u[2] for u in units)
            step = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        elif len(units) == 2 and units[0][2] == units[1][2]:
            step = (1.0, -1.0)
        else:
            break
        up = min((1 - p) / s if s > 0 else p / -s for (_, p, _), s in zip(units, step, strict=True) if s)
        down = min(p / s if s > 0 else (1 - p) / -s for (_, p, _), s in zip(units, step, strict=True) if s)
        move = up if next(draws) * (up + down) < down else -down
        moved = [(k, p + move * s, x) for (k, p, x), s in zip(units, step, strict=True)]
        units = []
        for k, p, x in moved:
            if SETTLED < p < 1 - SETTLED:
                units.append((k, p, x))
            else:
                chance[k] = round(p)
    for k, p, _ in units:
        chance[k] = p
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The last chances as 0 or 1, with the sum of ``chance * size`` as close to what it was as can be."""
    left = np.flatnonzero((chance > SETTLED) & (chance < 1 - SETTLED))
    choices = np.array(list(product((0, 1), repeat=len(left))))
    best = np.abs(choices @ size[left] - chance[left] @ size[left]).argmin()
    chance = chance.copy()
    chance[left] = choices[best]
    return np.round(chance)


def _settle_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "version"], ignore_index=True)
    source, bucket, level = rows.loc[0, ["source", "bucket", "level"]]
    seed = [zlib.crc32(str(source).encode()), int(bucket), int(level)]
    size = rows["size"].to_numpy()
    chance = settle(rows["chance"].to_numpy(), size, np.random.default_rng(seed))
    rows["chance"] = land(chance, size) if rows.loc[0, "last"] else chance
    return rows


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``id``, ``version`` (the key of :func:`geopulse.llm.tables.keyed`), ``size``,
    ``source_size``, ``target`` and ``copies``, how often the document is taken. The sources'
    totals are computed from all documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(keyed(docs, F.col("source").cast("string").alias("source"), size.alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + SETTLED)
    rows = sizes.join(size_checked(targets, 64), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    buckets = F.ceil(F.col("n_docs") / BUCKET_ROWS)
    rows = rows.select("id", "version", "source", "size", "source_size", "target", whole.alias("copies"),
                       F.greatest(F.lit(0.0), ratio - whole).alias("chance"), F.lit(0).alias("level"),
                       F.pmod(F.xxhash64("id", "version"), buckets).cast("long").alias("bucket"))
    most_buckets = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // BUCKET_ROWS)
    done, between = [], (F.col("chance") > SETTLED) & (F.col("chance") < 1 - SETTLED)
    while True:
        rows = rows.withColumn("last", F.lit(most_buckets <= 1))
        rows = stored(rows.groupBy("source", "bucket").applyInPandas(_settle_bucket, rows.schema), "mix-level")
        if most_buckets <= 1:
            break
        done.append(rows.where(~between))
        most_buckets = -(-most_buckets // (BUCKET_ROWS // 2))
        rows = rows.where(between).withColumns({"level": F.col("level") + 1, "bucket": F.expr(f"bucket div {BUCKET_ROWS // 2}")})
    for part in done:
        rows = rows.unionByName(part)
    return rows.select("id", "version", "size", "source_size", "target", (F.col("copies") + F.round("chance")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document, whole, as often as it is taken.
    Whole repeats of a row share evenly, rounded, what the mix takes of them."""
    plan = mix_sources(docs).groupBy("id", "version").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    plan = stored(plan.where("copies > 0"), "mix-plan")
    rows = keyed(docs, F.struct(*docs.columns).alias("row")).join(size_checked(plan, 32), ["id", "version"])
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes of every document."""
    return mix_sources(documents(spark, folder)).select(
        doc_id(), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
