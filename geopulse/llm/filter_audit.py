"""How document filters overlap, for every order in which they can be applied.

Five filters reject a document that

* ``A`` has fewer than 100 words,
* ``B`` has fewer than 80 distinct words in 100,
* ``C`` has more than 10 capital letters A-Z in 100 characters,
* ``D`` holds one of ``#$%&*|``,
* ``E`` repeats the whole text of a document with a smaller id.

One pass over the texts finds which of A to D each document fails and two hashes of its
text; what follows works on these small rows. E is decided in two steps. A counting Bloom
filter over all texts, kept as a table of its cells and added up from the tasks' own
counts, clears every text that is certain to be unique. Only texts that may occur again
are read once more and grouped by their full content for their smallest id.

A document's five results form a mask. Everything the audit reports is a sum over masks,
so documents are counted per part and mask, and only these counts meet the 120 orders.

A null text is an empty one and a null language the empty string. A missing id counts as
smaller than all others; rows with one id and one text don't repeat each other. Labels that
are missing count for neither sum; of several labels for one document, the largest holds.
An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import NO_ID, documents, size_checked, stored

FILTERS = "ABCDE"
CELLS_PER_TEXT = 16
HASHES = 2
_BIT = {name: 1 << k for k, name in enumerate(FILTERS)}
_REPEATS = _BIT["E"]


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _digests() -> list[Column]:
    """Two independent 64-bit hashes of the text."""
    return [F.xxhash64(_text()).alias("hash"), F.xxhash64(F.lit(1), _text()).alias("check")]


def _own_failures(docs: DataFrame) -> DataFrame:
    """``part``, ``id``, text hashes and the mask of the filters that need only the document itself."""
    words = F.array_remove(F.split(_text(), r"[\x20\x09-\x0D]+"), "")
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), *_digests(),
                       F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
                       F.regexp_count(_text(), F.lit("[A-Z]")).alias("capitals"), F.length(_text()).alias("characters"),
                       _text().rlike(r"[#$%&*|]").alias("symbols"))
    fails = {"A": F.col("words") < 100, "B": 100 * F.col("distinct").cast("long") < 80 * F.col("words").cast("long"),
             "C": 100 * F.col("capitals").cast("long") > 10 * F.col("characters").cast("long"), "D": F.col("symbols")}
    mask = sum((F.when(fails[name], _BIT[name]).otherwise(0) for name in fails), F.lit(0))
    return rows.select("part", "id", "hash", "check", mask.alias("mask"))


def _cells(size: int) -> Column:
    return F.array(*(F.pmod(F.xxhash64(F.lit(k), "hash"), F.lit(size)) for k in range(HASHES)))


def possible_repeats(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text may stand in another row too; never misses one that does.

    ``hashes`` holds the ``hash`` of every text. A cell of the filter is full when it was
    counted twice; a text with a cell that is not full is unique.
    """
    size = max(1, CELLS_PER_TEXT * hashes.count())
    full = hashes.select(F.explode(F.array_distinct(_cells(size))).alias("cell")).groupBy("cell").count().where("count > 1").select("cell")
    full = size_checked(stored(full, "audit-full-cells"), 16)
    rows = docs.withColumn("__cells", _cells(size))
    for k in range(HASHES):
        rows = rows.join(full, F.col("__cells")[k] == full["cell"], "left_semi")
    return rows.drop("__cells")


def first_holders(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """For every text that may repeat, its hashes and the smallest id that holds it (``first``)."""
    rows = docs.select(_text().alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(_text()).alias("hash"))
    return possible_repeats(rows, hashes).groupBy("text").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")) \
        .where("rows > 1").select(*_digests(), "first")


def failure_masks(docs: DataFrame) -> DataFrame:
    """``part``, ``id`` and the mask of failed filters (bit k for the k-th letter) of every document."""
    own = stored(_own_failures(docs), "audit-failures")
    first = size_checked(stored(first_holders(docs, own.select("hash")), "audit-first"), 40)
    return own.join(first, ["hash", "check"], "left") \
        .select("part", "id", (F.col("mask") + F.when(F.col("id") > F.col("first"), _REPEATS).otherwise(0)).alias("mask"))


def _effects(spark: SparkSession) -> DataFrame:
    """What each step of each order does to a document with a given mask."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = _BIT[name]
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask & own), bool(mask & before)
                # Of all orders, a failed filter comes first among the document's failed ones in an equal share.
                share = 120 // mask.bit_count() if fails else 0
                rows.append((mask, "".join(order), step, int(not gone and not fails), int(fails and not gone), int(fails and gone),
                             int(mask == own), share))
            before |= own
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, kept long, removed long, redundant long, unique long, share long")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order and step with what the step does there, zeros included.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Columns: ``part``, ``filter_order``,
    ``step``, ``kept``, ``removed``, ``redundant``, ``unique_fails``, ``good_lost``,
    ``toxic_lost`` and ``shapley``, the documents that the step's filter removes summed over
    all orders.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")) \
        .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = failure_masks(docs).join(known, "id", "left")
    counts = marked.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                                                F.count_if(F.col("toxic") == 1).alias("toxic"))
    counts = stored(counts, "audit-masks")

    def total(effect: str, of: str = "n") -> Column:
        return F.sum(F.col(effect) * F.col(of))

    return counts.join(F.broadcast(_effects(docs.sparkSession)), "mask").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("unique").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
        total("share").alias("shapley"))


def audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the five filters on all documents, per language."""
    return audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
