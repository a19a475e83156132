"""Document fingerprints that reveal what changed between two versions.

A text is a set of paragraph digests: its lines, long ones in stretches of ``PARAGRAPH``
characters. The fingerprint is an invertible Bloom
lookup table of ``CELLS`` cells: each digest is counted and XORed, with a check hash,
into one cell of each third. Subtracting two fingerprints leaves the digests that only
one text has; cells with a single digest give it away and are peeled until nothing is
left. When that fails, the digests are divided into parts by hash and each part is tried
again with a table of its own, so the space grows with the difference; a part that fails
as well is compared digest by digest.

Everything is SQL expressions on Spark's own functions. Null and empty texts have no
digests; two such texts are alike (1.0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.tables import doc_id, keyed, size_checked, stored, with_starts

PARAGRAPH = 256
CELLS = 24
PART_DIGESTS = 14
ROUNDS = 6
BLOCK = 64  # neighbouring documents that a task holds together

_THIRD = CELLS // 3


def _digests(text: str) -> str:
    return f"array_distinct(transform(regexp_extract_all({text}, '[^\\\\n]{{1,{PARAGRAPH}}}', 0), p -> xxhash64(p)))"


def _in_cell(digest: str, third: int) -> str:
    return f"(shiftright({digest}, {3 + 10 * third}) & {_THIRD - 1}) = i"


def _table(digests: str) -> str:
    """The cells of a set of digests: how many, their XOR and the XOR of their check hashes."""
    thirds = (f"transform(sequence(0, {_THIRD - 1}), i -> aggregate(filter({digests}, d -> {_in_cell('d', third)}), "
              "named_struct('n', 0, 'key', 0L, 'check', 0L), "
              "(c, d) -> named_struct('n', c.n + 1, 'key', c.key ^ d, 'check', c.check ^ xxhash64(d))))" for third in range(3))
    return f"concat({', '.join(thirds)})"


def _difference(left: str, right: str) -> str:
    """How many digests only one of two tables holds; null if they do not peel."""
    start = (f"zip_with({left}, {right}, (x, y) -> named_struct('n', x.n - y.n, 'key', x.key ^ y.key, 'check', x.check ^ y.check))")
    single = ("array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 AND xxhash64(c.key) = c.check), "
              "c -> named_struct('n', c.n, 'key', c.key)))")
    thirds = (f"transform(slice(s.cells, {1 + third * _THIRD}, {_THIRD}), (c, i) -> aggregate(filter(found, p -> {_in_cell('p.key', third)}), c, "
              "(c, p) -> named_struct('n', c.n - p.n, 'key', c.key ^ p.key, 'check', c.check ^ xxhash64(p.key))))" for third in range(3))
    peeled = f"concat({', '.join(thirds)})"
    step = f"transform(array({single}), found -> IF(size(found) = 0, s, named_struct('cells', {peeled}, 'count', s.count + size(found))))[0]"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', {start}, 'count', 0), (s, r) -> {step}, "
            "s -> IF(exists(s.cells, c -> c.n <> 0 OR c.key <> 0L), NULL, s.count))")


def _likeness(left: str, right: str, left_table: str, right_table: str) -> Column:
    """Shared digests of all digests of two texts, from the recovered difference."""
    total = f"(size({left}) + size({right}))"
    part = "filter({0}, d -> pmod(shiftright(d, 40), parts) = k)"
    own, other = part.format(left), part.format(right)
    retried = (f"aggregate(transform(array(1 + {total} div {PART_DIGESTS}), parts -> "
               f"aggregate(transform(sequence(0, parts - 1), k -> transform(array(named_struct('a', {own}, 'b', {other})), "
               f"t -> coalesce({_difference(_table('t.a'), _table('t.b'))}, size(array_except(t.a, t.b)) + size(array_except(t.b, t.a))))[0]), "
               "0, (sum, x) -> sum + x)), 0, (sum, x) -> sum + x)")
    changed = F.expr(f"coalesce({_difference(left_table, right_table)}, {retried})")
    return F.when(F.expr(f"{total} = 0"), 1.0).otherwise((F.expr(total) - changed) / (F.expr(total) + changed))


def _printed(table: str) -> Column:
    return F.expr(f"array_join(transform({table}, c -> concat(hex(c.n), ':', hex(c.key), ':', hex(c.check))), ' ')")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited versions, which end with the start of the
    next document by ``doc_id``, and how alike each is to its edited version and to the next document."""
    keys = with_starts(keyed(docs, F.lit(1).alias("one")), ["id", "version"], "one")
    keys = stored(keys.groupBy("id", "version").agg(F.sort_array(F.collect_list("start")).alias("places")), "fingerprint-order")
    count = keys.agg(F.sum(F.size("places"))).first()[0] or 0
    last = F.when(F.col("place") == 0, count).otherwise(F.col("place"))
    texts = keyed(docs.select("doc_id", "text").distinct() if keys.where(F.size("places") > 1).head(1) else docs, F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(size_checked(keys, 40), ["id", "version"]).select("id", "text", F.explode("places").alias("place"))
    own = F.struct(F.expr(f"place div {BLOCK}").alias("block"), F.col("place"), F.lit(True).alias("own"))
    guest = F.struct((F.floor((last - 1) / BLOCK)).cast("long").alias("block"), last.cast("long").alias("place"), F.lit(False).alias("own"))
    turns = F.when((F.col("place") % BLOCK == 0), F.array(own, guest)).otherwise(F.array(own))
    rows = rows.select("id", "text", F.explode(turns).alias("at")).select("id", "text", "at.*")
    follows = F.lead("text").over(Window.partitionBy("block").orderBy("place", F.col("own").desc()))
    rows = rows.withColumn("next", follows).where("own")
    half = F.expr("cast(floor(char_length(text) / 2) as int)")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = rows.select("id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                       F.expr(_digests("text")).alias("own"), edited.alias("edited"), F.expr(_digests("next")).alias("after"))
    rows = rows.select("id", "n_chars", "edited_sha256", "own", F.expr(_digests("edited")).alias("edited"), "after")
    rows = stored(rows, "fingerprint-digests")
    tables = rows.select("*", *(F.expr(_table(c)).alias(f"{c}_table") for c in ("own", "edited", "after")))
    tables = stored(tables, "fingerprint-tables")
    return tables.select(doc_id(), "n_chars", "edited_sha256", _printed("own_table").alias("fingerprint"), _printed("edited_table").alias("edited_fingerprint"),
                         _likeness("own", "edited", "own_table", "edited_table").alias("near_edited"),
                         _likeness("own", "after", "own_table", "after_table").alias("near_next"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited version and with the next document."""
    return fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
