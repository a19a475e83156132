"""Toxicity of texts by a factorization machine over hashed terms.

A term is a lower-cased word without punctuation at its ends, hashed to one of 2^22 places;
a document is the set of its terms. The machine adds a weight for each term and, for each pair
of terms, the product of two short vectors. So an insult can weigh more next to a word that
names a group than alone, also in pairs that no training text had.

It learns from at most ``sample`` labelled documents, half of them toxic where there are so
many, picked by a hash of their id; each class counts as much as it has in all labelled rows.
Only terms of at least ``LEAST_TEXTS`` sampled texts have weights, which shrink to zero
unless they help. The learned tables are sent to the tasks that score the documents, whole
texts in one scan.

Null and empty texts, like texts without known terms, get the score of no evidence. Without
labels of both kinds, the score is the smoothed share of toxic labels. Labels without an id or a
verdict teach nothing; of several for one document the largest holds. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import documents
from geopulse.llm.words import Texts, slices

SAMPLE = 16384  # labelled documents that the model learns from, at most
PLACES = 22  # bits of a hashed term
LEAST_TEXTS = 3
FACTORS = 4
DOUBT = 8.0  # texts of each kind that a term is taken to be in before any is seen
START = 0.1  # first weight of a term's evidence
PASSES = 6
BATCH = 256
STEP = 0.1
SHRINK = 0.006  # of a weight, for each batch that holds its term
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of the distinct terms of each text, and the bounds of each text in them."""
    texts = Texts(column, lower=True)
    solid = ~(texts.white | _PUNCTUATION[texts.data])
    place = np.arange(len(solid))
    following = np.minimum.accumulate(np.where(solid, place, len(solid))[::-1])[::-1] if len(solid) else place
    before = np.maximum.accumulate(np.where(solid, place, -1)) if len(solid) else place
    start, end = following[texts.start], before[texts.end - 1] + 1
    owner, _ = texts.owners()
    kept = start < end
    hashes = texts.byte_sums().spans(start[kept], end[kept]) >> np.uint64(64 - PLACES)
    keys = np.unique((owner[kept].astype(np.uint64) << np.uint64(PLACES)) | hashes)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(PLACES))
    return (keys & np.uint64((1 << PLACES) - 1)).astype(np.int32), bounds


class Machine:
    """A factorization machine over the places that ``number`` maps to a row of its weights; row 0 stands for all others.

    A term's own weight is scaled by its ``evidence``, the log-ratio of toxic to other texts that hold it.
    """

    def __init__(self, bias: float, number: np.ndarray, evidence: np.ndarray):
        self.bias, self.number, self.evidence = bias, number, evidence.astype(np.float32)
        self.weight = np.full(len(evidence), START, np.float32)
        self.factors = np.random.default_rng(7).normal(0, 0.01, (len(evidence), FACTORS)).astype(np.float32)

    @staticmethod
    def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, 0, out=total[1:])
        return np.diff(total[bounds], axis=0)

    def known(self, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.number[places]
        found = np.flatnonzero(rows)
        return rows[found], np.searchsorted(found, bounds)

    def margins(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of its terms' factors."""
        factors = self.factors[rows]
        both = self._sums(factors, bounds)
        pairs = (both ** 2 - self._sums(factors ** 2, bounds)).sum(1) / 2
        return self.bias + self._sums(self.weight[rows] * self.evidence[rows], bounds) + pairs, both

    def score(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _chance(self.margins(*self.known(places, bounds))[0])


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray) -> Machine:
    """Learn from the term places of each text, whether it is toxic and how much it counts."""
    share = float((importance * toxic).sum() + 1) / (float(importance.sum()) + 20)
    flat = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64)
    of_toxic = np.repeat(toxic == 1, [len(t) for t in texts])
    counts = np.stack([np.bincount(flat[of_toxic == kind], minlength=1 << PLACES) for kind in (False, True)])
    often = np.flatnonzero(counts.sum(0) >= LEAST_TEXTS)
    number = np.zeros(1 << PLACES, np.int32)
    number[often] = np.arange(1, len(often) + 1)
    other, found = counts[:, often] / np.maximum(np.bincount(toxic, minlength=2), 1)[:, None] * len(toxic)
    machine = Machine(float(np.log(share / (1 - share))), number, np.concatenate([[0], np.log((found + DOUBT) / (other + DOUBT))]))
    if not toxic.any() or toxic.all():
        return machine
    kept = [number[t][number[t] > 0] for t in texts]
    random = np.random.default_rng(11)
    weight_steps, factor_steps = np.full(len(often) + 1, 1e-4), np.full((len(often) + 1, FACTORS), 1e-4)
    for _ in range(PASSES):
        order = random.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            size = np.array([len(kept[k]) for k in batch])
            rows, bounds = np.concatenate([kept[k] for k in batch]), np.concatenate([[0], np.cumsum(size)])
            margin, both = machine.margins(rows, bounds)
            error = (_chance(margin) - toxic[batch]) * importance[batch] / importance.mean()
            owner = np.repeat(np.arange(len(batch)), size)
            used, place = np.unique(rows, return_inverse=True)
            slope = np.bincount(place, error[owner] * machine.evidence[rows], len(used)) / len(batch)
            pair = error[owner, None] * (both[owner] - machine.factors[rows])
            pairs = np.stack([np.bincount(place, column, len(used)) for column in pair.T], 1) / len(batch)
            weight_steps[used] += slope ** 2
            factor_steps[used] += pairs ** 2
            moved = machine.weight[used] - STEP * slope / np.sqrt(weight_steps[used])
            machine.weight[used] = np.sign(moved) * np.maximum(np.abs(moved) - SHRINK, 0)
            machine.factors[used] = (machine.factors[used] - STEP / 4 * pairs / np.sqrt(factor_steps[used])) * (1 - SHRINK)
    return machine


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The terms of at most ``sample`` labelled documents, their labels and how many labelled rows each stands for.

    ``labels`` has ``doc_id`` and ``toxic``.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for label in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                places, bounds = terms(batch.column("text")[begin:end])
                yield pa.RecordBatch.from_arrays([batch.column("id")[begin:end], batch.column("toxic")[begin:end],
                                                  pa.array([places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                                                 ["id", "toxic", "terms"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(chosen, "id").select("id", F.col("toxic").cast("int").alias("toxic"), "text") \
        .mapInArrow(run, "id bigint, toxic int, terms binary").toArrow().sort_by([("id", "ascending"), ("terms", "ascending")])
    toxic = rows.column("toxic").to_numpy().astype(int)
    importance = np.array([counts.get(k, 0) for k in (0, 1)]) / np.maximum(np.bincount(toxic, minlength=2), 1)
    return [np.frombuffer(held.as_buffer(), np.int32) for held in rows.column("terms")], toxic, importance[toxic]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, the chance that a text is labelled as toxic.

    All rows of ``labels`` may teach; leave out those that are to test the scores.
    """
    machine = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(docs, labels, sample)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[begin:end], pa.array(machine.value.score(*terms(batch.column("text")[begin:end])))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned without the labels that are held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = score_toxicity(documents(spark, folder), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
