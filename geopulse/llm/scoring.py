"""Cross-entropy difference of a target and a background language model, per document.

Both are bigram models over the words of all documents with the same smoothing; the
target model counts the target documents, the background model all documents. A
document's score is its loss per word under the target model minus that under the
background model: the lower, the more it reads like the target.

Every word, context and pair of both has a count of its own, so the models grow with the
corpus; no process holds a whole one. Documents are dealt into pieces:

1. Each piece sends the keys it contains, once each, with their counts in the piece.
2. Each segment of the keys adds up the counts and answers every piece in its own order.
3. Each piece scores its documents with the answers.

A key is a 63-bit hash. Null and empty texts have no words and a null score. Repeated rows
count and score alike. Without any target documents, the target model is the even
distribution.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import documents
from geopulse.llm.words import Texts, mix, slices

PRIOR = 2.0  # weight of the word's own frequency against the bigram counts
PIECE_TEXT = 8 << 20  # bytes of text in a piece
SEGMENT_PIECES = 2  # pieces for each segment of the keys
_START = np.uint64(0x5DEECE66D1234567)
_WORD = np.uint64(1)  # the last bit of a key: set for words, not for contexts and pairs


def _keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each document, the distinct keys of all in order, and where the keys of each
    word, of the word before it and of both together are in them."""
    column = rows.column("text").cast(pa.large_string()).combine_chunks()
    words, n_words = [], []
    for begin, end in slices(column):
        part = Texts(column[begin:end])
        words.append(part.word_hashes())
        n_words.append(part.n_words)
    words, n_words = np.concatenate(words), np.concatenate(n_words)
    before = np.concatenate([[_START], words[:-1]])[:len(words)]
    before[(np.cumsum(n_words) - n_words)[n_words > 0]] = _START
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) ^ words)
    keys, place = np.unique(np.concatenate([words | _WORD, mix(before) & ~_WORD, pairs & ~_WORD]), return_inverse=True)
    return n_words, keys, place.reshape(3, -1)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of the same place next to each other, as most are small."""
    places = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(places).to_bytes(8, "little") + pa.compress(places, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    found = []
    for value in column:
        data = value.as_buffer()
        places = pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd")
        found.append(np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(8, -1).T).view(kind).ravel())
    return found


def _add_up(rows: pa.Table) -> pa.Table:
    """Counts of a segment's keys in all pieces, for each piece in the order of its keys, with the
    segment's number of words and how often they occur in the target and in all documents."""
    keys = [np.cumsum(steps) for steps in _unpacked(rows.column("steps"), np.uint64)]
    counts = np.concatenate([c.reshape(2, -1) for c in _unpacked(rows.column("counts"), np.int64)], 1)
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.stack([np.bincount(place, c, len(found)) for c in counts]).astype(np.int64)
    words = total[:, found & _WORD == 1]
    parts = [_packed(total[:, p].ravel()) for p in np.split(place, np.cumsum([len(k) for k in keys])[:-1])]
    sums = _packed(np.array([words.shape[1], *words.sum(1)]))
    return pa.table({"piece": rows.column("piece"), "segment": rows.column("segment"), "counts": pa.array(parts, pa.binary()),
                     "sums": pa.array([sums] * len(parts), pa.binary())})


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    n_words, _, place = _keys(rows)
    first = np.concatenate([[0], np.cumsum(n_words)])
    answers = answers.sort_by("segment")
    models = np.concatenate([c.reshape(2, -1) for c in _unpacked(answers.column("counts"), np.int64)], 1)
    vocabulary, *totals = np.sum(_unpacked(answers.column("sums"), np.int64), 0)
    losses = []
    for counts, total in zip(models, totals, strict=True):
        word, before, pair = counts[place]
        plain = (word + 0.5) / (total + 0.5 * vocabulary)
        loss = np.log(before + PRIOR) - np.log(pair + PRIOR * plain)
        losses.append(np.diff(np.concatenate([[0], np.cumsum(loss)])[first]) / np.maximum(n_words, 1))
    empty = n_words == 0
    found = pa.table({"doc_id": rows.column("doc_id"), "n_words": n_words, "target_loss": pa.array(losses[0], mask=empty),
                      "background_loss": pa.array(losses[1], mask=empty), "score": pa.array(losses[0] - losses[1], mask=empty)})
    return found.filter(rows.column("document"))


def score_by_difference(docs: DataFrame, target_ids: DataFrame, piece_text: int = PIECE_TEXT) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (nats per word)
    and ``score``, their difference. ``target_ids`` has the ``doc_id`` of the target documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = max(docs.sparkSession.sparkContext.defaultParallelism, size // piece_text)
    segments = max(docs.sparkSession.sparkContext.defaultParallelism, pieces // SEGMENT_PIECES)
    starts = np.array([(k << 64) // segments for k in range(segments)], np.uint64)

    def ask(rows: pa.Table) -> pa.Table:
        n_words, keys, place = _keys(rows)
        ids = rows.column("doc_id")
        wanted = pc.is_in(ids, ids.filter(pc.invert(rows.column("document")))).to_numpy()
        chosen = place[:, np.repeat(wanted, n_words)]
        counts = np.stack([np.bincount(p.ravel(), minlength=len(keys)) for p in (chosen, place)])
        cuts = np.searchsorted(keys, starts)[1:]
        return pa.table({"piece": pa.array(np.full(segments, rows.column("piece")[0].as_py(), np.int64)), "segment": pa.array(np.arange(segments)),
                         "steps": pa.array([_packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)], pa.binary()),
                         "counts": pa.array([_packed(c.ravel()) for c in np.split(counts, cuts, 1)], pa.binary())})

    # The ids of the target go to the pieces of their documents as rows of their own.
    ids = F.col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(ids, "text", F.lit(True).alias("document")) \
        .unionByName(target_ids.where("doc_id is not null").select(ids, F.lit(None).cast("string").alias("text"), F.lit(False).alias("document")))
    piece = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(pieces))
    rows = rows.withColumn("piece", piece.cast("long")).repartition("piece")
    answers = rows.groupBy("piece").applyInArrow(ask, "piece long, segment long, steps binary, counts binary") \
        .groupBy("segment").applyInArrow(_add_up, "piece long, segment long, counts binary, sums binary")
    return rows.groupBy("piece").cogroup(answers.groupBy("piece")) \
        .applyInArrow(_score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document against those labelled as good and not toxic."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    return score_by_difference(documents(spark, folder), good.select("doc_id"))
