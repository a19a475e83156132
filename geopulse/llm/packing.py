"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts of length one, projected to
``DIMENSIONS`` numbers. Their place on a Hilbert curve is the sort key, so documents with
similar vocabulary stand close together. All documents in this order form one stream of
ids, cut every ``LENGTH`` ids; only the last sequence can be short.

Null and empty texts are documents of one id, the end mark. Repeated rows are packed one
by one. Documents with equal keys are ordered by id and text, so a large group of copies
is sorted by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.encoding import encoder, split_binary
from geopulse.llm.tables import doc_id, documents, keyed, size_checked, stored, with_starts
from geopulse.llm.words import slices

LENGTH = 2048
END = 1
DIMENSIONS = 3
CURVE_BITS = 16  # per dimension
BUCKETS = 512
SLICE = 2 << 20  # bytes of text encoded at once
SLICE_ROWS = 1 << 12


def hilbert_key(places: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of points with whole coordinates below ``2 ** bits``, one row each."""
    axes = [column.astype(np.int64) for column in places.T]
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level, from the coarsest on
        high, low = 1 << bit, (1 << bit) - 1
        for k, axis in enumerate(axes):
            inverted = (axis & high) > 0
            swap = np.where(inverted, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inverted, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def curve_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document's hashed and projected token counts."""
    random = np.random.default_rng(7)
    bucket = random.integers(0, BUCKETS, 1 << 20)
    directions = random.standard_normal((BUCKETS, DIMENSIONS))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(owner * BUCKETS + bucket[ids], minlength=(len(bounds) - 1) * BUCKETS).reshape(-1, BUCKETS)
    places = np.sqrt(counts) @ directions / np.sqrt(np.maximum(1, np.diff(bounds)))[:, None]
    share = 1 / (1 + np.exp(-1.7 * places))  # about even over the axis
    return hilbert_key((share * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)


def pack(docs: DataFrame, length: int = LENGTH, end: int = END, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """The pieces of all sequences: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit).

    ``folder`` holds the vocabulary file on every executor; it defaults to TOKENIZER_DIR.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary, folder)
        small = np.uint16 if coder.size <= 1 << 16 else np.uint32
        for batch in batches:
            for begin, stop in slices(batch.column("text"), SLICE, SLICE_ROWS):
                ids, bounds = coder.encode(batch.column("text")[begin:stop], end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[begin:stop], batch.column("version")[begin:stop], pa.array(curve_keys(ids, bounds)),
                     pa.array(np.diff(bounds)), split_binary(ids.astype(small), bounds)], ["id", "version", "key", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("ids"), SLICE):
                part = batch.slice(begin, stop - begin)
                first, size = part.column("start").to_numpy(), part.column("doc_tokens").to_numpy()
                bounds = np.concatenate([[0], np.cumsum(size)])
                held = np.frombuffer(b"".join(part.column("ids").to_pylist()), np.uint8)
                ids = held.view(np.uint16 if len(held) == 2 * bounds[-1] else np.uint32).astype(np.uint32)
                pieces = (first + size - 1) // length - first // length + 1
                owner = np.repeat(np.arange(len(part)), pieces)
                turn = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = first[owner] // length + turn
                start = np.maximum(0, sequence * length - first[owner])
                until = np.minimum(size[owner], (sequence + 1) * length - first[owner])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), *map(pa.array, (start, until - start, size[owner], sequence, first[owner] + start - sequence * length)),
                     split_binary(ids, np.append(bounds[owner] + start, bounds[-1]))],
                    ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    encoded = keyed(docs, F.col("text")).mapInArrow(encode, "id bigint, version bigint, key bigint, doc_tokens bigint, ids binary")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "packing-ids")
    starts = stored(with_starts(encoded.drop("ids"), ["key", "id", "version", "row"], "doc_tokens").select("row", "start"), "packing-starts")
    placed = encoded.select("row", "id", "doc_tokens", "ids").join(size_checked(starts, 24), "row").drop("row")
    kinds = ", ".join(f"{c} bigint" for c in ("id", "start", "length", "doc_tokens", "sequence_id", "offset"))
    return placed.mapInArrow(cut, f"{kinds}, ids binary").select(doc_id(), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def pack_report(docs: DataFrame) -> DataFrame:
    """The pieces of :func:`pack` with a checksum in place of their ids."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack_report(documents(spark, folder))
