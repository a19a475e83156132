"""Removal of passages that occur more than once in the corpus.

A window is ``WINDOW`` consecutive words of one document. Every word covered by a window
whose word sequence also starts anywhere else is removed, from all its places. The work
takes three scans of the texts:

1. *Sketch.* Each window is represented by the smallest hash among its ``GRAM``-word
   grams, so equal windows have equal representatives and neighbouring windows mostly
   share one. Each partition counts its representatives in a count-min sketch of two
   rows; the partitions' sketches are merged block by block and only the bit "counted
   twice or more" is kept. It can overestimate a window, never miss a repeated one.
2. *Exact grouping.* Only windows estimated repeated are shuffled, by representative, and
   compared by the hash of all their words. A task sends one copy of what it already saw
   twice itself, so a passage that a third of all documents share does not gather in one
   place.
3. *Removal.* The repeated ranges of each document are joined back to the texts.

The sketch grows with the input up to ``MOST_CELLS`` cells (64 MB on each worker); beyond
that it lets more windows through to the exact step and the result stays the same.
Null, empty and short texts have no windows and lose nothing. Whole repeats of a row
repeat each other and lose all their windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import doc_id, documents, keyed, size_checked, stored
from geopulse.llm.words import Sums, Texts, repeated, slices

WINDOW = 35
GRAM = 20
BLOCK_BITS = 20
MOST_CELLS = 1 << 28
SENT_WINDOWS = 1 << 21  # windows that a task gathers before it sends them
_TWICE = np.uint32(1 << 31)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


class Windows:
    """All windows of a slice of texts: where each starts, its representative and its hash."""

    def __init__(self, texts: Texts, width: int, gram: int):
        hashes = texts.word_hashes()
        self.owner, whole = texts.owners(width)
        self._grams, self._span = Sums(hashes).windows(gram), width - gram + 1
        smallest = _slide(self._grams, self._span, np.minimum)
        self.start = np.flatnonzero(whole[:len(smallest)])
        self.representative = smallest[self.start]
        self._hashes, self._width, self._count = hashes, width, len(smallest)

    def hashes(self) -> np.ndarray:
        return Sums(self._hashes).windows(self._width)[self.start]

    def counted(self) -> np.ndarray:
        """One value per place where a representative stands."""
        lowest = np.zeros(self._count + 2 * (self._span - 1), np.uint64)
        lowest[self.start + self._span - 1] = self.representative
        highest = _slide(lowest, self._span, np.maximum)
        return self._grams[(highest[:len(self._grams)] == self._grams) & (self._grams > 0)]


def _cells(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return values & np.uint64((1 << bits) - 1), values >> np.uint64(64 - bits)


def _sketch(texts: DataFrame, bits: int, width: int, gram: int) -> list[np.ndarray]:
    """Per row of the sketch, a bit for each cell that was counted at least twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for start, end in slices(batch.column("text")):
                found.append(Windows(Texts(batch.column("text")[start:end]), width, gram).counted())
                held += len(found[-1])
                if held > SENT_WINDOWS:
                    yield from blocks(np.concatenate(found))
                    found, held = [], 0
        if held:
            yield from blocks(np.concatenate(found))

    def blocks(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(_cells(values, bits)):
            cells, counts = np.unique(cells.astype(np.uint32), return_counts=True)
            block = cells >> BLOCK_BITS
            cells = (cells & np.uint32((1 << BLOCK_BITS) - 1)) | np.where(counts > 1, _TWICE, np.uint32(0))
            numbers, starts = np.unique(block, return_index=True)
            parts = [part.tobytes() for part in np.split(cells, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32) + (row << 16), pa.int32()), pa.array(parts, pa.binary())],
                                             ["block", "cells"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, np.uint8)
        for cells in table.column("cells"):
            part = np.frombuffer(cells.as_buffer(), np.uint32)
            at = part & ~_TWICE
            total[at] = np.minimum(total[at] + np.where(part & _TWICE, 2, 1), 2)
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})

    merged = texts.mapInArrow(count, "block int, cells binary").groupBy("block").applyInArrow(merge, "block int, bits binary")
    rows = [np.zeros(max(1, 1 << (bits - 3)), np.uint8) for _ in range(2)]
    size = 1 << (BLOCK_BITS - 3)
    for block, held in merged.toLocalIterator():
        row, number = block >> 16, block & 0xFFFF
        rows[row][number * size:(number + 1) * size] = np.frombuffer(held, np.uint8)
    return rows


def _estimated(rows: list[np.ndarray], values: np.ndarray, bits: int) -> np.ndarray:
    """Which values may have been counted twice."""
    found = np.ones(len(values), bool)
    for row, cells in zip(rows, _cells(values, bits), strict=True):
        found &= (row[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return found


def _ranges(start: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive starts of one owner."""
    breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(owner) != 0)) + 1
    return np.concatenate([[0], breaks]).astype(np.int64)[:len(start)], np.concatenate([breaks, [len(start)]]).astype(np.int64)[:max(len(start), 0)] - 1


RANGE = "id bigint, version bigint, start int, stop int"


def repeated_ranges(texts: DataFrame, width: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document with repeated windows, its key and the word ranges they cover.

    ``texts`` has ``id``, ``version`` and ``text``; the result ``id``, ``version``,
    ``starts`` and ``stops`` (word positions, the stop exclusive, ranges apart and in order).
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_CELLS.bit_length() - 1, max(BLOCK_BITS, (size // 8).bit_length()))
    sketch = texts.sparkSession.sparkContext.broadcast(_sketch(texts.select("text"), bits, width, gram))
    segments = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size >> 24)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("id", "version"))
            for begin, end in slices(batch.column("text")):
                texts = Texts(batch.column("text")[begin:end])
                windows = Windows(texts, width, gram)
                chosen = np.flatnonzero(_estimated(sketch.value, windows.representative, bits))
                if len(chosen):
                    place = windows.start[chosen]
                    owner = windows.owner[place]
                    found.append((windows.representative[chosen], windows.hashes()[chosen], ids[begin:end][owner],
                                  versions[begin:end][owner], (place - texts.first[owner]).astype(np.int32)))
                    held += len(chosen)
                if held > SENT_WINDOWS:
                    yield from packed([np.concatenate(x) for x in zip(*found, strict=True)])
                    found, held = [], 0
        if held:
            yield from packed([np.concatenate(x) for x in zip(*found, strict=True)])

    def packed(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        representative, hashes, ids, versions, start = columns
        twice = repeated(hashes)
        at = np.flatnonzero(twice)
        if len(at):  # known here already: the ranges go ahead, one copy of each window goes on
            first, last = _ranges(start[at], ids[at] ^ versions[at])
            own = at[first]
            yield record(np.full(len(own), -1), ids[own], versions[own], start[own], start[at[last]] + width, [None] * len(own))
            firsts = np.zeros(len(hashes), bool)
            firsts[at[np.unique(hashes[at], return_index=True)[1]]] = True
            rest = np.flatnonzero(~twice | firsts)
            representative, hashes, ids, versions, start = (x[rest] for x in (representative, hashes, ids, versions, start))
        segment = (representative % np.uint64(segments)).astype(np.int32)
        order = np.argsort(segment, kind="stable")
        numbers, starts = np.unique(segment[order], return_index=True)
        parts = [b"".join(x[part].tobytes() for x in (hashes, ids, versions, start)) for part in np.split(order, starts[1:])]
        none = np.zeros(len(numbers), np.int64)
        yield record(numbers, none, none, none, none, parts)

    def record(segment, ids, versions, start, stop, parts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(x).astype(k)) for x, k in ((segment, np.int32), (ids, np.int64), (versions, np.int64), (start, np.int32), (stop, np.int32))]
            + [pa.array(parts, pa.binary())], ["segment", "id", "version", "start", "stop", "windows"])

    def compare(table: pa.Table) -> pa.Table:
        parts = [[], [], [], []]
        for windows in table.column("windows"):
            held = windows.as_buffer()
            count = held.size // 28
            for k, (kind, offset) in enumerate(((np.uint64, 0), (np.int64, 8), (np.int64, 16), (np.int32, 24))):
                parts[k].append(np.frombuffer(held, kind, count, offset * count))
        hashes, ids, versions, start = (np.concatenate(x) for x in parts)
        at = np.flatnonzero(repeated(hashes))
        at = at[np.lexsort((start[at], versions[at], ids[at]))]
        first, last = _ranges(start[at], ids[at] ^ versions[at])
        return pa.table({"id": ids[at[first]], "version": versions[at[first]], "start": start[at[first]],
                         "stop": (start[at[last]] + width).astype(np.int32)})

    sent = stored(texts.mapInArrow(send, f"segment int, {RANGE}, windows binary"), "substring-windows")
    ranges = sent.where("segment >= 0").select("segment", "windows").groupBy("segment").applyInArrow(compare, RANGE)
    ranges = ranges.unionByName(sent.where("segment < 0").select("id", "version", "start", "stop"))
    return ranges.repartition("id", "version").mapInArrow(_joined, "id bigint, version bigint, starts array<int>, stops array<int>")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ranges of a partition, united where they touch, one row per document."""
    tables = list(batches)
    if not sum(b.num_rows for b in tables):
        return
    ids, versions, start, stop = (np.concatenate([b.column(c).to_numpy() for b in tables]) for c in ("id", "version", "start", "stop"))
    order = np.lexsort((start, versions, ids))
    ids, versions, start, stop = ids[order], versions[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    new = np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(versions) != 0)])
    lift = (np.cumsum(new) - 1) << 32  # documents stand one behind the other on one axis
    reach = np.maximum.accumulate(stop + lift)
    opens = np.concatenate([[True], (start + lift)[1:] > reach[:-1]])
    first = np.flatnonzero(opens)
    ends = (reach - lift)[np.concatenate([first[1:] - 1, [len(reach) - 1]])]
    bounds = pa.array(np.concatenate([np.flatnonzero(new[first]), [len(first)]]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (start[first], ends)]
    yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(versions[new]), *lists], ["id", "version", "starts", "stops"])


def _removed(texts: Texts, starts: pa.Array, stops: pa.Array) -> np.ndarray:
    """Which words the ranges of a slice of documents cover."""
    owner = starts.value_parent_indices().to_numpy() if len(starts) else np.zeros(0, np.int64)
    change = np.zeros(len(texts.start) + 1, np.int32)
    np.add.at(change, texts.first[owner] + starts.flatten().to_numpy(), 1)
    np.add.at(change, texts.first[owner] + stops.flatten().to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _kept_bytes(texts: Texts, removed: np.ndarray) -> np.ndarray:
    """Which bytes are left: all but those from a removed word up to the next word or the end of its text."""
    follow = np.append(texts.start, len(texts.data))[1:]
    owner = np.repeat(np.arange(len(texts)), texts.n_words)
    follow = np.minimum(follow, texts.offsets[1:][owner])
    change = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(change, texts.start[removed], 1)
    np.add.at(change, follow[removed], -1)
    return np.cumsum(change[:-1]) == 0


def _with_ranges(docs: DataFrame, width: int, *columns: str) -> DataFrame:
    texts = keyed(docs, *(F.col(c) for c in columns))
    ranges = stored(repeated_ranges(keyed(docs, F.col("text")), width), "substring-ranges")
    none = F.array().cast("array<int>")
    return texts.join(size_checked(ranges, 32 + 8 * F.size("starts")), ["id", "version"], "left") \
        .withColumns({c: F.coalesce(c, none) for c in ("starts", "stops")})


def removal_report(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256 of the
    kept words joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                texts = Texts(part.column("text"))
                removed = _removed(texts, part.column("starts"), part.column("stops"))
                left = _kept_bytes(texts, removed) if removed.any() else np.ones(len(texts.data), bool)
                left[1:] &= ~(texts.white[1:] & texts.white[:-1])
                heads = texts.offsets[:-1][texts.n_words > 0]
                left[heads] &= ~texts.white[heads]
                bounds = np.concatenate([[0], np.cumsum(left)])[texts.offsets]
                plain = np.where(texts.white, np.uint8(32), texts.data)[left].tobytes()
                digests = [hashlib.sha256(plain[a:b].strip(b" ")).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                counts = np.concatenate([[0], np.cumsum(removed)])[texts.first]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts.n_words), pa.array(np.diff(counts)), pa.array(digests)],
                                                 ["id", "n_words", "n_removed", "kept_sha256"])

    rows = _with_ranges(docs, width, "text").select("id", "text", "starts", "stops")
    return rows.mapInArrow(run, "id bigint, n_words bigint, n_removed bigint, kept_sha256 string") \
        .select(doc_id(), "n_words", "n_removed", "kept_sha256")


def without_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, without their repeated passages; one that loses all its words goes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                texts = Texts(part.column("text"))
                removed = _removed(texts, part.column("starts"), part.column("stops"))
                out = part.column("text").to_pylist()
                if removed.any():
                    left = _kept_bytes(texts, removed)
                    lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[texts.first])
                    for row in np.flatnonzero(lost):
                        a, b = texts.offsets[row:row + 2]
                        out[row] = None if lost[row] == texts.n_words[row] else texts.data[a:b][left[a:b]].tobytes().decode().rstrip()
                    keep = pa.array((lost == 0) | (lost < texts.n_words))
                    part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(out, pa.string())).filter(keep)
                yield part.select(["text", "row"])

    names = [c for c in docs.columns if c != "text"]
    rows = _with_ranges(docs.withColumn("__row", F.struct(*names)), width, "text", "__row").withColumnRenamed("__row", "row")
    rows = rows.select("text", "row", "starts", "stops")
    left = rows.mapInArrow(run, rows.select("text", "row").schema)
    size = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in names else {}
    return left.select(*(F.col("text") if c == "text" else size.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def removal_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as parts of repeated passages."""
    return removal_report(documents(spark, folder))
