"""Line-first cleaning: judge each line, drop the lines that fail, then reject documents that lose too much.

A line fails when it is mostly symbols, when it is a navigation bar, when it shouts in
capitals, when it carries a known boilerplate phrase and little else, or when it is a
short fragment without closing punctuation. A document is rejected when it fails the
base rules (too few words, too much repetition) or when the failing lines hold more than
``MOST_LOST`` of its words.

Null and empty texts have no words and are rejected by the base rules; repeated rows are
judged alike; columns other than ``text`` pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import documents
from geopulse.llm.words import Sums, Texts, counts_by_owner, mix, repeated, slices

LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in 3-word windows that occur twice
MOST_LOST = 0.3  # share of words in failing lines
SYMBOLS = b"#*$%&|<>"
CLOSING = b".!?:;\"')]}"
SHORT_LINE = 4  # words; a shorter line must close with punctuation
BOILERPLATE = (b"all rights reserved", b"privacy policy", b"terms of use", b"terms of service", b"enable javascript",
               b"cookie policy", b"accept cookies", b"lorem ipsum", b"subscribe to our newsletter", b"click here")
BOILERPLATE_LINE = 20  # words; a longer line is prose that mentions the phrase

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _CLOSING = _table(SYMBOLS), _table(CLOSING + bytes(range(128, 256)))
_UPPER, _LOWER = _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))


class Lines:
    """The lines of a slice of documents, each with its document, byte bounds and word bounds."""

    def __init__(self, texts: Texts):
        breaks = np.flatnonzero(texts.data == 10)
        self.start = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
        self.end = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
        per_document = 1 + np.searchsorted(breaks, texts.offsets[1:]) - np.searchsorted(breaks, texts.offsets[:-1])
        self.owner = np.repeat(np.arange(len(texts)), per_document)
        self.word = np.searchsorted(texts.start, self.start)
        self.n_words = np.searchsorted(texts.start, self.end) - self.word

    def count(self, marks: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(marks)
        return np.searchsorted(at, self.end) - np.searchsorted(at, self.start)


def failing(texts: Texts, lines: Lines) -> np.ndarray:
    """Which lines fail a rule; lines without words never do."""
    words = lines.n_words
    size = lines.count(~texts.white)
    symbols = lines.count(_SYMBOL[texts.data])
    bars = lines.count(texts.data == ord("|"))
    upper, lower = lines.count(_UPPER[texts.data]), lines.count(_LOWER[texts.data])
    last = texts.data[texts.end[np.maximum(lines.word + words, 1) - 1] - 1] if len(texts.end) else np.zeros(len(words), np.uint8)
    fails = (10 * symbols > size) | ((bars >= 2) & (4 * bars >= words)) | ((words >= 3) & (upper > 2 * lower) & (upper >= 10))
    fails |= (words < SHORT_LINE) & ~_CLOSING[last]
    plain = texts.data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = plain.find(phrase)
        while at >= 0:
            line = np.searchsorted(lines.start, at, side="right") - 1
            fails[line] |= words[line] <= BOILERPLATE_LINE
            at = plain.find(phrase, at + len(phrase))
    return fails & (words > 0)


def judge(column: pa.Array) -> tuple[dict[str, np.ndarray], Texts, Lines, np.ndarray]:
    """The statistics and verdicts of a slice of texts, with its lines and those that fail."""
    texts = Texts(column)
    lines = Lines(texts)
    bytes_ = texts.byte_sums()
    words = bytes_.spans(texts.start, texts.end)
    owner, whole = texts.owners(3)
    salt = mix(np.arange(1, len(texts) + 1).astype(np.uint64))  # equal windows count within one document only
    windows = np.flatnonzero(whole[:max(0, len(words) - 2)])
    again = windows[repeated(Sums(words).windows(3)[windows] ^ salt[owner[windows]])]
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[again + shift] = True
    spoken = np.flatnonzero(lines.n_words)
    line_keys = bytes_.spans(lines.start[spoken], lines.end[spoken]) ^ salt[lines.owner[spoken]]
    first = np.unique(line_keys, return_index=True)[1]
    earlier = np.ones(len(spoken), bool)
    earlier[first] = False
    fails = failing(texts, lines)
    count = {
        "n_words": texts.n_words,
        "word_chars": counts_by_owner(~texts.white & ((texts.data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": counts_by_owner(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(lines.owner[spoken][earlier], minlength=len(texts)),
        "n_repeat_words": counts_by_owner(covered, texts.first),
    }
    lost = np.bincount(lines.owner, weights=lines.n_words * fails, minlength=len(texts))
    base = (count["n_words"] < LEAST_WORDS) | (count["n_repeat_words"] > MOST_REPEATED * count["n_words"])
    count |= {"n_lost_words": lost.astype(np.int64), "base_failed": base, "kept": ~base & (lost <= MOST_LOST * count["n_words"])}
    return count, texts, lines, fails


def line_quality(docs: DataFrame) -> DataFrame:
    """Per document: its ``doc_id``, word, symbol and repetition counts, ``base_failed``, ``kept``
    and the number of words in failing lines."""
    columns = [*STATISTICS, "base_failed", "kept", "n_lost_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                counts = judge(batch.column("text")[start:end])[0]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], *(pa.array(counts[c]) for c in columns)],
                                                 ["doc_id", *columns])

    kinds = ", ".join(f"{c} {'boolean' if c in ('base_failed', 'kept') else 'bigint'}" for c in columns)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, {kinds}")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, and without their failing lines.

    A column ``n_chars`` follows the text where lines went."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, length = (batch.schema.get_field_index(c) for c in ("text", "n_chars"))
            for start, end in slices(batch.column(place)):
                part = batch.slice(start, end - start)
                counts, texts, lines, fails = judge(part.column(place))
                cleaned = part.column(place).to_pylist()
                sizes = part.column(length).to_pylist() if length >= 0 else [None] * len(cleaned)
                for row in np.unique(lines.owner[fails]):
                    if counts["kept"][row]:
                        own = np.flatnonzero((lines.owner == row) & ~fails)
                        cleaned[row] = b"\n".join(texts.data[lines.start[k]:lines.end[k]].tobytes() for k in own).decode()
                        sizes[row] = len(cleaned[row])
                for column, values in ((place, cleaned), (length, sizes)):
                    if column >= 0:
                        part = part.set_column(column, batch.schema.field(column), pa.array(values, batch.schema.field(column).type))
                yield part.filter(pa.array(counts["kept"]))

    return docs.mapInArrow(run, docs.schema)


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return line_quality(documents(spark, folder))
