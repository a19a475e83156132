"""Token-id files compressed by a grammar (Re-Pair).

Documents are sorted by id and encoded; each shard of the stream replaces its frequent
pairs of neighbouring ids by new symbols, again and again, many pairs in each round. A
shard is one row of a Parquet table, written and committed by Spark:

``shard``, ``part``  order of the shards in the stream
``doc_ids``          the documents, in order
``symbols``          their symbols, unsigned 16-bit, with ``doc_symbols`` bounds
``rules``            two symbols for each new one, from ``first_rule`` on
``lengths``          how many ids each new symbol stands for
``n_tokens``         ids in the shard

No rule spans two documents, so the expansion lengths lead to any id of any stored document
without expanding the rest (:func:`stored_token`). Null and empty texts are documents of one
id, the end mark; repeated rows are written one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import work_dir
from geopulse.llm.encoding import encoder, expand, split_binary
from geopulse.llm.tables import doc_id, documents, keyed, size_checked, with_starts
from geopulse.llm.words import slices

END = 2
SYMBOLS = 1 << 16
ROUND_RULES = 2048
LEAST_COUNT = 5  # each use of a rule saves 2 bytes; the rule and its length take 8
SHARD_TEXT = 8 << 20
_SPREAD = np.uint32(0x9E3779B1)


def _places(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted pairs ``chosen`` stand in ``pairs``, and which one it is."""
    slots = np.full(1 << 20, -1, np.int16)
    slots[(chosen * _SPREAD) >> np.uint32(12)] = np.arange(len(chosen))
    held = slots[(pairs * _SPREAD) >> np.uint32(12)]
    at = np.flatnonzero(held >= 0)
    found, number = pairs[at], held[at].astype(np.int64)
    other = np.flatnonzero(chosen[number] != found)  # not chosen, or in the slot of another chosen pair
    number[other] = np.minimum(np.searchsorted(chosen, found[other]), len(chosen) - 1)
    same = np.ones(len(at), bool)
    same[other] = chosen[number[other]] == found[other]
    return at[same], number[same]


def compress(ids: np.ndarray, first_rule: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that stand for ``ids``, and the rules, two symbols each."""
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint16)
    while first_rule + len(rules) < SYMBOLS and len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        inner = symbols != end
        inner = inner[:-1] & inner[1:]
        ordered = np.sort(pairs[inner])
        opens = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        counts = np.diff(np.append(opens, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        room = min(ROUND_RULES, SYMBOLS - first_rule - len(rules))
        if len(often) > room:
            often = often[np.argpartition(-counts[often], room - 1)[:room]]
        chosen = np.sort(ordered[opens[often]])
        at, number = _places(pairs, chosen)  # the end mark is in no chosen pair
        runs = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        odd = (np.arange(len(at)) - runs) % 2 == 0  # of overlapping pairs, every other one
        at, number = at[odd], number[odd]
        symbols[at] = (first_rule + len(rules) + number).astype(np.uint32)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1).astype(np.uint16)])
    return symbols.astype(np.uint16), rules


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for; a rule refers to earlier ones only."""
    length = np.ones(first_rule + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist()):
        length[first_rule + k] = length[left] + length[right]
    return length[first_rule:]


def decompress(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    length = np.concatenate([np.ones(first_rule, np.int64), lengths])
    start = np.cumsum(length) - length
    flat = np.empty(int(length.sum()), np.uint32)
    flat[:first_rule] = np.arange(first_rule)
    for k, (left, right) in enumerate(rules.tolist(), first_rule):
        middle = start[k] + length[left]
        flat[start[k]:middle] = flat[start[left]:start[left] + length[left]]
        flat[middle:start[k] + length[k]] = flat[start[right]:start[right] + length[right]]
    return expand(symbols, start, length, flat)


def token_at(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, position: int) -> int:
    """One id of a document, found through the expansion lengths."""
    length = np.concatenate([np.ones(first_rule, np.int64), lengths])
    ends = np.cumsum(length[symbols])
    place = int(np.searchsorted(ends, position, side="right"))
    symbol, position = int(symbols[place]), position - int(ends[place] - length[symbols[place]])
    while symbol >= first_rule:
        left, right = rules[symbol - first_rule].tolist()
        symbol, position = (left, position) if position < length[left] else (right, position - int(length[left]))
    return symbol


SHARD = ("shard int, part int, doc_ids array<bigint>, doc_symbols array<int>, symbols binary, first_rule int, "
         "rules binary, lengths array<int>, n_tokens bigint")


def write_ids(docs: DataFrame, path: str, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None, end: int = END) -> None:
    """Encode all documents in ascending order of ``doc_id`` and write them as grammar shards.

    ``folder`` holds the vocabulary file on every executor; it defaults to TOKENIZER_DIR.
    The vocabulary must leave room for rules below ``SYMBOLS``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(vocabulary, folder), 0
        for batch in batches:
            for begin, stop in slices(batch.column("text"), SHARD_TEXT):
                ids, bounds = coder.encode(batch.column("text")[begin:stop], end)
                symbols, rules = compress(ids, coder.size, end)
                lengths = rule_lengths(rules, coder.size)
                sizes = np.concatenate([np.ones(coder.size, np.int64), lengths])[symbols]
                ends = np.searchsorted(np.cumsum(sizes), bounds[1:]) + 1
                ids_of = batch.column("id")[begin:stop].to_pylist()
                yield pa.RecordBatch.from_pylist([{
                    "shard": batch.column("shard")[0].as_py(), "part": part, "doc_ids": ids_of, "doc_symbols": ends.tolist(), "symbols": symbols.tobytes(),
                    "first_rule": coder.size, "rules": rules.tobytes(), "lengths": lengths.tolist(), "n_tokens": len(ids)}], _SHARD_SCHEMA)
                part += 1

    rows = keyed(docs, F.col("text")).repartitionByRange("id", "version").sortWithinPartitions("id", "version")
    rows.select("id", "text", F.spark_partition_id().alias("shard")).mapInArrow(run, SHARD).write.parquet(path, compression="zstd")


_SHARD_SCHEMA = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())),
                           ("symbols", pa.binary()), ("first_rule", pa.int32()), ("rules", pa.binary()), ("lengths", pa.list_(pa.int32())),
                           ("n_tokens", pa.int64())])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of grammar shards: ``doc_id``, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules = np.frombuffer(row["symbols"], np.uint16), np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                lengths = np.array(row["lengths"], np.int64)
                ids = decompress(symbols, rules, lengths, row["first_rule"])
                sizes = np.concatenate([np.ones(row["first_rule"], np.int64), lengths])[symbols]
                bounds = np.concatenate([[0], np.cumsum(sizes)])[[0, *row["doc_symbols"]]]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)),
                                                  split_binary(ids, bounds)], ["id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(SHARD).parquet(path)
    starts = with_starts(shards.select("shard", "part", "n_tokens"), ["shard", "part"], "n_tokens").drop("n_tokens")
    return shards.join(size_checked(starts, 24), ["shard", "part"]).drop("n_tokens") \
        .mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids binary").select(doc_id(), "start", "n_tokens", "ids")


def stored_token(spark: SparkSession, path: str, document: int, position: int) -> int | None:
    """The id at ``position`` of a document in grammar shards, without expanding the shard; None where there is none.

    Only the shard row that holds the document is fetched, with at most ``SHARD_TEXT`` of text or one document.
    """
    shard = spark.read.schema(SHARD).parquet(path).where(F.array_contains("doc_ids", F.lit(document).cast("long"))) \
        .orderBy("shard", "part").select("doc_ids", "doc_symbols", "symbols", "first_rule", "rules", "lengths").first()
    if shard is None or position < 0:
        return None
    place, ends = shard.doc_ids.index(document), [0, *shard.doc_symbols]
    symbols = np.frombuffer(shard.symbols, np.uint16)[ends[place]:ends[place + 1]]
    lengths = np.array(shard.lengths, np.int64)
    if position >= np.concatenate([np.ones(shard.first_rule, np.int64), lengths])[symbols].sum():
        return None
    return token_at(symbols, np.frombuffer(shard.rules, np.uint16).reshape(-1, 2), lengths, shard.first_rule, position)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to grammar shards, read them back and report their checksums."""
    path = work_dir(spark, "token-files")
    write_ids(documents(spark, folder), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
