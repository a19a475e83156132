"""Compression of vectors to short codes: one codebook for each quarter of the dimensions.

Lloyd's algorithm runs on cover trees. Vectors are cut into blocks, and in each block every
quarter has a tree: a node covers the points within its radius of its centre, its children
halve that radius and lie further apart than it. The points of a node stand side by side, so
the difference of two cumulative sums gives their sum.

A round sends the codebooks to the blocks and walks down the trees. If the second nearest
entry is farther from a node's centre than the nearest by more than twice the radius, the
triangle inequality gives the whole node to the nearest entry. Only undecided nodes are opened,
and what stays undecided to the end is compared point by point. A task returns a count and a sum for each
entry, which Spark adds up; the driver holds nothing but the codebooks.

Distances are exact in whole numbers, and ties go to the lower entry. Vectors that are null or
hold null or non-finite components are left out, and so are those whose length differs from
that of the smallest id or that cannot be cut into four. Components above 65536 are cut to that value. With
fewer vectors than entries, the codebooks are as small as the table; without any, the result
is empty. Repeated rows are coded one by one; a null label is a label of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import ship_package, size_checked, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 26
BLOCK = 2048  # vectors in one set of trees
FEWEST = 8  # points for each child, on average, that make a level worth its nodes
_EXACT = 1 << 22  # up to here, sums of squares are exact in double precision


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors."""
    large = max((int(np.abs(x).max()) for x in (points, entries) if x.size), default=0)
    kind = np.float64 if large <= _EXACT else object
    a, b = points.astype(kind), entries.astype(kind)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class CoverTree:
    """A cover tree over the rows of ``points``, as arrays with one item per node.

    ``order[low:high]`` are the points of a node, ``centre`` is one of them; ``child`` is the
    first of its ``children`` nodes, which follow each other. Levels that would hardly hold
    fewer nodes than points are skipped; at the end, each distinct point is a node of radius 0.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        reach = float(np.sqrt(float(squares(points, points[:1]).max()))) if len(points) else 0.0
        nodes = [[0, 0, len(points), reach, 0, 0]]  # centre, low, high, radius, child, children
        at = 0
        while at < len(nodes):
            centre, low, high, radius, *_ = nodes[at]
            if radius > 0:
                members = self.order[low:high]
                parts = self._net(points, members, centre, radius / 2) or self._distinct(points, members)
                nodes[at][4:] = len(nodes), len(parts)
                for middle, inside, reach in parts:
                    self.order[low:low + len(inside)] = inside
                    nodes.append([middle, low, low + len(inside), reach, 0, 0])
                    low += len(inside)
            at += 1
        table = np.array(nodes, float)
        self.radius = table[:, 3]
        self.centre, self.low, self.high, self.child, self.children = table[:, [0, 1, 2, 4, 5]].astype(np.int64).T

    @staticmethod
    def _net(points: np.ndarray, members: np.ndarray, centre: int, radius: float) -> list[tuple]:
        """Children around points that are further apart than ``radius``, the node's centre first;
        none if they are too many for their number of points."""
        rest, parts, most = members.copy(), [], len(members) // FEWEST
        values = points[members].astype(float)
        while len(rest):
            if len(parts) == most:
                return []
            away = np.sqrt(((values - points[centre]) ** 2).sum(1))
            near = away <= radius
            parts.append((centre, rest[near], float(away[near].max())))
            rest, values = rest[~near], values[~near]
            centre = rest[0] if len(rest) else -1
        return parts

    @staticmethod
    def _distinct(points: np.ndarray, members: np.ndarray) -> list[tuple]:
        _, group = np.unique(points[members], axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        cuts = np.flatnonzero(np.diff(group.ravel()[order])) + 1
        return [(inside[0], inside, 0.0) for inside in np.split(members[order], cuts)]


def assign(points: np.ndarray, tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes given whole to an entry: their bounds ``low`` and ``high`` in the tree's order, and the entry."""
    found, nodes = [], np.arange(min(1, len(points)))
    while len(nodes):
        exact = squares(points[tree.centre[nodes]], entries)
        away = np.sqrt(exact.astype(float))
        gap = np.partition(away, 1, 1)[:, 1] - away.min(1) if len(entries) > 1 else np.full(len(nodes), np.inf)
        sure = (tree.radius[nodes] == 0) | (gap > 2 * tree.radius[nodes] + 1e-6 * (1 + away.min(1)))
        given = nodes[sure]
        found.append((tree.low[given], tree.high[given], exact[sure].argmin(1)))
        divided = nodes[~sure]
        size = tree.children[divided]
        nodes = np.repeat(tree.child[divided] - np.cumsum(size) + size, size) + np.arange(size.sum())
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


TREE = [("radius", np.float64), *((name, np.int16) for name in ("order", "centre", "low", "high", "child", "children"))]
BLOCKS = "ids array<bigint>, labels array<string>, points binary, trees array<array<binary>>"


def _packed(tree: CoverTree) -> list[bytes]:
    return [getattr(tree, name).astype(kind).tobytes() for name, kind in TREE]


def _unpacked(held: list[bytes]) -> CoverTree:
    tree = CoverTree.__new__(CoverTree)
    for (name, kind), data in zip(TREE, held, strict=True):
        setattr(tree, name, np.frombuffer(data, kind).astype(np.int64 if kind is np.int16 else kind))
    return tree


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors in whole numbers, block by block, with a tree for each quarter."""
    part = width // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("points", pa.binary()), ("trees", pa.list_(pa.list_(pa.binary())))])
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                values = rows.column("vector").flatten().to_numpy().reshape(-1, width)
                points = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int32)
                trees = [_packed(CoverTree(points[:, k:k + part])) for k in range(0, width, part)]
                yield pa.RecordBatch.from_pylist([{"ids": rows.column("vec_id").to_pylist(), "labels": rows.column("label").to_pylist(),
                                                   "points": points.tobytes(), "trees": trees}], schema)

    return stored(vectors.select("vec_id", "label", "vector").mapInArrow(run, BLOCKS), "vector-blocks")


def _improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one more round: each entry the rounded-down mean of the points next to it."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for held, trees in zip(batch.column("points"), batch.column("trees").to_pylist(), strict=True):
                points = np.frombuffer(held.as_buffer(), np.int32).reshape(-1, parts, width).astype(np.int64)
                for k, tree in enumerate(map(_unpacked, trees)):
                    low, high, entry = assign(points[:, k], tree, codebooks[k])
                    until = np.zeros((len(points) + 1, width + 1), np.int64)
                    until[1:, 0] = np.arange(1, len(points) + 1)
                    np.cumsum(points[tree.order, k], 0, out=until[1:, 1:])
                    np.add.at(total[k], entry, until[high] - until[low])
        part, entry = np.nonzero(total[:, :, 0])
        sums = total[part, entry]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "sums"])

    found = blocks.select("points", "trees").mapInArrow(run, "part int, entry int, sums array<bigint>") \
        .groupBy("part", "entry").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(width + 1))).alias("sums"))
    better = codebooks.copy()
    for part, entry, (count, *sums) in found.toLocalIterator():
        better[part, entry] = [total // count for total in sums]
    return better


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, held, trees in zip(*(batch.column(c) for c in ("ids", "labels", "points", "trees")), strict=True):
                points = np.frombuffer(held.as_buffer(), np.int32).reshape(-1, parts, width).astype(np.int64)
                codes, errors = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
                for k, tree in enumerate(map(_unpacked, trees.as_py())):
                    low, high, entry = assign(points[:, k], tree, codebooks[k])
                    order = np.argsort(low)
                    codes[tree.order, k] = np.repeat(entry[order], (high - low)[order])
                    errors += ((points[:, k] - codebooks[k][codes[:, k]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                                                 ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(run, "vec_id bigint, label string, code string, error bigint")


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` (as text) and ``vector`` (double) of the rows with finite components that can be cut in four."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector")) \
        .where(F.col("embedding").isNotNull() & finite & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0))


def compress_vectors(rows: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors and the codebooks (part, entry, component).

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. The codes have ``vec_id``, ``label``,
    ``code`` (two hex digits for each part) and ``error``, the squared distance to what the code
    stands for. The codebooks start as the vectors with the smallest ids.
    """
    vectors = usable_vectors(rows)
    first = [row.vector for row in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    width = len(first[0]) if first else PARTS
    start = np.array([v for v in first if len(v) == width], float).reshape(-1, PARTS, width // PARTS)
    codebooks = np.clip(np.floor(start * SCALE), -LARGEST, LARGEST).astype(np.int64).swapaxes(0, 1)
    blocks = _blocks(vectors.where(F.size("vector") == width), width)
    for _ in range(rounds if first else 0):
        codebooks = _improved(blocks, codebooks)
    return _coded(blocks, codebooks), codebooks


def compress_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, alone and summed over their label, and a digest of the codebooks."""
    ship_package(spark)
    codes, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "vector-label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(size_checked(totals, 32), codes["label"].eqNullSafe(totals["of"])) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
