"""Vector codes against Lloyd's algorithm in plain numpy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from geopulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string"


def plain_codes(rows: list[tuple], entries: int, rounds: int) -> tuple[dict, str]:
    kept = sorted(((r[0], [math.floor(1024 * x) for x in r[1]], r[2]) for r in rows
                   if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1)
    books = points[:entries].copy()

    def nearest() -> np.ndarray:
        return ((points[:, None] - books[None]) ** 2).sum(-1).argmin(1)

    for _ in range(rounds):
        chosen = nearest()
        for part in range(4):
            for entry in set(chosen[:, part].tolist()):
                books[entry, part] = points[chosen[:, part] == entry, part].sum(0) // (chosen[:, part] == entry).sum()
    chosen = nearest()
    error = [sum(int(((points[k, p] - books[chosen[k, p], p]) ** 2).sum()) for p in range(4)) for k in range(len(kept))]
    of_label = {label: sum(e for e, r in zip(error, kept, strict=True) if r[2] == label) for label in {r[2] for r in kept}}
    digest = hashlib.sha256(",".join(str(x) for x in books.swapaxes(0, 1).ravel()).encode()).hexdigest()
    return {r[0]: (bytes(c.astype(np.uint8)).hex(), e, of_label[r[2]]) for r, c, e in zip(kept, chosen, error, strict=True)}, digest


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(3)
    centres = random.normal(size=(9, 16))
    values = [(centres[k % 9] + random.normal(size=16) * (0.001 if k % 3 else 0.3)).astype(np.float32).tolist() for k in range(700)]
    values[40:300:2] = [values[7]] * 130  # one common vector
    odd = [None, [1.0, None, *[0.0] * 14], [float("nan")] * 16, [float("inf")] * 16, [20.0] * 16, [0.0] * 16]
    return [(3 * k, v, None if k % 5 == 0 else k % 4, "i", "c") for k, v in enumerate([*values, *odd])]


def test_codes_equal_plain_lloyd(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compress_vectors_job(spark, str(tmp_path)).collect()
    wanted, digest = plain_codes(rows, vector_codes.ENTRIES, vector_codes.ROUNDS)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == wanted and len(found) == len(wanted)
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_few_and_no_vectors(spark, rows, tmp_path):
    few = spark.createDataFrame([*rows[:5], rows[1], (None, rows[2][1], 1, None, None)], SCHEMA)
    codes, codebooks = vector_codes.compress_vectors(few)
    assert codes.count() == 7 and codebooks.shape == (4, 7, 4)
    spark.createDataFrame([(1, None, 1, None, None)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compress_vectors_job(spark, str(tmp_path)).count() == 0


def test_tree_covers_its_points_and_gives_whole_nodes():
    random = np.random.default_rng(1)
    points = np.repeat(random.integers(-9000, 9000, (6, 3)), 50, 0) + random.integers(-20, 20, (300, 3))
    tree = vector_codes.CoverTree(points)
    for centre, low, high, radius in zip(tree.centre, tree.low, tree.high, tree.radius, strict=True):
        away = np.sqrt(((points[tree.order[low:high]] - points[centre]) ** 2).sum(1))
        assert len(away) and away.max() <= radius + 1e-9
    low, high, entry = vector_codes.assign(points, tree, points[::50])
    assert (high - low).sum() == 300 and len(low) < 30
    found = np.empty(300, int)
    for a, b, e in zip(low, high, entry, strict=True):
        found[tree.order[a:b]] = e
    assert (found == ((points[:, None] - points[::50]) ** 2).sum(-1).argmin(1)).all()


def test_large_components_stay_exact():
    points = np.array([[1 << 26, 3], [(1 << 26) - 1, -(1 << 26)]])
    assert vector_codes.squares(points, points).tolist() == [[0, 1 + ((1 << 26) + 3) ** 2], [1 + ((1 << 26) + 3) ** 2, 0]]
