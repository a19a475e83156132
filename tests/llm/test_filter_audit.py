"""The audit of filters against applying every order one document after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from geopulse.llm import filter_audit

DOCS = "doc_id long, text string, lang string, quality string, hash string, mask int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long = " ".join(f"w{k}" for k in range(120))  # made-up texts, one for each mix of failures
    texts = [long, long, f"{long} 50%", "short", "short", "", None, "AB CD", "a " * 150, "A " * 150, f"{long}\n#", f"{long} x", long.upper(), "A|" * 9,
             " ".join(f"w{k % 80}" for k in range(100)), " ".join(f"w{k % 79}" for k in range(100)), "Abcdefghij", "Abcdefghi", "é é"]
    return [(k, t, ("en", "de", None, "")[k % 4], "q", "h", 1) for k, t in enumerate(texts * 2)]


LABELS = [(0, 1, 0), (1, 1, 1), (5, None, 1), (8, 1, None), (19, 1, 1), (20, 0, 1), (999, 1, 1), (None, 1, 1)]


def plain_audit(rows: list[tuple]) -> Counter:
    labels, first, failed = {r[0]: r[1:] for r in LABELS if r[0] is not None}, {}, []
    for key, text, lang, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first.setdefault(text, key) < key}
        failed.append((lang or "", {name for name in fails if fails[name]}, labels.get(key, (None, None))))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in failed}:
            left = [f for f in failed if f[0] == part]
            whole = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[part, name] += len(gone)
                out[part, order, step] = (len(left), len(gone), sum(name in f[1] for f in whole) - len(gone), sum(f[1] == {name} for f in whole),
                                          sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone))
    return Counter((*key, *value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items())


def test_every_order(spark, rows):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(spark.createDataFrame(rows, DOCS).repartition(3), labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert Counter(map(tuple, found.collect())) == plain_audit(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "same", None), (4, "same", None), (4, "same", None), (5, "other", None), (5, "other", None), (6, "other", None)]
    found = filter_audit.failure_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("mask >= 16").collect()
    assert sorted(r.id for r in found) == [4, 4, 6]


def test_no_documents(spark, rows):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame(rows, DOCS).limit(0), labels).count() == 0


def test_prepass_clears_unique_texts(spark):
    rows = [(k, f"text {k if k < 900 else 0}") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "xxhash64(text) AS hash")
    found = {r.doc_id for r in filter_audit.possible_repeats(docs, docs.select("hash")).collect()}
    assert {0, *range(900, 1000)} <= found and len(found) < 200
