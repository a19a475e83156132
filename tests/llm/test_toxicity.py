"""Toxicity scores: accuracy on held-out texts, interactions of terms, and odd rows. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from geopulse.llm import toxicity

DOCS = "doc_id long, text string, score double, id long"
LABELS = "doc_id long, toxic int, quality int"


def test_held_out_texts(spark, tmp_path):
    draw = random.Random(1)
    table = []
    for k in range(1500):
        words = [f"plain{draw.randrange(3000)}" for _ in range(draw.choice([20, 60, 900]))]
        if k % 6 == 0:
            words += draw.sample([f"Insult{j}," for j in range(8)], 4)
        draw.shuffle(words)
        table.append((k, " ".join(words), 0.0, 0))
    odd = [(2000, None, None, None), (2001, "", None, None), (2002, " ,; ", None, None), (None, "plain1 insult1 insult2", None, None)]
    spark.createDataFrame([*table, *odd, table[0]], DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k % 6 == 0), None) for k in range(1500)]
    spark.createDataFrame([*labels, (3, None, None), (None, 1, None), (2000, 0, 1), (2001, None, 1)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.score_toxicity_job(spark, str(tmp_path)).collect()
    assert len(found) == 1505 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 1500]
    assert {r.doc_id for r in found if r.held_out} == {k for k in [*range(1500), 2000, 2001, 2002] if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in held) > 0.97 * len(held)
    assert len({r.score for r in found if r.doc_id in (2000, 2001, 2002)}) == 1


def test_pairs_of_terms_are_learned():
    """Neither word of a pair says anything alone, so an additive model would be right half of the time."""
    draw, texts, toxic = random.Random(2), [], []
    for _ in range(3000):
        insult, group = draw.choice("12"), draw.choice("12")
        texts.append(" ".join([f"a{insult}", f"b{group}", *(f"n{draw.randrange(2000)}" for _ in range(15))]))
        toxic.append(int(insult == group))
    places, bounds = toxicity.terms(pa.array(texts))
    parts = np.split(places, bounds[1:-1])
    machine = toxicity.train(parts[:2400], np.array(toxic[:2400]), np.ones(2400))
    scores = machine.score(np.concatenate(parts[2400:]), bounds[2400:] - bounds[2400])
    assert ((scores >= 0.5) == np.array(toxic[2400:])).mean() > 0.9


def test_terms_are_distinct_words_without_punctuation():
    places, bounds = toxicity.terms(pa.array(["Fool! fool, (FOOL) it's", None, "--", "fool it's"]))
    assert np.diff(bounds).tolist() == [2, 0, 0, 2] and places[:2].tolist() == places[2:].tolist()


@pytest.mark.parametrize("labels", [[], [(1, 0, None), (2, 0, None)], [(1, 1, None)]])
def test_without_both_kinds_of_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b", None, None), (2, None, None, None)], DOCS)
    scores = {r.score for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
    assert toxicity.score_toxicity(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0
