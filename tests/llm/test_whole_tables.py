"""Operators on whole tables against plain versions of the same work, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from geopulse.llm import mixing, packing, token_counts, warc


def library_counts(texts: list[str | None]) -> list[int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [len(model.encode(t or "")) for t in texts]


def test_token_counts_of_a_table(spark):
    texts = [None, "", "one two", "é" * 30, "long " * 5000, "one two"]
    docs = spark.createDataFrame([(k or None, t, "own") for k, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    found = token_counts.token_counts(docs)
    wanted = [(k or None, len((t or "").encode()), n, n > 4096) for (k, t), n in zip(enumerate(texts), library_counts(texts), strict=True)]
    assert Counter(map(tuple, found.collect())) == Counter(wanted) and any(w[3] for w in wanted)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 511, 512, 513, 9000])
def test_token_counts_inside_long_words(size):
    draw = random.Random(size)
    texts = ["a" * size, "".join(draw.choices("abcde", k=size)), "=-" * size, "漢字" * size, " " * size, "the" * size + " end"]
    counter = token_counts.transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_archives_equal_brute_force(spark, tmp_path):
    draw = random.Random(3)
    pages = [(k, f"http://host/{k}", draw.choice([None, "", "\r\n\r\n", "<p>é</p>", "0\r\n\r\n", "x" * draw.randrange(9000), "same " * 3000])) for k in draw.sample(range(1000), 150)]
    first: dict[str, int] = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page)
    wanted = set()
    for page, _, html in pages:
        payload, origin = (html or "").encode(), first[html or ""]
        kind = ("response", None) if origin == page else ("revisit", origin)
        wanted.add((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), f"{tmp_path}/warc", segment=700)
    found = warc.read_archives(spark, f"{tmp_path}/warc").collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == wanted and len(found) == len(pages)
    assert all(bytes(r.payload).decode() == next(p[2] or "" for p in pages if p[0] == r.page_id) for r in found if r.record_type == "response")


def test_pieces_of_cut_documents_join_to_their_ids(spark):
    from tokenizers import Tokenizer

    draw = random.Random(9)
    texts = [" ".join(draw.choices(["alpha", "beta", "12.5%", "漢字", "x"], k=n)) for n in (5, 900, 3000, 7000, 0, 40)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == key]
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], np.uint32)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert [p.start for p in own] == (np.cumsum([p.length for p in own]) - [p.length for p in own]).tolist()
    assert len(pieces) > len(texts)


def test_chances_that_are_settled_stay():
    assert mixing.land(np.array([0.0, 1.0]), np.array([5, 7])).tolist() == [0, 1]
    assert mixing.land(np.array([0.5, 1.0, 0.5]), np.array([5, 7, 5])).sum() == 2


def test_pipeline_keeps_clean_texts_and_drops_copies(spark):
    """Each stage works on what the one before it kept."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(3000)]
    prose = ["\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(12)) for _ in range(60)]
    texts = [*prose, *prose[:5], prose[6] + " One more line ends here.", "too short", None, "# $ %\n" * 40]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["quality rules"](spark, docs, "").cache()
    assert {r.doc_id for r in clean.select("doc_id").collect()} == set(range(66))
    alone = stages["near duplicates"](spark, clean, "").cache()
    assert {r.doc_id for r in alone.select("doc_id").collect()} == set(range(60))
    left = stages["repeated passages"](spark, alone, "").cache()
    mixed = stages["source mix"](spark, left, "").cache()
    assert docs.columns == clean.columns == alone.columns == left.columns == mixed.columns
    kept = {r.text for r in left.collect()}
    assert len(kept) == 60 and {r.text for r in mixed.collect()} <= kept
    packed = stages["packed sequences"](spark, mixed, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed.select("doc_id").collect()} and all(isinstance(r.ids_crc32, int) for r in packed)
    assert zlib.crc32(b"") not in {r.ids_crc32 for r in packed}
