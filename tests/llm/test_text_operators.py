"""The text operators against plain Python on small tables with nulls, ties and repeated rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geopulse.llm import encoding, fingerprints, grammar, mixing, packing, quality, scoring, substrings, tables, token_counts, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, extra string, id string, n_chars long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: random prose, near copies, a shared passage and odd cases."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 120))) + "." for _ in range(20)]
    passage = " ".join(draw.choices(words, k=40))
    texts = [*prose, *(p.replace("w1 ", "W1  ") + "\nlast line." for p in prose[:6]), prose[7], prose[7],
             *(f"{prose[k][:150]} {passage}\n{prose[k + 1][:200]}" for k in range(9, 13)),
             None, "", " \n\t", "a b", "A  b", "x " * 300, "é ß 漢字 <|endoftext|> don't 12.5%", "word" * 3000]
    table = [(k, t, f"s{k % 3}" if k % 7 else None, "e", "own", None) for k, t in enumerate(texts)]
    return [*table, table[3], (None, "no id", None, None, None, None), (2, "same id, other text", "s1", None, None, 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def same(found: list, wanted: list) -> None:
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def test_passages(docs, rows, empty):
    words = [WORD.findall(r[1] or "") for r in rows]
    starts = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    wanted = []
    for row, w in zip(rows, words, strict=True):
        gone = {j for k in range(len(w) - 34) if starts[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        wanted.append((row[0], len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    same(substrings.removal_report(docs).collect(), wanted)
    assert substrings.without_repeats(docs).columns == docs.columns
    assert substrings.removal_report(empty).count() == substrings.without_repeats(empty).count() == 0


def test_quality(docs, rows, empty):
    wanted = []
    for row in rows:
        text = row[1] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        wanted.append((row[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again),
                       len(w) < 50 or 100 * len(again) > 50 * len(w)))
    found = quality.line_quality(docs)
    same(found.select("doc_id", *quality.STATISTICS, "base_failed").collect(), wanted)
    assert found.where("kept and base_failed").count() == 0
    assert quality.keep_clean(docs).columns == docs.columns and quality.keep_clean(empty).count() == 0


def test_junk_lines_go_and_clean_text_stays(spark):
    clean = "\n".join(" ".join(f"word{k * 7 + j}" for j in range(7)) + "." for k in range(12))
    junk = "home | news | sport | login | help"
    found = quality.keep_clean(spark.createDataFrame([(1, clean, None), (2, f"{junk}\n{clean}", 9), (3, f"{junk}\n" * 40, 9)],
                                                     "doc_id long, text string, n_chars int"))
    same(found.collect(), [(1, clean, None), (2, clean, len(clean))])


def plain_targets(sizes: dict) -> dict:
    """Targets of the sources by plain repetition: who would get over 3 times its size stops there, the rest share on."""
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    stopped: dict = {}
    while True:
        rest, shares = sum(sizes.values()) - sum(stopped.values()), sum(w for s, w in weight.items() if s not in stopped)
        given = {s: rest * w / shares for s, w in weight.items() if s not in stopped}
        over = [s for s, x in given.items() if x > 3 * sizes[s]]
        if not over:
            return stopped | given
        stopped |= {s: 3 * sizes[s] for s in over}


def test_mixing_meets_targets(spark, docs, rows, empty):
    found = mixing.mix_sources(docs).toPandas()
    found["taken"] = found["copies"] * found["size"]
    sizes: Counter = Counter()
    for r in rows:
        sizes[r[2]] += len(WORD.findall(r[1] or ""))
    targets = {sizes[s]: t for s, t in plain_targets(sizes).items()}
    totals = found.groupby(["source_size", "target"])["taken"].sum()
    assert len(totals) == len(sizes)
    for (size, target), taken in totals.items():
        assert target == pytest.approx(targets[size]) and abs(taken - target) <= 60  # the smallest texts with many words have 60
    assert (found["copies"] <= 3).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(found[["id", "version", "copies"]].values.tolist()) == sorted(again[["id", "version", "copies"]].values.tolist())
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_the_mix_holds_whole_documents(spark):
    draw = random.Random(6)  # made-up texts with line breaks, one of them long
    table = [(k, "\n".join(f"w{draw.randrange(99)}  x" for _ in range(draw.randint(5, 60) if k else 4000)), f"s{k % 3}", "clash") for k in range(900)]
    found = mixing.mixed_documents(spark.createDataFrame(table, "doc_id long, text string, source string, __text string")).collect()
    texts = {r[0]: r[1] for r in table}
    assert all(r.text == texts[r.doc_id] for r in found) and max(Counter(r.doc_id for r in found).values()) <= 3
    sizes = {s: sum(len(t.split()) for _, t, source, _ in table if source == s) for s in ("s0", "s1", "s2")}
    for source, target in plain_targets(sizes).items():
        assert sum(len(r.text.split()) for r in found if r.source == source) == pytest.approx(target, rel=0.005)


def test_balanced_moves_keep_both_totals():
    size = np.random.default_rng(1).integers(1, 500, 300)
    after = mixing.settle(np.full(300, 0.37), size, np.random.default_rng(2))
    assert abs(after.sum() - 111) < 1e-6 and abs((after * size).sum() - 0.37 * size.sum()) < 1e-3
    assert ((after > 1e-6) & (after < 1 - 1e-6)).sum() <= 2
    landed = mixing.land(after, size)
    assert set(landed) <= {0, 1} and abs((landed * size).sum() - 0.37 * size.sum()) <= size.max() / 2


def library_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text or "", add_special_tokens=False).ids


ODD_TEXTS = [None, "", " ", "  a  b \n\n c", "a<|endoftext|>b", "x y   z", "don't can't 'S 's''s a.'s x'.s", ".!?'d'll ..a", "«a» é, ×2 ÷b", "漢字 🙂 12.5%"]


def test_ids_equal_the_library():
    ids, bounds = encoding.encoder("byte_bpe_50k.json", None).encode(pa.array(ODD_TEXTS), 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [[*library_ids(t), 2] for t in ODD_TEXTS]


def test_counts_equal_the_library():
    counter = token_counts.transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, "▁a ▁ b", "x" * 3000, "ab" * 900 + " c", "<s> </s>", "    indented\n\tcode"]
    assert counter.count(pa.array(texts)).tolist() == [len(counter._model.encode(t or "")) for t in texts]


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    grammar.write_ids(docs, f"{tmp_path}/ids")
    found = grammar.read_ids(spark, f"{tmp_path}/ids").orderBy("start").collect()
    same([(r.doc_id, r.n_tokens, bytes(r.ids)) for r in found],
         [(r[0], len(ids), np.array(ids, np.uint32).tobytes()) for r in rows for ids in [[*library_ids(r[1]), 2]]])
    assert [r.start for r in found] == (np.cumsum([r.n_tokens for r in found]) - [r.n_tokens for r in found]).tolist()


def test_single_ids_from_stored_files(spark, docs, rows, tmp_path):
    grammar.write_ids(docs, f"{tmp_path}/ids")
    for key in (0, 9, 34, 35):
        ids = [*library_ids(next(r[1] for r in rows if r[0] == key)), 2]
        assert [grammar.stored_token(spark, f"{tmp_path}/ids", key, k) for k in (0, len(ids) // 2, len(ids) - 1)] == [ids[0], ids[len(ids) // 2], 2]
        assert grammar.stored_token(spark, f"{tmp_path}/ids", key, len(ids)) is None
    assert grammar.stored_token(spark, f"{tmp_path}/ids", 10 ** 6, 0) is None


def test_grammar_gives_any_id():
    ids = np.tile([5, 6, 7, 5, 6, 2], 200).astype(np.uint32)
    symbols, rules = grammar.compress(ids, 100, 2)
    lengths = grammar.rule_lengths(rules, 100)
    assert len(symbols) < len(ids) / 2 and (grammar.decompress(symbols, rules, lengths, 100) == ids).all()
    assert [grammar.token_at(symbols, rules, lengths, 100, k) for k in range(20)] == ids[:20].tolist()


def test_packing_is_gapless(docs, rows, empty):
    found = packing.pack(docs).orderBy("sequence_id", "offset").collect()
    place = 0
    for piece in found:
        assert piece.sequence_id * packing.LENGTH + piece.offset == place and len(piece.ids) == 4 * piece.length
        place += piece.length
    assert place == sum(len(library_ids(r[1])) + 1 for r in rows)
    whole = {(r.doc_id, zlib.crc32(r.ids)) for r in found if r.length == r.doc_tokens}
    assert (3, zlib.crc32(np.array([*library_ids(rows[3][1]), 1], np.uint32).tobytes())) in whole
    assert packing.pack(empty).count() == 0


def test_neighbours_on_the_curve_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = grid[np.argsort(packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_fingerprints(docs, rows, empty):
    found = fingerprints.fingerprints(docs).collect()
    assert len(found) == len(rows) and fingerprints.fingerprints(empty).count() == 0
    ordered = sorted((r for r in rows if r[0] not in (None, 2, 3)), key=lambda r: r[0])
    cut = lambda t: set(re.findall(r"[^\n]{1,256}", t))
    by_id = {r.doc_id: r for r in found}
    for own, after in zip(ordered, ordered[1:], strict=False):
        if after[0] == own[0] + 1:
            text, following = own[1] or "", after[1] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            row = by_id[own[0]]
            assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            both = cut(text) | cut(following)
            assert row.near_next == pytest.approx(len(cut(text) & cut(following)) / len(both) if both else 1.0)
            assert (row.fingerprint == row.edited_fingerprint) == (cut(text) == cut(edited))


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/ b", "<p>same</p>"), (2, None, "<p>same</p>"), (7, "u", None), (8, "u", ""), (9, "u", "é\r\n\r\n" * 4000), (None, "u", "lone"), (2, None, "<p>same</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc", segment=1000)
    found = warc.read_archives(spark, f"{tmp_path}/warc").collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == Counter(
        [(5, "revisit", 2), (2, "response", None), (2, "response", None), (7, "response", None), (8, "revisit", 7), (9, "response", None), (None, "response", None)])
    assert all(r.payload_bytes == len(h.encode()) and r.payload_digest == warc.digest(h.encode())
               for r in found for h in [next(p[2] or "" for p in pages if p[0] == r.page_id)])


def test_revisits_name_the_record_of_their_response(spark, tmp_path):
    pages = [(k, f"http://a/{k}", ("x" * 3000, "y", "", None)[k % 4]) for k in range(40)]
    pages += [(0, "u", "y"), (50, None, "twice"), (50, None, "twice"), (51, None, "twice")]  # an id of two pages, and a whole repeat
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{tmp_path}/warc", segment=1000)
    found = [fields for file in tmp_path.glob("warc/part-*") for fields, _ in warc.records(gzip.decompress(file.read_bytes()))]
    records = {fields["WARC-Record-ID"]: fields for fields in found}
    assert len(records) == len(found)
    revisits = [fields for fields in found if fields["WARC-Type"] == "revisit"]
    for fields in revisits:
        if fields["X-Refers-To-Page-ID"] == "50":
            assert "WARC-Refers-To" not in fields
            continue
        response = records[fields["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response" and response["X-Page-ID"] == fields["X-Refers-To-Page-ID"]
        assert response["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
    # Of each payload, the smallest page is the response: 40 + 1 rows with three payloads, and one copy of the repeat.
    assert len(revisits) == 41 - 3 + 1
    assert {r.payload_bytes for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()} == {0, 1, 5, 3000}


def test_scores_tell_the_target_apart(spark):
    draw = random.Random(3)
    plain, other = [f"a{k}" for k in range(60)], [f"b{k}" for k in range(60)]
    table = [(k, " ".join(draw.choices(plain if k % 2 else other, k=80))) for k in range(200)] + [(900, None), (901, "")]
    found = scoring.score_by_difference(spark.createDataFrame(table, "doc_id long, text string"),
                                        spark.createDataFrame([(k,) for k in range(1, 100, 2)], "doc_id long")).collect()
    held_out = {r.doc_id: r.score for r in found if 100 <= r.doc_id < 200}
    assert max(s for k, s in held_out.items() if k % 2) < min(s for k, s in held_out.items() if not k % 2)
    assert all(r.score is None for r in found if r.doc_id >= 900)


def test_scores_of_nothing(docs, empty):
    ids = docs.select("doc_id")
    assert scoring.score_by_difference(empty, ids).count() == scoring.score_by_difference(empty, ids.limit(0)).count() == 0
    assert all(r.score is None for r in scoring.score_by_difference(docs.where("doc_id = 900 or text is null"), ids).collect())


@pytest.mark.parametrize("piece_text", [8 << 20, 4096])
def test_scores_count_every_pair_alone(spark, rows, piece_text):
    draw = random.Random(4)
    long = [(k, " ".join(f"v{draw.randrange(10 ** 6)}" for _ in range(20000))) for k in range(50, 60)]  # made-up words, most of them once
    large = [((1 << 60) + k, f"large id {k}") for k in range(4)]
    table, target = [*(r[:2] for r in rows), *long, *large], {2, 3, 5, 52, 999, (1 << 60) + 1}
    words = [WORD.findall(text or "") for _, text in table]
    vocabulary = len({x for w in words for x in w})

    def losses(chosen: list[list[str]]) -> list[float | None]:
        single, before = Counter(x for w in chosen for x in w), Counter(x for w in chosen for x in ["", *w][:len(w)])
        pairs, total = Counter(p for w in chosen for p in zip(["", *w], w, strict=False)), sum(map(len, chosen))
        chance = lambda a, b: (pairs[a, b] + 2 * (single[b] + 0.5) / (total + 0.5 * vocabulary)) / (before[a] + 2)
        return [-sum(np.log(chance(a, b)) for a, b in zip(["", *w], w, strict=False)) / len(w) if w else None for w in words]

    wanted = zip((r[0] for r in table), map(len, words), losses([w for r, w in zip(table, words, strict=True) if r[0] in target]), losses(words), strict=True)
    found = scoring.score_by_difference(spark.createDataFrame(table, "doc_id long, text string"),
                                        spark.createDataFrame([(k,) for k in [*target, 3, None]], "doc_id long"), piece_text).collect()
    shown = lambda table: [(r[0], r[1], *(None if x is None else round(float(x), 6) for x in r[2:4])) for r in table]
    same(shown(found), shown(wanted))
    assert all(r.score is None if r.n_words == 0 else r.score == pytest.approx(r.target_loss - r.background_loss) for r in found)
