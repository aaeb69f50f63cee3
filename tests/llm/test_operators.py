"""Operators against plain Python on small rows: nulls, empty texts, copies and clashing columns."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpusgraph.llm import queries, substrings
from corpusgraph.llm.decontaminate import find_contamination
from corpusgraph.llm.mixing import mix_sources, placed_turns
from corpusgraph.llm.neighbours import nearest_vectors
from corpusgraph.llm.pieces import PieceTable
from corpusgraph.llm.simhash import near_duplicates
from corpusgraph.llm.token_archive import Segment, pack, read_tokens, write_tokens
from corpusgraph.llm.toxicity import STEP_COST, best_passages, fit, score_toxicity
from corpusgraph.llm.warc import read_records, write_records


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts: white space runs, special strings, several scripts, nothing at all.
TEXTS = ["", None, "a  b", " a\n\n b ", "x<|endoftext|> y  <|endoftext|>", "don't  stop 12,5!!", "日本語 テスト", "é "]


def test_token_ids_equal_the_library():
    table = PieceTable(tokenizer())
    bounds, ids = table.encode(pa.array(TEXTS))
    expected = [table.tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
    assert table.counts(pa.array(TEXTS)).tolist() == list(map(len, expected))


def test_any_token_of_a_segment():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 65_535, 70_000], 3000).astype(np.uint32)
    segment = Segment(pack(ids))
    assert [segment.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist() and (segment.ids() == ids).all()


def test_archive_of_odd_rows(spark, scratch_dir):
    docs = spark.createDataFrame([(i // 2 if i else None, x) for i, x in enumerate(TEXTS)], "doc_id long, text string")
    rows = read_tokens(spark, write_tokens(docs, f"file://{scratch_dir}/t", tokenizer())).orderBy("start").collect()
    assert len(rows) == len(TEXTS) and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
    assert write_tokens(docs.limit(0), f"file://{scratch_dir}/none", tokenizer()) == []


@pytest.mark.parametrize("many", [2, 2000])
def test_repeated_passages(spark, monkeypatch, many):
    monkeypatch.setattr(substrings, "MANY", many)
    pick = np.random.default_rng(1)
    common = [f"w{x}" for x in pick.integers(0, 50, 30)]
    texts = [None, "", "short text", "z " * 40]
    texts += [" ".join([*map(str, pick.integers(0, 9**6, 25)), *common, *map(str, pick.integers(0, 9**6, 9))]) for _ in range(5)]
    texts += [texts[-1]]
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    seen = Counter(tuple(w[i : i + 12]) for w in words for i in range(len(w) - 11))
    expected = []
    for key, w in enumerate(words):
        gone = {j for i in range(len(w) - 11) if seen[tuple(w[i : i + 12])] > 1 for j in range(i, i + 12)}
        expected.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, substrings.drop_repeats(docs, window=12).collect())) == expected


def test_benchmark_hits_with_short_items(spark):
    docs = spark.createDataFrame(
        [(1, "x A b, c D e f g h i j k", 7), (2, None, 7), (3, "one Two three", 7), (4, "a b c d e f g h i", 7)],
        "doc_id long, text string, items int",
    )
    items = spark.createDataFrame([(10, "a b c d e f g h i j z"), (11, "two THREE"), (12, ""), (13, None)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()}
    assert found == {1: (12, 10, [10]), 2: (0, 0, []), 3: (3, 2, [11]), 4: (9, 0, [])}


def test_mix_meets_its_targets(spark):
    rows = [(i, "ab"[i % 2] if i % 7 else None, i % 5) for i in range(200)] + [(3, "a", None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), (3, 1, 2), (0.5, -0.5), 1.5).collect()
    taken, targets = Counter(), {}
    for r in mixed:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * (r.size or 0) and all(0 <= t.position <= 1 for t in r.turns)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] or 0 for r in rows))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)


def test_turns_are_placed_in_training_order(spark):
    rows = [(i, "ab"[i % 2], i % 5) for i in range(60)] + [(3, "a", 4), (3, "a", 4), (90, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, (3, 1), (0.5, -0.5), 0.8)
    found = placed_turns(mixed).collect()
    turns = sorted((t.place, t.position, r.doc_id) for r in found for t in r.turns)
    assert [t[0] for t in turns] == list(range(1, len(turns) + 1))
    assert [t[1:] for t in turns] == sorted(t[1:] for t in turns)
    assert any(not r.turns for r in found)  # left out of the mix, not of the result
    assert Counter((r.doc_id, r.taken) for r in found) == Counter((r.doc_id, r.taken) for r in mixed.collect())
    assert placed_turns(mixed.limit(0)).count() == 0


def test_near_duplicates_and_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (9, text + " end"), (4, "something else altogether here"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8)).round(3).tolist()
    rows = [*enumerate(vectors), (60, vectors[0]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.vec_id % 20 == 0, k=3, probes=1.0).collect()
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for query in (0, 20, 40, 60):
        scores = (unit @ unit[query]).round(12)
        expected = [int(i) for i in np.lexsort((np.arange(61), -scores)) if i != query][:3]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == expected


def test_vectors_of_odd_length_take_no_part(spark):
    # One vector of each odd length: whichever comes first, the common length counts.
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(100 + n, [1.0] * n) for n in range(3, 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id").isin(0, 103), k=2).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(0, 1), (0, 2)]


def test_archived_records_come_back(spark, scratch_dir):
    rows = [(1, "http://a\r\nX: y", "same"), (2, None, "same"), (3, "http://c", None)]
    write_records(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/w")
    found = {r.id: (bytes(r.record), bytes(r.payload)) for r in read_records(spark, f"{scratch_dir}/w").collect()}
    assert found[2][0].endswith(b"\r\n\r\nsame\r\n\r\n") and found[1][1] == b"same" and found[3][1] == b""
    assert b"WARC-Refers-To: <urn:page:2>" in found[1][0] and b"\r\nX: y" not in found[1][0]


def test_toxicity_on_held_out_texts(spark):
    pick = np.random.default_rng(3)

    def text(toxic):  # made-up words; "vile" marks the toxic texts
        words = [f"w{x}" for x in pick.integers(0, 200, 60)]
        return " ".join(words[:30] + ["vile"] * toxic + words[30:])

    model = fit(spark.createDataFrame([(text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)], "text string, label int"))
    tests = [(i, text(i % 2)) for i in range(40)] + [(40, None), (42, "")]
    found = score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert all((r.score >= 0.3) == bool(r.doc_id % 2) for r in found) and len(found) == 42


def test_passages_that_reuse_words_are_found():
    # Four forms that stand alone at first, then together twice.
    places = np.array([0, 700, 1400, 2100, 4000, 4001, 4002, 4003, 9000, 9001, 9002, 9003])
    found = best_passages(places, np.tile(np.arange(4), 3), np.full(12, 3.0), 10.0)
    assert [(p.first, p.last) for p in found] == [(4000, 4003), (9000, 9003)]
    assert all(abs(p.score - (12 - 4 * STEP_COST)) < 1e-9 for p in found)


def test_no_passage_is_better_or_left_out():
    pick = np.random.default_rng(5)
    for _ in range(300):
        n = int(pick.integers(1, 25))
        places = np.sort(pick.choice(4000, n, replace=False)).tolist()
        forms = pick.integers(0, 6, n)
        scores = pick.uniform(0.1, 4, 6)[forms]
        found = best_passages(np.array(places), forms, scores, 2.0)
        every = {}
        for a in range(n):
            for b in range(a, n):
                own = dict(zip(forms[a : b + 1], scores[a : b + 1], strict=True))
                every[places[a], places[b]] = sum(own.values()) - STEP_COST * (places[b] - places[a] + 1)
        assert all(abs(every[p.first, p.last] - p.score) < 1e-9 for p in found)
        assert abs(max(p.score for p in found) - max(every.values())) < 1e-9
        free = [x for (a, b), x in every.items() if all(b < p.first or a > p.last for p in found)]
        assert max(free, default=0) < 2.0


def test_token_files_follow_the_training_order(spark, scratch_dir):
    docs = spark.createDataFrame(
        [(i, "word " * (5 + i % 7), "en", f"s{i % 3}") for i in range(90)], "doc_id long, text string, lang string, source string"
    )
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
    mixed = spark.read.parquet(f"{scratch_dir}/mixed")
    listed = [r.doc_id for r in corpus_pipeline.encode(spark, mixed, "").orderBy("start").collect()]
    wanted = [r.doc_id for r in mixed.orderBy("training_position").collect()]
    # The sources' first documents share position 0.
    assert set(listed[:3]) == set(wanted[:3]) and listed[3:] == wanted[3:] and listed != sorted(listed)


def test_the_mix_keeps_documents_whole(spark):
    texts = {i: f"{i}  \n" + "word  " * (20 + i) for i in range(30)}
    docs = spark.createDataFrame([(i, x, f"s{i % 3}") for i, x in texts.items()], "doc_id long, text string, source string")
    sized = docs.withColumn("size", F.col("doc_id") + 21)
    targets = {r.source: r.target for r in mix_sources(
        sized, queries.SOURCE_WEIGHTS, queries.SOURCE_RAMPS, queries.MIX_SHARE, queries.MIX_REPEATS
    ).collect()}
    rows = corpus_pipeline.mix(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    for source, target in targets.items():
        assert abs(sum(r.doc_id + 21 for r in rows if r.source == source) - target) <= 26


def test_benchmark_hits_in_greek_capitals(spark):
    words = [f"ΛΟΓΟ{x}Σ" for x in "ΑΒΓΔΕΖΗΘΙΚΛΜ"]
    docs = spark.createDataFrame([(1, ".".join(words)), (2, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert {r.doc_id: r.n_hit for r in find_contamination(docs, items).collect()} == {1: 12, 2: 12}
