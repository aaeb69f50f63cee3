"""Summaries without repetition against a plain greedy choice."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from corpusgraph.operators.summary import distinct_summary
from corpusgraph.plans import articles


def greedy(sentences, weight, k=5):
    """``[(pos, gain)]`` for one document; ``sentences`` maps pos to its set of terms."""
    told, out = set(), []
    for _ in range(k):
        gains = {pos: round(sum(weight[t] for t in sorted(terms - told)), 9) for pos, terms in sentences.items()}
        pos = min(gains, key=lambda p: (-gains[p], p), default=None)
        if pos is None or gains[pos] <= 0:
            break
        out.append((pos, gains[pos]))
        told |= sentences[pos]
    return out


def choices(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.place)):
        assert r.place == len(out[r.doc_id]) + 1
        out[r.doc_id].append((r.pos, round(r.gain, 9)))
    return dict(out)


def test_every_choice_equals_the_greedy_one(spark, scratch_dir):
    # Made-up sentences over few terms, so that gains often tie; z weighs nothing.
    rng = random.Random(4)
    weight = {"a": 0.5, "b": 0.25, "c": 0.25, "d": 1.0, "e": 0.125, "f": 0.125, "z": 0.0}
    docs = {f"d{i}": [" ".join(rng.choices("abcdefz", k=rng.randint(0, 4))) for _ in range(rng.randint(1, 9))] for i in range(30)}
    docs["weightless"] = ["z", "z z"]
    sentences = spark.createDataFrame(
        [(d, pos, text) for d, texts in docs.items() for pos, text in enumerate(texts)], "doc_id string, pos int, sentence string"
    )
    weights = spark.createDataFrame([(d, t, w) for d in docs for t, w in weight.items()], "doc_id string, term string, tfidf double")
    rows = distinct_summary(sentences, weights, f"{scratch_dir}/run").collect()
    want = {d: greedy({pos: set(text.split()) for pos, text in enumerate(texts)}, weight) for d, texts in docs.items()}
    assert choices(rows) == {d: picks for d, picks in want.items() if picks}
    assert all(r.sentence == docs[r.doc_id][r.pos] for r in rows)


def test_gains_never_rise_over_odd_tables(spark, data_dir):
    found = choices(articles.summary_without_repetition(spark, os.path.join(data_dir, "odd")).collect())
    assert found
    for picks in found.values():
        gains = [gain for _, gain in picks]
        assert len(picks) <= 5 and gains == sorted(gains, reverse=True) and gains[-1] > 0


def test_no_documents(spark, scratch_dir):
    sentences = spark.createDataFrame([], "doc_id string, pos int, sentence string")
    weights = spark.createDataFrame([], "doc_id string, term string, tfidf double")
    assert distinct_summary(sentences, weights, f"{scratch_dir}/run").count() == 0
