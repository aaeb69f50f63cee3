"""Exact searches against plain Python on small rows: ties, copies, nulls, several lengths and empty tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusgraph.llm import blocks, lexical
from corpusgraph.llm.lexical import Postings, Statistics, ranked_documents, terms_of
from corpusgraph.llm.negatives import bit_planes, hard_negatives, scores_of, subset_sums
from corpusgraph.llm.products import SortedLists, top_products

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of a few rows, so that small tables are split as large ones are."""
    monkeypatch.setattr(blocks, "LEAST_ROWS", 10)
    monkeypatch.setattr(blocks, "HELD_ROWS", 40)
    monkeypatch.setattr(blocks, "ASKED_ROWS", 7)


def vector_rows() -> list[tuple]:
    """Made-up vectors: many ties and copies, two lengths, a repeated row, and rows that take no part."""
    pick = np.random.default_rng(3)
    rows = [(i, (pick.integers(-4, 5, 11) / 8).tolist(), int(pick.integers(3))) for i in range(150)]
    rows += [(i, rows[0][1], 1) for i in range(150, 200)]
    rows += [(i, [0.5 * (i % 3), -0.25], i % 2) for i in range(200, 215)]
    odd = [None, [], [None] * 11, [NAN] + [0.0] * 10, [INF] + [0.0] * 10]
    rows += [(i, x, 0) for i, x in enumerate(odd, 215)]
    return [*rows, rows[4], (None, rows[0][1], 1), (220, rows[1][1], None)]


def sound(rows: list[tuple]) -> dict[int, tuple]:
    return {
        i: ([math.floor(4 * x) for x in v], label) for i, v, label in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


def ranked(held: dict[int, tuple], i: int) -> list[tuple[int, int]]:
    own = held[i][0]
    return sorted((-product(v, own), j) for j, (v, _) in held.items() if j != i and len(v) == len(own))


VECTORS = "vec_id long, embedding array<double>, label int"


def test_greatest_products(spark, small_blocks):
    rows = vector_rows()
    table = spark.createDataFrame(rows, VECTORS).withColumns({"score": F.lit("x"), "vector": F.lit(1), "id": F.lit(2)})
    got = top_products(table, F.col("vec_id") % 5 == 0, k=4, scale=4).collect()
    held = sound(rows)
    expected = [
        (i, n, j, -score) for i in held if i % 5 == 0 for n, (score, j) in enumerate(ranked(held, i)[:4], 1)
    ]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_products(table.limit(0), F.lit(True)).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        top_products(spark.createDataFrame([(1, [1e30], 0)], VECTORS), F.lit(True))


def test_sorted_lists_are_left_early():
    pick = np.random.default_rng(5)
    vectors = np.floor(pick.pareto(1.0, (20_000, 6)) * 10).astype(np.int64)  # a few rows hold most of the sum
    lists = SortedLists(vectors)
    for query in (np.array([3, 1, 0, 2, 0, 1]), np.array([-1, 0, 0, 0, 0, 2]), np.zeros(6, np.int64)):
        places, scores, n_scored = lists.top(query, 5)
        order = np.lexsort((np.arange(len(vectors)), -(vectors @ query)))[:5]
        assert places.tolist() == order.tolist() and (scores == vectors[order] @ query).all()
        assert n_scored < 2000 or query.min() < 0 or not query.any()


def test_subset_sums_give_inner_products():
    pick = np.random.default_rng(7)
    vectors, anchors = pick.integers(-300, 300, (70, 13)), pick.integers(-300, 300, (5, 13))
    assert (scores_of(bit_planes(vectors, 10), subset_sums(anchors)) == anchors @ vectors.T).all()


def test_hard_negatives(spark, small_blocks):
    rows = vector_rows()
    table = spark.createDataFrame(rows, VECTORS).withColumns({"rank": F.lit("x"), "row": F.lit(1), "planes": F.lit(2)})
    got = hard_negatives(table, F.col("vec_id") % 4 == 0, 3, 2, 50, 100, scale=4).collect()
    held = {i: x for i, x in sound(rows).items() if x[1] is not None}
    expected = []
    for i in (i for i in held if i % 4 == 0):
        near = [(-score, j, held[j][1] == held[i][1]) for score, j in ranked(held, i)]
        for score, positive in [(s, j) for s, j, same in near if same][:3]:
            fits = [(s, j) for s, j, same in near if not same and 50 * score <= 100 * s <= 100 * score]
            expected += [(i, positive, n, j, score, s) for n, (s, j) in enumerate(fits[:2], 1)]
    assert expected and sorted(map(tuple, got)) == sorted(expected)
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


# Made-up texts: capitals, digits, characters beyond ASCII, copies, nothing at all and a very long one.
TEXTS = ["Red fox, red FOX", "red-hen 42", "É é ß", None, "", "...", "fox", "fox", "hen 42 42", "red " * 50_000, "zebra"]
ITEMS = [(1, "red fox fox"), (2, "É 42 hen"), (3, None), (4, "none of these"), (None, "fox"), (1, "red fox fox"), (5, "")]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(plain_terms(text))) for i, text in docs if i is not None]
    every = [Counter(plain_terms(text)) for _, text in docs]
    n_docs, n_terms = sum(map(bool, every)), sum(x.total() for x in every)
    holding = Counter(t for x in every for t in x)
    found = []
    for item, text in {x for x in items if x[0] is not None}:
        scored = []
        for i, terms in held:
            size = 25 + 75 * terms.total() * n_docs // n_terms
            scored.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (10**9 * terms[t] // (1000 * terms[t] + 8 * size)) for t in plain_terms(text) if terms[t]
            ), i))
        found += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k], 1) if s]
    return sorted(found)


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_ranked_documents(spark, monkeypatch, limit):
    monkeypatch.setattr(lexical, "QUERY_BYTES", limit * 8)
    docs = [*enumerate(TEXTS), (None, "fox")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "length": F.lit(1)})
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(map(tuple, ranked_documents(table, items, k=3).collect())) == best_documents(docs, ITEMS, 3)
    assert ranked_documents(table.limit(0), items).collect() == []
    assert ranked_documents(table, items.limit(0)).collect() == []


def test_masks_of_many_terms(spark):
    """Made-up documents over a hundred words, some of them very common; items have more terms than a mask's word."""
    pick = np.random.default_rng(9)
    words = [f"w{n}" for n in range(100)]
    share = 1 / np.arange(1, 101)
    texts = [" ".join(pick.choice(words, pick.integers(1, 60), p=share / share.sum())) for _ in range(400)]
    docs, items = list(enumerate(texts)), [(n, " ".join(words[n:])) for n in (0, 20, 90)]
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect())) == best_documents(docs, items, 10)


def test_few_groups_are_scored():
    pick = np.random.default_rng(11)
    holds = pick.random((5000, 6)) < [0.9, 0.6, 0.3, 0.05, 0.02, 0.01]
    terms = [np.flatnonzero(x).tolist() for x in holds]
    batch = pa.RecordBatch.from_arrays([
        pa.array(range(5000)), pa.array(pick.integers(50, 60, 5000)), pa.array(terms, pa.list_(pa.int32())),
        pa.array([[1] * len(x) for x in terms], pa.list_(pa.int32())),
    ], ["id", "length", "terms", "times"])
    stats = Statistics(5000, 275_000, holds.sum(axis=0))
    weights = stats.weights()
    places, scores, n_scored = Postings(batch, stats).top(np.arange(6), weights, weights, 10)
    assert len(places) == 10 and (np.diff(scores) <= 0).all() and n_scored < 500


def test_terms_of_a_slice():
    texts = pa.array(["a B", None, "C-d É", ""])
    first, words = terms_of(texts.slice(1))
    assert first.tolist() == [0, 0, 3, 3] and words.to_pylist() == ["c", "d", "É"]
