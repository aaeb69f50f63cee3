"""Approximate book queries stay within their error bounds on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusgraph.functions.text import book_tokens
from corpusgraph.operators import sketches
from corpusgraph.plans import _inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def books(spark, data_dir, request):
    return _inputs.books(spark, os.path.join(data_dir, request.param))


def test_distinct_per_year_within_two_percent(books):
    exact = {
        r.year: r.n
        for r in books.select("year", F.explode(book_tokens("body")).alias("w"))
        .groupBy("year")
        .agg(F.count_distinct("w").alias("n"))
        .collect()
    }
    got = {r.year: r.distinct_unigrams for r in sketches.approx_distinct_unigrams_by_year(books).collect()}
    assert got.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.02 * n


def test_top_unigrams_bounds(books):
    counts = {
        r.w: r.c
        for r in books.select(F.explode(book_tokens("body")).alias("w")).groupBy("w").agg(F.count("*").alias("c")).collect()
    }
    ordered = sorted(counts.values(), reverse=True)
    c100 = ordered[min(99, len(ordered) - 1)]
    got = {r.ngram: r.occurrences for r in sketches.approx_top_unigrams(books).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.01 * counts[w]
        assert counts[w] >= 0.99 * c100
    for w, c in counts.items():
        if c > 1.01 * c100:
            assert w in got
