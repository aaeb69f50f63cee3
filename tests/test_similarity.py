"""Near duplicates, sketches and attribution against brute-force answers."""

from __future__ import annotations

import itertools
import random

import pytest
from corpusgraph.operators import sketches


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_length_quantiles(spark):
    # Made-up documents with 0 to 99 terms each, one document without terms.
    rows = [(str(i), "x " * i) for i in range(100)]
    frame = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r.q: r.terms for r in sketches.approx_article_length_quantiles(frame).collect()}
    lengths = sorted(range(100))
    for q, v in got.items():
        rank = lengths.index(v) + 1
        assert abs(rank - -(-q * 100 // 1)) <= 1
