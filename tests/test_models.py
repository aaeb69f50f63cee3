"""Clusters, year estimates and click distances against plain-Python answers."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from corpusgraph.operators import models


def plain_clusters(weights, k, rounds):
    docs = collections.defaultdict(dict)
    for doc, term, x in weights:
        if x:
            docs[doc][term] = x

    def unit(v):
        size = math.sqrt(sum(x * x for x in v.values()))
        return {t: x / size for t, x in v.items()}

    docs = {d: unit(v) for d, v in docs.items()}
    centres = [docs[d] for d in sorted(docs)[:k]]
    for _ in range(rounds):
        placed = {}
        for d, v in docs.items():
            dots = [sum(x * c.get(t, 0.0) for t, x in v.items()) for c in centres]
            best = max(range(len(dots)), key=lambda i: (round(dots[i], 12), -i))
            placed[d] = (best + 1, dots[best])
        for i in range(len(centres)):
            total = collections.Counter()
            for d, (c, _) in placed.items():
                if c == i + 1:
                    total.update(docs[d])
            centres[i] = unit(total) if total else centres[i]
    return placed


@pytest.mark.parametrize("k", [3, 40])
def test_clusters_match_plain_rounds(spark, k):
    rng = random.Random(3)
    # Made-up weights of three topics with words of their own and shared ones.
    rows = [
        (f"d{i:02d}", t, round(rng.random() + 0.1, 3))
        for i in range(24)
        for t in {f"t{i % 3}-{rng.randrange(6)}" for _ in range(4)} | {f"all{rng.randrange(4)}"}
    ]
    rows += [("zero", "all0", 0.0), ("d00", "t0-0x", 1.0), ("alone", "nowhere", 1.0)]
    got = models.article_clusters(spark.createDataFrame(rows, "doc_id string, term string, tfidf double"), k, 4)
    want = plain_clusters(rows, k, 4)
    got = {r.doc_id: (r.cluster, r.similarity) for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(got[d][0] == want[d][0] and got[d][1] == pytest.approx(want[d][1]) for d in want)


@pytest.mark.parametrize("most", [7, 40])
def test_clusters_over_many_blocks(spark, monkeypatch, most):
    monkeypatch.setattr(models, "ENTRIES_A_BLOCK", most)
    rng = random.Random(8)
    # Made-up weights: documents without a common term, and one centre that nothing else is near to.
    rows = [(f"d{i:02d}", f"t{t}", round(rng.random() + 0.1, 3)) for i in range(30) for t in rng.sample(range(25), 4)]
    rows += [("a lone one", "nowhere", 1.0), ("a twin", "t1", 2.0), ("a twin too", "t1", 3.0)]
    found = models.article_clusters(spark.createDataFrame(rows, "doc_id string, term string, tfidf double"), 5, 5)
    want = plain_clusters(rows, 5, 5)
    assert {r.doc_id: r.cluster for r in found.collect()} == {d: c for d, (c, _) in want.items()}


def test_rounds_send_terms_and_not_entries(spark):
    vectors = spark.range(3000).select(
        F.format_string("d%d", F.col("id") % 300).alias("doc_id"), F.format_string("t%d", F.col("id") % 7).alias("term"), F.lit(0.5).alias("x")
    )
    packed = models._packed_documents(vectors, 4)
    assert packed.agg(F.sum(F.size("docs")), F.sum(F.size("terms"))).first()[:] == (300, 7)
    packed.unpersist()


def test_no_weights_give_no_clusters(spark):
    assert models.article_clusters(spark.createDataFrame([], "doc_id string, term string, tfidf double")).count() == 0


def test_year_by_wording(spark):
    def book(name, day, year, body):
        return name, dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc), year, body

    rng = random.Random(5)
    # Made-up books: each period prefers a word of its own.
    words = {1800: "thou", 1850: "steam", 1900: "motor"}
    rows = []
    for i in range(30):
        year = list(words)[i % 3]
        body = [words[year]] * 3 + rng.choices([*words.values(), "the", "and"], k=8)
        rows.append(book(f"b{i:02d}", i % 28 + 1, str(year), " ".join(body)))
    rows += [book("u1", 9, "", "motor motor the"), book("u2", 9, "189", "unheard words"), book("u3", 2, "1900\n", "steam")]
    books = spark.createDataFrame(rows, "book_id string, modified_at timestamp, year string, body string")
    smoothing = 5.0
    counts, share = collections.defaultdict(collections.Counter), collections.Counter()
    for _, at, year, body in rows:
        if year in map(str, words) and at.day > 6:
            counts[int(year)].update(body.split())
            share.update(body.split())
    want = {}
    for name, at, year, body in rows:
        dated = year in map(str, words)
        known = [w for w in body.split() if w in share]
        if (dated and at.day > 6) or not known:
            continue
        score = {
            y: sum(math.log((c[w] + smoothing * share[w] / share.total()) / (c.total() + smoothing)) for w in known)
            for y, c in counts.items()
        }
        best = min(score, key=lambda y: (-round(score[y], 6), y))
        want[name] = ("held_out" if dated else "undated", int(year) if dated else None, best)
    estimates = models.book_year_by_wording(books, smoothing)
    assert {r.book_id: (r.split, r.year, r.estimate) for r in estimates.collect()} == want
    errors = models.year_errors(books, estimates).first()
    assert errors.model_error < errors.median_error
