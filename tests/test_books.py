"""Book parsing and n-gram profiles on small hand-made books."""

from __future__ import annotations

import datetime as dt

import pytest

from corpusgraph.operators import book_stats, books
from corpusgraph.sources.books import load_books, quarantined_books

RAW = {
    "b1": "Author: Ada Stone\nRelease Date: May 4, 2001 [EBook #1234]\n*** START ***\nThe cat sat. The cat's hat!\n",
    "b2": "Author: Ben J. Stone\r\nRelease Date: June, 2001\r\n*** START ***\r\nThe cat\r\nran-off\r\n",
    "b3": "Release Date: unknown\n*** START ***\n1. Café\tcat ***\n",
    "b4": "Author: Cy\nRelease Date: 1999\n*** START ***\n",
    "b5": "No marker here\n",
    "b6": "Author:   \nRelease Date: Volume #12345, 1998\nAuthor: Second Name\n *** x\nz",
}


@pytest.fixture(scope="module")
def raw(spark):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(k, t, v) for k, v in RAW.items()], "path string, modified_at timestamp, raw string")


@pytest.fixture(scope="module")
def parsed(raw):
    return load_books(raw)


def test_sections_authors_years(parsed, raw):
    rows = {r.book_id: r for r in parsed.collect()}
    assert set(rows) == {"b1", "b2", "b3", "b4", "b6"}
    assert rows["b1"].author == "Stone" and rows["b1"].year == "2001"
    assert rows["b2"].author == "Stone" and rows["b2"].year == "2001"
    assert rows["b3"].author == "" and rows["b3"].year == "unknown"
    assert rows["b4"].author == "Cy" and rows["b4"].year == "1999"
    # Only the first Author line counts, even when empty; five digits give the first four.
    assert rows["b6"].author == "" and rows["b6"].year == "1234"
    assert rows["b2"].body.startswith("\r\nThe cat")
    assert [r.book_id for r in quarantined_books(raw).collect()] == ["b5"]
    firsts = {r.book_id: r.author_first for r in books.book_authors(parsed).collect()}
    assert firsts["b2"] == "Ben"


def test_unigram_profile_by_year(parsed):
    got = [tuple(r) for r in books.unigrams_by_year(parsed).collect()]
    assert got == [
        ("cafcat", "unknown", 1, 1),
        ("cat", "2001", 2, 2),
        ("cats", "2001", 1, 1),
        ("hat", "2001", 1, 1),
        ("ranoff", "2001", 1, 1),
        ("sat", "2001", 1, 1),
        ("the", "2001", 3, 2),
        ("x", "1234", 1, 1),
        ("z", "1234", 1, 1),
    ]


def test_bigrams_markers(parsed):
    got = {(r.book_id, r.pos): r.ngram for r in books.book_bigrams(parsed).collect()}
    assert got[("b1", 0)] == "_the cat"
    assert got[("b1", 4)] == "cats hat_"
    assert got[("b3", 0)] == "_ cafcat" and got[("b3", 1)] == "cafcat _"
    assert not any(k[0] == "b4" for k in got)


def test_profiles_agree_and_all_profiles(parsed):
    one = {tuple(r) for r in books.bigrams_by_author(parsed).collect()}
    every = books.all_profiles(parsed).where("profile = 'B2'").select("ngram", "attribute", "occurrences", "volumes")
    assert one == {tuple(r) for r in every.collect()}
    totals = {r.profile: r.t for r in books.all_profiles(parsed).groupBy("profile").agg({"occurrences": "sum"}).withColumnRenamed("sum(occurrences)", "t").collect()}
    assert totals["A1"] == totals["B1"] and totals["A2"] == totals["B2"]


def test_token_stats_law(parsed):
    for r in book_stats.book_token_stats(parsed).collect():
        if r.tokens > 0:
            assert r.tokens - 1 <= r.bigrams <= r.tokens + 1
        else:
            assert r.bigrams == 0
