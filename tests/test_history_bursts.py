"""Link histories and word bursts against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from corpusgraph.operators import bursts, history


def test_link_history_of_made_up_crawls(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    lines = [
        ("f", 1, "1: 2 3 3", day[0]),
        ("f", 1, "1: 2 3 3", day[0]),  # delivered twice
        ("f", 2, "1: 2", day[1]),
        ("f", 3, "1: 4 x", day[1]),  # the same crawl goes on
        ("f", 4, "1: ", day[2]),  # a crawl without links
        ("f", 5, "1: 2 1", day[3]),
        ("f", 6, "7: 2", None),
        ("f", 7, "no source", day[0]),
    ]
    frame = spark.createDataFrame(lines[::-1], "source_file string, line_no long, value string, crawled_at timestamp")
    got = {tuple(r) for r in history.link_history(frame).select("src", "dst", "first_seen", "gone_at", "crawls").collect()}
    assert got == {
        (1, 2, day[0], day[2], 2),
        (1, 3, day[0], day[1], 1),
        (1, 4, day[1], day[2], 1),
        (1, 2, day[3], None, 1),
        (1, 1, day[3], None, 1),
    }
    reasons = {r.line_no: r.reason for r in history.uncrawled_lines(frame).collect()}
    assert reasons == {6: "no crawl time", 7: "no source"}


def cheapest_bursts(r, d, p):
    """All sequences of states tried one by one."""

    def cost(states):
        total = 0.0
        for i, on in enumerate(states):
            q = 2 * p if on else p
            total -= r[i] * math.log(q) + (d[i] - r[i]) * math.log(1 - q)
            total += math.log(len(d)) if on and (i == 0 or not states[i - 1]) else 0
        return total

    return min(itertools.product((False, True), repeat=len(d)), key=cost)


def test_bursts_equal_the_cheapest_of_all_sequences(spark):
    # Made-up books: each word has a rate of its own in every year, so fashions come and go.
    rng = random.Random(8)
    years = [1900, 1901, 1905, 1906, 1907, 1910, 1950, 1951]
    words = ["amber", "birch", "cedar", "dune", "elm"]
    texts = {y: [w for w in words for _ in range(rng.choice([0, 1, 2, 9, 25]))] + ["the"] * 60 for y in years}
    books = [(str(y), " ".join(text)) for y, text in texts.items()]
    books += [("19x0", "amber"), ("", "amber"), ("1800", "")]
    got = {}
    for row in bursts.word_bursts(spark.createDataFrame(books, "year string, body string")).collect():
        got[row.word, row.first_year] = (row.last_year, row.occurrences, row.weight)
    d = [len(texts[y]) for y in years]
    want = {}
    for word in words:
        r = [texts[y].count(word) for y in years]
        p = sum(r) / sum(d)
        states = cheapest_bursts(r, d, p)
        for on, run in itertools.groupby(range(len(years)), key=lambda i: states[i]):
            if on:
                run = list(run)
                gain = sum(r[i] * math.log(2) + (d[i] - r[i]) * math.log((1 - 2 * p) / (1 - p)) for i in run)
                want[word, years[run[0]]] = (years[run[-1]], sum(r[i] for i in run), pytest.approx(gain))
    assert want and got == want


def test_no_books(spark):
    assert bursts.word_bursts(spark.createDataFrame([], "year string, body string")).count() == 0
