"""Article parsing, TF-IDF and summaries on the small dump of the fixtures."""

from __future__ import annotations

import pytest

from corpusgraph.operators import summary as summ
from corpusgraph.operators import tfidf as tfm
from corpusgraph.sources import sinks
from corpusgraph.sources.articles import article_line_counts, load_articles, quarantined_articles

LINES = [
    "One<====>1<====>Red fox runs. Red fox naps. Red hen.",
    "",
    "Two<====>2<====>Blue fox swims. It's 42.<====>ignored",
    "no delimiter here",
    "Three<====>3<====>A b c d e f fox. G. H. I j. K l m. N. O p q r.",
    "Four<====>4<====>",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("dump-a", i + 1, v) for i, v in enumerate(LINES)]
    rows.append(("dump-a", 1, LINES[0]))  # a redelivered copy
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def test_parse_and_quarantine(lines):
    got = sorted(r.doc_id for r in load_articles(lines).collect())
    assert got == ["1", "2", "3"]
    reasons = {r.line_no: r.reason for r in quarantined_articles(lines).collect()}
    assert reasons == {2: "blank line", 4: "no delimiter", 6: "fewer than three fields"}
    assert tuple(article_line_counts(lines).first()) == (3, 3, 3)


def test_weights(lines):
    w = {(r.doc_id, r.term): r for r in tfm.tfidf_table(load_articles(lines)).collect()}
    assert len(w) == 29
    assert w[("1", "red")].tfidf == pytest.approx(0.477121, abs=1e-6)
    assert w[("1", "fox")].tf == pytest.approx(0.833333, abs=1e-6) and w[("1", "fox")].tfidf == 0
    assert w[("1", "runs")].tfidf == pytest.approx(0.318081, abs=1e-6)
    assert w[("2", "42")].tfidf == pytest.approx(0.477121, abs=1e-6)


def test_summaries(lines):
    a = load_articles(lines)
    scores = summ.sentence_scores(summ.article_sentences(a), tfm.tfidf_weights(a))
    s = {(r.doc_id, r.pos): r for r in scores.collect()}
    assert s[("1", 2)].sentence == "Red hen."
    assert s[("3", 0)].score == pytest.approx(2.385606, abs=1e-6)
    assert s[("3", 6)].score == pytest.approx(1.908485, abs=1e-6)
    best = {(r.doc_id, r.pos): r.place for r in summ.summarize(scores).collect()}
    assert best[("1", 0)] == 1 and best[("1", 1)] == 2 and best[("1", 2)] == 3
    assert best[("3", 1)] == 5 and ("3", 2) not in best and ("3", 5) not in best
    top = [(r.doc_id, r.pos) for r in summ.top_sentences(scores).collect()]
    assert top == [("3", 0), ("3", 6), ("3", 4), ("2", 0), ("2", 1)]


def test_term_table_round_trip(spark, lines, scratch_dir):
    w = tfm.tfidf_weights(load_articles(lines))
    sinks.write_term_table(w, f"{scratch_dir}/w", "tfidf")
    back = sinks.read_term_table(spark, f"{scratch_dir}/w", "tfidf")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in w.collect())
    text = spark.read.text(f"{scratch_dir}/w").collect()
    assert all(r.value.count("\t") == 2 and '"' not in r.value for r in text)


def test_awkward_fields_survive_the_term_tables(spark, scratch_dir):
    # Made-up ids that hold what a text format could trip over.
    ids = ["", " a ", '"q"', "back\\slash", "\\s", "\\\\t", "tab\tin", "line\nbreak", "cr\r\nlf", "null", "\x00", "\x01"]
    rows = [(i, t, 0.1 + n) for n, i in enumerate(ids) for t in ("null", "nan", "0123")]
    sinks.write_term_table(spark.createDataFrame(rows, "doc_id string, term string, tfidf double"), f"{scratch_dir}/w", "tfidf")
    assert sorted(map(tuple, sinks.read_term_table(spark, f"{scratch_dir}/w").collect())) == sorted(rows)
