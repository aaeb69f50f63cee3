"""Stored tables: updates touch only what changes, and repeating one changes nothing."""

from __future__ import annotations

import datetime as dt
import pathlib
import random

from corpusgraph.operators import incremental as inc
from corpusgraph.operators.tfidf import tfidf_table

VERSIONS = (
    "doc_id string, title string, text string, edited_at timestamp, arrived_at timestamp, "
    "source_file string, line_no long"
)


def version(doc, text, edited, arrived, line=1):
    day = dt.datetime(2026, 1, 1)
    at = None if edited is None else day + dt.timedelta(days=edited)
    return (doc, "t", text, at, day + dt.timedelta(days=arrived), "f", line)


def texts(store):
    return {r.doc_id: r.text for r in store.read("snapshot").collect()}


def test_snapshot_rewrites_changed_buckets_only(spark, scratch_dir):
    store = inc.article_snapshot(spark, f"{scratch_dir}/snapshot", buckets=16)
    first = spark.createDataFrame([version(f"d{i}", "old", 1, 1, i) for i in range(40)], VERSIONS)
    second = spark.createDataFrame(
        [version("d3", "new", 2, 2), version("d4", "late but older", None, 9), version("d5", "old edit", 0, 9)], VERSIONS
    )
    assert inc.upsert_latest_articles(store, first) == 1
    assert inc.upsert_latest_articles(store, second) == 2
    written = [p.name for p in pathlib.Path(scratch_dir).glob("snapshot/snapshot/2-*/bucket=*")]
    assert written == [f"bucket={b}" for b in store.touched("snapshot", first.where("doc_id = 'd3'"))]
    want = {f"d{i}": "old" for i in range(40)} | {"d3": "new"}
    assert texts(store) == want
    for replay in (first, second, first.limit(0)):
        assert inc.upsert_latest_articles(store, replay) == 2
    assert texts(store) == want


def test_snapshot_is_the_same_in_any_order(spark, scratch_dir):
    rng = random.Random(11)
    rows = [version(f"d{rng.randrange(8)}", f"v{i}", rng.choice([None, 1, 2]), rng.randrange(3), i) for i in range(60)]
    found = []
    for run in range(2):
        store = inc.article_snapshot(spark, f"{scratch_dir}/order{run}", buckets=4)
        for part in range(0, 60, 20):
            inc.upsert_latest_articles(store, spark.createDataFrame(rows[part : part + 20], VERSIONS))
        found.append(texts(store))
        rng.shuffle(rows)
    assert found[0] == found[1]


def test_merged_statistics_equal_one_run(spark, scratch_dir):
    rows = [("a", "red red blue"), ("b", "blue"), ("c", ""), ("a", "green blue"), ("d", "red"), ("c", "blue"), ("e", "")]
    lines = [spark.createDataFrame(part, "doc_id string, text string") for part in (rows[:3], rows[3:6], rows[6:])]
    state = inc.term_state(spark, f"{scratch_dir}/state", buckets=8)
    for i, part in enumerate(lines):
        assert inc.merge_term_increment(state, part, f"part {i}") == i + 1
    assert inc.merge_term_increment(state, lines[1], "part 1") == 3  # a replay
    whole = tfidf_table(spark.createDataFrame(rows, "doc_id string, text string"))
    want = {(r.doc_id, r.term): (r.freq, round(r.tfidf, 12)) for r in whole.collect()}
    got = {(r.doc_id, r.term): (r.freq, round(r.tfidf, 12)) for r in inc.weights_from_state(state).collect()}
    assert got == want
