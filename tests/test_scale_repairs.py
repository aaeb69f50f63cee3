"""Results that must hold when work spreads over many partitions, rounds or runs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from corpusgraph.operators import pagerank as pr
from corpusgraph.plans import jobs, links
from corpusgraph.sources.links import line_destinations, line_source, load_links


def test_places_have_no_gaps_over_many_partitions(spark):
    n = 400_000
    ids = spark.range(n, numPartitions=8).withColumnRenamed("id", "page_id")
    ranks = ids.select("page_id", (F.pmod(F.xxhash64("page_id"), F.lit(1000)) / 1e6).alias("rank"))
    titles = ids.select("page_id", F.repeat(F.lit("long title "), 20).alias("title"))
    placed = pr.titled_ranking(ranks, titles)
    row = placed.agg(F.count("*"), F.count_distinct("place"), F.max("place"), F.min("place")).first()
    assert tuple(row) == (n, n, n, 1)


def test_saved_ranks_belong_to_their_graph_beta_and_round(spark, scratch_dir):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2), (1, 3)], "src long, dst long")
    other = edges.union(spark.createDataFrame([(2, 1)], "src long, dst long"))

    def ranks(df):
        return {r.page_id: r.rank for r in df.collect()}

    for graph, beta, rounds in [(edges, 1.0, 6), (edges, 0.85, 6), (other, 0.85, 6), (edges, 0.85, 5)]:
        kept = ranks(pr.pagerank(graph, rounds=rounds, beta=beta, state_dir=scratch_dir))
        assert kept == pytest.approx(ranks(pr.pagerank(graph, rounds=rounds, beta=beta)), rel=1e-12)


def test_only_whole_digit_tokens_are_links(spark):
    lines = spark.createDataFrame(
        [("a", 1, "1: 2 3\r"), ("a", 2, "2: 3\r"), ("a", 3, "4: 5")], "source_file string, line_no long, value string"
    )
    assert sorted(map(tuple, load_links(lines).collect())) == [(1, 2), (4, 5)]


def test_full_ranking_text_follows_the_table(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("link_lines", "page_titles")]
    rows = jobs.full_ranking_job(*table, f"{scratch_dir}/out").orderBy("place").collect()
    text = [x for p in sorted(glob.glob(f"{scratch_dir}/out/ranking/part-*")) for x in open(p, encoding="utf-8").read().split("\n")[:-1]]
    assert [x.partition(",")[0] for x in text] == [f"({r.page_id}" for r in rows]
    assert [r.place for r in rows] == list(range(1, len(rows) + 1))


def test_rank_mass_has_a_row_for_every_round(spark, data_dir):
    rows = links.rank_mass_by_round(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 50 and len({(r.variant, r.round) for r in rows}) == 50


def test_attributes_with_tabs_come_back_from_profiles(spark, scratch_dir):
    raw = "Author: A\tB \\t\nRelease Date: about\t1999\n*** BEGIN ***\nfox fox\n"
    books = spark.createDataFrame([("p", None, raw)], "path string, modified_at timestamp, raw string")
    rows = jobs.ngram_profiles_job(books, f"{scratch_dir}/out").collect()
    years = {r.attribute for r in rows if r.profile == "A1"}
    fox = [r for r in rows if r.profile == "A1" and r.ngram == "fox"]
    assert len(years) == 1 and fox[0].occurrences == 2 and fox[0].volumes == 1
    assert all("\\s" not in r.attribute and r.occurrences for r in rows)


def test_degrees_of_lines_equal_their_links(spark):
    """Made-up dirty lines: a carriage return, a number beyond 64 bits, double spaces and no links."""
    values = ["1: 2 3\r", "2: 3  4 x5", "3: 99999999999999999999 1", "4: ", "x: 1", "5", "6: 6 6"]
    lines = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")
    edges = [tuple(r) for r in load_links(lines).collect()]
    counted = lines.select(line_source().alias("src"), F.size(line_destinations()).alias("n")).where("src is not null and n > 0")
    assert {r.src: r.n for r in counted.collect()} == {s: sum(a == s for a, _ in edges) for s, _ in edges}


def test_topic_links_without_a_target_page(spark, scratch_dir):
    lines = [("a", 1, "1: 2"), ("a", 2, "2: 1"), ("a", 3, "3: 3")]
    spark.createDataFrame(lines, "source_file string, line_no long, value string").write.parquet(f"{scratch_dir}/link_lines.parquet")
    titles = [(1, "Wind_SURFING"), (2, "Other"), (3, "surfing")]
    spark.createDataFrame(titles, "line_no long, title string").write.parquet(f"{scratch_dir}/page_titles.parquet")
    assert sorted(map(tuple, links.topic_subgraph(spark, scratch_dir).collect())) == [(1, 2), (3, 3)]


def test_finished_runs_are_not_reused(spark, scratch_dir):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1)], "src long, dst long")
    for _ in range(2):
        pr.pagerank(edges, rounds=6, state_dir=scratch_dir)
    done = spark.read.parquet(*glob.glob(f"{scratch_dir}/*/rounds"))
    assert done.groupBy("run").agg(F.max("round").alias("last")).where("last = 6").count() == 2
