"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from corpusgraph.operators import pagerank as pr
from corpusgraph.operators.mentions import title_mentions
from corpusgraph.plans import _inputs, books


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_profile_reads_one_column_and_shuffles_once(spark, data_dir):
    text = plan_text(books.unigrams_by_year(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<raw:string>" in text
    # One partially aggregated shuffle on (ngram, year) plus the range sort.
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Exchange rangepartitioning") == 1
    assert "partial_sum" in text


def test_rank_round_moves_only_contributions(spark, data_dir):
    edges = _inputs.edges(spark, os.path.join(data_dir, "sf0.001"))
    graph = pr.prepare_graph(edges)
    start = graph.source_ranks().selectExpr("page_id", "1.0D AS rank")
    ranks = pr.RoundState(spark, None).save(pr.rank_step(graph, start), 1)
    round_plan = plan_text(pr.rank_step(graph, ranks))
    top = round_plan.split("InMemoryRelation")[0]
    assert "ShuffledHashJoin" in top
    # The only shuffle of the round is the aggregation of contributions by page.
    assert top.count("Exchange hashpartitioning") == 1 and "Exchange SinglePartition" not in top
    graph.release()


def test_mentions_broadcast_nothing(spark):
    """Titles and texts both grow, and their files are much smaller than their rows."""
    titles = spark.createDataFrame([(1, "red_fox"), (2, "fox"), (3, "the_red_fox")], "page_id long, title string")
    lines = spark.createDataFrame(
        [("f", 1, "d", "The red fox")], "source_file string, line_no long, doc_id string, text string"
    )
    assert "Broadcast" not in plan_text(title_mentions(lines, titles))


def test_variants_are_ranked_side_by_side(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 5), (3, 1), (4, 3)], "src long, dst long")
    graph = pr.prepare_graph(edges)
    start = graph.source_ranks().selectExpr("page_id", "0.25D AS ideal", "0.25D AS taxed")
    both = pr.iterate(graph, start, 7, beta={"ideal": 1.0, "taxed": 0.85}, n=4).collect()
    for name, beta in (("ideal", 1.0), ("taxed", 0.85)):
        alone = {r.page_id: r.rank for r in pr.pagerank(edges, rounds=7, beta=beta).collect()}
        assert {r.page_id: r[name] for r in both} == pytest.approx(alone, rel=1e-12)
