"""Ranks passed between many blocks of pages equal those of single joined rounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusgraph.operators import pagerank as pr
from corpusgraph.operators import rank_blocks


def test_rounds_move_one_row_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(rank_blocks, "LEAST_LINKS", 100)
    # Made-up graphs: one page links to all others, some links are repeated, some pages get none.
    links = [(0, d) for d in range(1, 300)] + [(s, s * s % 301) for s in range(1, 300)] + [(s, s // 2) for s in range(1, 300)]
    rows = [("a", *link) for link in links] + [("b", *link) for link in links[200:700]]
    edges = spark.createDataFrame(rows, "g string, src long, dst long")
    graph = pr.prepare_graph(edges, keys=["g"], min_split_fanout=50)
    n = pr.source_counts(edges, ["g"])
    shares = spark.createDataFrame([("a", 7, 0.01), ("a", 900, 0.02), ("b", 3, 0.03)], "g string, page_id long, share double")
    start = pr.initial_ranks(edges, ["g"]).persist()
    for teleport in (None, shares):
        blocks = pr.packed_graph(graph, 0.85, n, teleport)
        sums = blocks.send(start)
        assert 4 < blocks.blocks and sums.count() <= 2 * blocks.blocks**2
        got = {(r.g, r.page_id): r["rank"] for r in blocks.receive(blocks.pass_on(sums)).collect()}
        ranks = start
        for _ in range(2):
            ranks = pr.rank_step(graph, ranks, 0.85, n, teleport)
        expected = {(r.g, r.page_id): r["rank"] for r in ranks.select("g", "page_id", F.col("rank")).collect()}
        assert got == pytest.approx(expected, rel=1e-12)
        blocks.release()
    graph.release()
