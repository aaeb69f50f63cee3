"""PageRank on the small graphs of the fixtures, split and resume behaviour."""

from __future__ import annotations

import pytest

from corpusgraph.operators import pagerank as pr

EDGES = [(1, 2), (1, 3), (2, 3), (2, 5), (3, 1), (4, 3)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src long, dst long")


def ranks(df):
    return {r.page_id: r.rank for r in df.collect()}


def test_one_round(edges):
    assert ranks(pr.pagerank_ideal(edges, rounds=1)) == pytest.approx({1: 0.25, 2: 0.125, 3: 0.5, 5: 0.125})
    assert ranks(pr.pagerank_taxed(edges, rounds=1)) == pytest.approx({1: 0.25, 2: 0.14375, 3: 0.4625, 5: 0.14375})


def test_25_rounds(edges):
    ideal = ranks(pr.pagerank_ideal(edges))
    assert ideal == pytest.approx({1: 0.0200080872, 2: 0.0113086700, 3: 0.0177001953, 5: 0.0063915253}, abs=1e-10)
    taxed = ranks(pr.pagerank_taxed(edges))
    assert taxed == pytest.approx({1: 0.1710975712, 2: 0.1102447498, 3: 0.1571147506, 5: 0.0843700007}, abs=1e-10)


def test_all_nodes(spark, edges):
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "page_id long")
    got = ranks(pr.pagerank_all_nodes(edges, nodes))
    assert got == pytest.approx(
        {1: 0.1814960728, 2: 0.1071510879, 3: 0.1781989214, 4: 0.03, 5: 0.0755478334}, abs=1e-10
    )


def test_repeats_and_self_links(spark):
    e = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1)], "src long, dst long")
    assert ranks(pr.pagerank_ideal(e, rounds=1)) == pytest.approx({1: 2 / 3, 2: 1 / 3})


def test_split_sources_give_same_ranks(spark):
    # A made-up graph with one source linking to many pages, like a crawled index page.
    rows = [(0, d) for d in range(1, 400)] + [(d, (d * 7) % 400) for d in range(1, 400)] + [(0, 5)] * 3
    e = spark.createDataFrame(rows, "src long, dst long")
    plain = ranks(pr.pagerank(e, rounds=6, beta=0.85))
    split = ranks(pr.pagerank(e, rounds=6, beta=0.85, min_split_fanout=10))
    assert split.keys() == plain.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], rel=1e-12)


def test_resume_from_state(spark, edges, scratch_dir):
    state = f"{scratch_dir}/state"
    first = ranks(pr.pagerank(edges, rounds=10, beta=0.85, state_dir=state, checkpoint_every=5))
    # A rerun with the same state folder picks up round 10 and runs the rest.
    resumed = ranks(pr.pagerank(edges, rounds=25, beta=0.85, state_dir=state, checkpoint_every=5))
    fresh = ranks(pr.pagerank_taxed(edges))
    assert first.keys() and resumed == pytest.approx(fresh, rel=1e-12)


def test_top_and_global_place(spark, edges):
    top = pr.top_ranks(pr.pagerank_ideal(edges), 2).collect()
    assert [r.page_id for r in top] == [1, 3] and [r.place for r in top] == [1, 2]
    titles = spark.createDataFrame([(i, t) for i, t in enumerate("ABCDE", 1)], "page_id long, title string")
    placed = pr.titled_ranking(pr.pagerank_taxed(edges), titles).orderBy("place").collect()
    assert [r.page_id for r in placed] == [1, 3, 2, 5] and [r.place for r in placed] == [1, 2, 3, 4]


def test_converged(edges):
    got = pr.pagerank_converged(edges).collect()
    assert got and len({r.rounds for r in got}) == 1
