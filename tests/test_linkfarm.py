"""Link-farm what-if on the small graph of the fixtures."""

from __future__ import annotations

import pytest

from corpusgraph.operators import linkfarm as lf
from corpusgraph.operators import pagerank as pr

TITLES = ["Surfing", "Wind_SURFING", "Target_Page", "Kitesurfing", "Lake", "Ocean"]
EDGES = [(1, 2), (1, 6), (2, 1), (3, 5), (5, 1), (6, 1)]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TITLES, 1)], "page_id long, title string")


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src long, dst long")


def test_farm_graph_and_ranking(titles, edges):
    farm = lf.build_farm(titles, edges, target="Target_Page")
    roles = {r.page_id: r.role for r in farm.pages.collect()}
    assert {k for k, v in roles.items() if v == "topic"} == {1, 2, 4}
    assert sorted(k for k, v in roles.items() if v == "farm") == list(range(8, 14))
    links = sorted(tuple(r) for r in farm.links.collect())
    assert len(links) == 17 and (3, 5) not in links
    ranks = {r.page_id: r.rank for r in pr.pagerank_ideal(farm.links).collect()}
    assert ranks[3] == pytest.approx(0.7777777778, abs=1e-10)
    assert ranks[8] == pytest.approx(0.0259259259, abs=1e-10)
    after24 = {r.page_id: r.rank for r in pr.pagerank_ideal(farm.links, rounds=24).collect()}
    assert after24[3] == pytest.approx(0.1555555555, abs=1e-9)


def test_missing_target_fails_clearly(titles, edges):
    with pytest.raises(ValueError, match="not found"):
        lf.build_farm(titles, edges, target="No_Such_Page")


def test_title_search_ascii_case(spark):
    t = spark.createDataFrame(
        [(1, "Kite-surfing_x"), (2, "Surf"), (3, "Sürfing"), (4, "SURFING"), (5, "Surfng")],
        "page_id long, title string",
    )
    assert sorted(r.page_id for r in lf.title_search(t, "SurFing").collect()) == [1, 4]
