"""Components, regions and mentions against plain Python on random and odd inputs."""

from __future__ import annotations

import random

import pytest

from corpusgraph.operators.components import bow_tie, least_in_component, reached_from
from corpusgraph.operators.mentions import title_mentions


def plain_regions(links: list[tuple[int, int]]) -> set[tuple]:
    """From the set of pages that each page reaches."""
    pages = {x for link in links for x in link}
    reach = {page: {page} for page in pages}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                changed = True
    component = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    members = list(component.values())
    core = min(pages, key=lambda p: (-members.count(component[p]), component[p]), default=None)
    region = {
        p: "core" if component[p] == component[core] else "in" if core in reach[p] else "out" if p in reach[core] else "other"
        for p in pages
    }
    return {(p, component[p], region[p]) for p in pages}


def random_links(seed: int, n: int) -> list[tuple[int, int]]:
    pick = random.Random(seed)
    links = [(pick.randrange(n), pick.randrange(n)) for _ in range(int(n * pick.uniform(0.7, 1.6)))]
    return [*links, *links[:5], (n + 3, n + 3)]  # repeated links and a page that links to itself only


def test_components_of_random_graphs():
    for seed in range(60):
        links = random_links(seed, 25)
        least = least_in_component(*map(list, zip(*links, strict=True)))
        assert {(p, c) for p, c, _ in plain_regions(links)} == set(least.items())


@pytest.mark.parametrize(("seed", "rest"), [(1, 0), (2, 0), (3, 12), (4, 10**6)])
def test_regions_equal_plain_python(spark, seed, rest):
    links = random_links(seed, 40)
    found = bow_tie(spark.createDataFrame(links, "src long, dst long"), rest_links=rest).collect()
    assert len(found) == len({x for link in links for x in link}) and set(map(tuple, found)) == plain_regions(links)


def test_a_long_chain_hangs_on_the_core(spark):
    core = [(1, 2), (2, 3), (3, 1)]
    chain = [(i, i + 1) for i in range(10, 1010)]
    links = [*core, *chain, (1010, 1), (3, 2000), *[(i, i + 1) for i in range(2000, 3000)]]
    found = {r.page_id: (r.component, r.region) for r in bow_tie(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found[10] == (10, "in") and found[3000] == (3000, "out") and found[2] == (1, "core") and len(found) == 2005


def test_no_links_no_regions(spark):
    assert bow_tie(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_reached_pages():
    assert reached_from([1, 2, 3, 9], [2, 3, 1, 1], 1) == {2, 3}


def test_mentions_of_long_titles(spark):
    """Made-up titles of all lengths; one phrase repeats a term, and one holds a term that no text has."""
    titles = [(1, "New_York"), (2, "new york!"), (3, "A_b_a_b"), (4, "York"), (5, ""), (6, "the_city_of_New_York"), (7, "city of gold"), (8, "été")]
    articles = [
        ("f", 1, "d1", "The city of New York, new york. a b a b a b"), ("f", 2, "d1", "York the city"), ("f", 3, "d2", "of New York"),
        ("f", 4, "d3", ""), ("f", 5, "d4", "T"),
    ]
    found = title_mentions(
        spark.createDataFrame(articles, "source_file string, line_no long, doc_id string, text string"),
        spark.createDataFrame(titles, "page_id long, title string"),
    )
    assert set(map(tuple, found.collect())) == {
        ("d1", 1, "New_York", 2), ("d1", 3, "A_b_a_b", 2), ("d1", 4, "York", 3), ("d1", 6, "the_city_of_New_York", 1),
        ("d2", 1, "New_York", 1), ("d2", 4, "York", 1), ("d4", 8, "été", 1),
    }
