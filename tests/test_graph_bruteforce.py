"""Graph queries without SQL statements, checked against plain-Python versions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from corpusgraph.operators import pagerank as pr
from corpusgraph.plans import _inputs


@pytest.fixture(scope="module")
def small_edges(spark, data_dir):
    return _inputs.edges(spark, os.path.join(data_dir, "odd"))


def python_dead_ends(pairs):
    out = defaultdict(set)
    nodes = set()
    for s, d in pairs:
        out[s].add(d)
        nodes.update((s, d))
    removed = {}
    rnd = 1
    current = {n for n in nodes if not out[n]}
    while current:
        for n in current:
            removed[n] = rnd
        rnd += 1
        current = {
            n for n in nodes if n not in removed and out[n] and all(d in removed for d in out[n])
        }
    return removed


def python_taxed(pairs, beta, rounds, tol=None):
    deg = defaultdict(int)
    for s, _ in pairs:
        deg[s] += 1
    n = len(deg)
    ranks = {s: 1.0 / n for s in deg}
    done = 0
    for _ in range(rounds):
        got = defaultdict(float)
        for s, d in pairs:
            if s in ranks:
                got[d] += ranks[s] / deg[s]
        new = {p: (1 - beta) / n + beta * v for p, v in got.items()}
        done += 1
        if tol is not None:
            keys = set(new) | set(ranks)
            dist = sum(abs(new.get(k, 0.0) - ranks.get(k, 0.0)) for k in keys)
            ranks = new
            if dist < tol:
                break
        else:
            ranks = new
    return ranks, done


def test_converged(small_edges):
    pairs = [(r.src, r.dst) for r in small_edges.collect()]
    expected, rounds = python_taxed(pairs, 0.85, 200, tol=1e-8)
    rows = pr.pagerank_converged(small_edges).collect()
    assert {r.rounds for r in rows} == {rounds}
    got = {r.page_id: r.rank for r in rows}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-15)
