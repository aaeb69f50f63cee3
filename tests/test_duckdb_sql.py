"""Every query with a DuckDB statement returns the same rows as DuckDB.

Runs over the ``sf0.01`` tables and the ``odd`` tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from corpusgraph import plans
from corpusgraph.plans import articles, books, jobs, links
from tests.compare import assert_same_rows, duckdb_rows

MODULES = [books, articles, links]
SQL = plans.duckdb_sql()


def query_function(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    fn = getattr(jobs, f"{name}_run", None)
    if fn is not None:
        return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    result = query_function(name)(spark, path)
    cols, expected = duckdb_rows(path, SQL[name])
    assert list(result.columns) == cols
    assert_same_rows(result.collect(), expected, cols)
