"""Queries and jobs over a folder of input tables; each takes ``(spark, data_dir)``.

``sql/`` holds, for many queries, an independent statement of the same result
in DuckDB SQL over the raw tables registered as views under their own names
(``books``, ``article_lines``, ``link_lines``, ``page_titles``). The tests run
both and compare them.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query with a DuckDB statement."""
    folder = resources.files(__name__) / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
