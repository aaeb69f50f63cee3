"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("books", "article_lines", "link_lines", "page_titles")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-15
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def _key(row, places):
    return tuple((x is None, str(type(x).__name__) if x is None else "", _norm(x, places)) for x in row)


def assert_same_rows(spark_rows, sql_rows, columns, rel: float = 1e-9, places: int = 6) -> None:
    """Equal as multisets; floats equal to a relative tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: _key(r, places))
    b = sorted((tuple(r) for r in sql_rows), key=lambda r: _key(r, places))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        ra = tuple(_norm(x, 15) if isinstance(x, dt.datetime) else x for x in ra)
        rb = tuple(_norm(x, 15) if isinstance(x, dt.datetime) else x for x in rb)
        ok = all(_close(x, y, rel) for x, y in zip(ra, rb))
        assert ok, f"rows differ ({columns}):\n spark {ra}\n sql   {rb}"
