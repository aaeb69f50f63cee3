"""Parquet inputs: the four raw tables the jobs start from.

``books``         one row per book file: path, modified_at, raw
``article_lines`` one row per delivered article dump line
``link_lines``    one row per delivered link dump line
``page_titles``   one row per line of the numbered title list
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("books", "article_lines", "link_lines", "page_titles")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
