"""The numbered title list: page id = 1-based line number, blank lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_titles(page_titles: DataFrame) -> DataFrame:
    """``(page_id, title)`` from the title table; titles are kept as written."""
    return page_titles.select(F.col("line_no").cast("long").alias("page_id"), "title")


def read_title_file(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a title list file (or files, in path order) from 1."""
    from corpusgraph.sources.lines import numbered_lines

    return numbered_lines(spark, path, across_files=True).select(
        F.col("line_no").alias("page_id"), F.col("value").alias("title")
    )
