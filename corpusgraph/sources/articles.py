"""Article dump lines: ``title<====>doc_id<====>text``, one article per line.

A line may be delivered more than once; copies share ``(source_file, line_no)``
and are equal in every column, so a line is counted once. The line is split on
the literal delimiter and empty fields at the end are dropped; it is valid when
three or more fields remain. Fields are kept exactly as written (no trimming), so
``0123`` and ``123`` are different documents and a trailing CR stays in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.functions.text import ARTICLE_DELIMITER

_LINE_KEY = ["source_file", "line_no"]


def read_article_files(spark: SparkSession, path: str) -> DataFrame:
    """Article dump files as lines ``(source_file, line_no, value)``, numbered from 1 per file."""
    from corpusgraph.sources.lines import numbered_lines

    return numbered_lines(spark, path).select(
        F.col("file_path").alias("source_file"), "line_no", "value"
    )


def _fields() -> Column:
    return F.split(F.col("value"), ARTICLE_DELIMITER, -1)


def _valid(fields: Column) -> Column:
    # Valid when some field from the third on is non-empty, i.e. at least three
    # fields remain once trailing empty ones are dropped.
    n = F.size(fields)
    rest = F.array_join(F.slice(fields, F.lit(3), F.greatest(n - 2, F.lit(1))), "")
    return (n >= 3) & (rest != "")


def distinct_lines(article_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each delivered line once: copies share ``(source_file, line_no)``."""
    cols = columns or ["source_file", "line_no", "value"]
    # Copies are equal in every column, so a distinct over the selected columns
    # keeps one of each; it plans as a hash aggregate rather than a sort.
    return article_lines.select(*cols).distinct()


def load_articles(article_lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid article lines: ``(source_file, line_no, doc_id, title, text, *extra)``.

    ``extra`` names further columns of ``article_lines`` to carry (e.g. ``arrived_at``).
    """
    extra = extra or []
    lines = distinct_lines(article_lines, ["source_file", "line_no", "value", *extra])
    f = _fields()
    return lines.where(_valid(f)).select(
        "source_file",
        "line_no",
        f.getItem(1).alias("doc_id"),
        f.getItem(0).alias("title"),
        f.getItem(2).alias("text"),
        *extra,
    )


def quarantined_articles(article_lines: DataFrame) -> DataFrame:
    """Invalid lines with a reason: ``(source_file, line_no, value, reason)``."""
    lines = distinct_lines(article_lines)
    f = _fields()
    reason = (
        F.when(F.trim(F.col("value")) == "", F.lit("blank line"))
        .when(~F.col("value").contains(ARTICLE_DELIMITER), F.lit("no delimiter"))
        .otherwise(F.lit("fewer than three fields"))
    )
    return lines.where(~_valid(f)).select("source_file", "line_no", "value", reason.alias("reason"))


def article_line_counts(article_lines: DataFrame) -> DataFrame:
    """One row: ``(n_docs, valid_lines, invalid_lines)`` over distinct lines."""
    lines = distinct_lines(article_lines)
    f = _fields()
    valid = _valid(f)
    return lines.agg(
        F.count_distinct(F.when(valid, f.getItem(1))).alias("n_docs"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(~valid, 1)).alias("invalid_lines"),
    )
