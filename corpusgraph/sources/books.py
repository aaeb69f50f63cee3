"""Book sources: whole book files, parsed into sections and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.operators.books import MARKER, author_last, book_sections, release_year


def read_book_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per whole file below ``path``: ``(path, modified_at, raw)``.

    Files are read as UTF-8 text in one piece (``wholetext``), so every book lands in
    a single row; file names starting with ``_`` or ``.`` are skipped by Spark.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("raw"),
    )


def load_books(raw_books: DataFrame) -> DataFrame:
    """Parse raw books: ``(book_id, modified_at, header, body, author, year)``.

    Books without the start marker are left out (see :func:`quarantined_books`).
    ``author`` is the last word of the first ``Author:`` line and ``year`` the release
    year string; both are '' when their header line is missing.
    """
    parsed = book_sections(raw_books, keep=["modified_at"])
    header = F.col("header")
    return parsed.select(
        "book_id",
        "modified_at",
        "header",
        "body",
        author_last(header).alias("author"),
        release_year(header).alias("year"),
    )


def quarantined_books(raw_books: DataFrame) -> DataFrame:
    """Books set aside because their text has no start marker: ``(book_id, reason)``."""
    return raw_books.where(F.instr("raw", MARKER) == 0).select(
        F.col("path").alias("book_id"), F.lit("no start marker").alias("reason")
    )
