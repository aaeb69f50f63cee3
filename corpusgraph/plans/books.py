"""Book queries over a data folder holding ``books.parquet``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusgraph.operators import books as ops
from corpusgraph.plans import _inputs
from corpusgraph.session import run_folder
from corpusgraph.sources.books import quarantined_books
from corpusgraph.sources.tables import read_table


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed books: header, body, author last name and release year.

    Books without the start marker are set aside below a fresh run folder.
    """
    raw = read_table(spark, data_dir, "books")
    quarantined_books(raw).write.parquet(f"{run_folder(spark, 'books')}/quarantine")
    return _inputs.books(spark, data_dir)


def book_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.sources.tables import read_table

    return ops.book_sections(read_table(spark, data_dir, "books"))


def book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.book_authors(book_sections(spark, data_dir))


def book_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.book_years(book_sections(spark, data_dir))


def book_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.book_unigrams(book_sections(spark, data_dir))


def book_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.book_bigrams(book_sections(spark, data_dir))


def unigrams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unigrams_by_year(_inputs.books(spark, data_dir))


def unigrams_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unigrams_by_author(_inputs.books(spark, data_dir))


def bigrams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigrams_by_year(_inputs.books(spark, data_dir))


def bigrams_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigrams_by_author(_inputs.books(spark, data_dir))


def book_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import book_token_stats as stats

    return stats(_inputs.books(spark, data_dir))


def author_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import author_vocabulary as vocab

    return vocab(_inputs.books(spark, data_dir))


def ngram_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import ngram_year_trend as trend

    return trend(_inputs.books(spark, data_dir))


def bigram_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of each word pair per release year."""
    from corpusgraph.operators.book_stats import bigram_year_trend as trend

    return trend(_inputs.books(spark, data_dir))


def first_year_of_unigram(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import first_year_of_unigram as first

    return first(_inputs.books(spark, data_dir))


def distinctive_unigrams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import distinctive_unigrams_by_year as distinctive

    return distinctive(_inputs.books(spark, data_dir))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import bigram_collocations as colloc

    return colloc(_inputs.books(spark, data_dir))


def duplicate_book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.book_stats import duplicate_book_texts as dups

    return dups(book_sections(spark, data_dir))


def approx_distinct_unigrams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.sketches import approx_distinct_unigrams_by_year as approx

    return approx(_inputs.books(spark, data_dir))


def approx_top_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.sketches import approx_top_unigrams as top

    return top(_inputs.books(spark, data_dir))


def near_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.similarity import near_duplicate_books as near

    return near(_inputs.books(spark, data_dir))


def author_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.similarity import author_attribution as attribute

    return attribute(_inputs.books(spark, data_dir))


def book_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.models import book_year_estimate as estimate

    return estimate(_inputs.books(spark, data_dir))


def book_year_estimate_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years estimated from wording, over ``period_books``.

    The errors on held-out books are written below the run folder, as ``errors``.
    """
    from corpusgraph.operators import models
    from corpusgraph.session import run_folder
    from corpusgraph.sources.books import load_books as parse
    from corpusgraph.sources.tables import read_table

    parsed = parse(read_table(spark, data_dir, "period_books"))
    folder = run_folder(spark, "book-years")
    models.book_year_by_wording(parsed).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    models.year_errors(parsed, estimates).write.parquet(f"{folder}/errors")
    return estimates


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of release years in which a word was used far more than over the whole collection."""
    from corpusgraph.operators.bursts import word_bursts as bursts
    from corpusgraph.sources.books import load_books as parse

    return bursts(parse(read_table(spark, data_dir, "period_books")))
