"""Shared input steps of the query functions: read a raw table, parse it once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusgraph.sources.articles import load_articles
from corpusgraph.sources.books import load_books
from corpusgraph.sources.links import load_links
from corpusgraph.sources.tables import read_table
from corpusgraph.sources.titles import load_titles


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_books(read_table(spark, data_dir, "books"))


def articles(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return load_articles(read_table(spark, data_dir, "article_lines"), extra)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_links(read_table(spark, data_dir, "link_lines"))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_titles(read_table(spark, data_dir, "page_titles"))
