"""Article queries over a data folder holding ``article_lines.parquet``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.operators import incremental
from corpusgraph.operators import summary as summ
from corpusgraph.operators import tfidf as tf
from corpusgraph.plans import _inputs
from corpusgraph.session import run_folder
from corpusgraph.sources.articles import article_line_counts, quarantined_articles
from corpusgraph.sources.articles import load_articles as parse_articles
from corpusgraph.sources.tables import read_table


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid article lines, each delivered line once; others are set aside below a fresh run folder."""
    raw = read_table(spark, data_dir, "article_lines")
    quarantined_articles(raw).write.parquet(f"{run_folder(spark, 'articles')}/quarantine")
    return _inputs.articles(spark, data_dir)


def article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.article_terms(_inputs.articles(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_line_counts(read_table(spark, data_dir, "article_lines"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.term_counts(_inputs.articles(spark, data_dir))


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _inputs.articles(spark, data_dir)
    return tf.inverse_doc_frequency(tf.term_counts(a), tf.corpus_size(a))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.term_frequency(tf.term_counts(_inputs.articles(spark, data_dir)))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.tfidf_weights(_inputs.articles(spark, data_dir))


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.top_terms_per_document(tfidf_weights(spark, data_dir))


def article_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.article_sentences(_inputs.articles(spark, data_dir))


def _sentences_and_weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    a = _inputs.articles(spark, data_dir)
    sentences = summ.save_sentences(a, f"{run_folder(spark, 'sentences')}/rows")
    return sentences, tf.tfidf_table(a, summ.term_counts(sentences))


def sentence_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.sentence_term_weights(*_sentences_and_weights(spark, data_dir))


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.sentence_scores(*_sentences_and_weights(spark, data_dir))


def document_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    sentences, weights = _sentences_and_weights(spark, data_dir)
    return summ.summarize(summ.score_table(sentences, weights), sentences=sentences)


def top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    sentences, weights = _sentences_and_weights(spark, data_dir)
    return summ.top_sentences(summ.score_table(sentences, weights), sentences=sentences)


def summary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each document's distinct terms that its summary covers."""
    sentences, weights = _sentences_and_weights(spark, data_dir)
    return summ.summary_coverage(sentences, summ.score_table(sentences, weights))


def summary_without_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five sentences of every document that each add new heavy terms to those before."""
    sentences, weights = _sentences_and_weights(spark, data_dir)
    return summ.distinct_summary(sentences, weights, run_folder(spark, "distinct-summary"))


def approx_article_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.sketches import approx_article_length_quantiles as quantiles

    return quantiles(_inputs.articles(spark, data_dir))


def near_duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.similarity import near_duplicate_articles as near

    return near(tf.article_terms(_inputs.articles(spark, data_dir)))


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar other documents of each, by cosine of their TF-IDF vectors."""
    from corpusgraph.operators.nearest import most_similar

    return most_similar(tfidf_weights(spark, data_dir), run_folder(spark, "similar"))


REFRESH_SPLIT = "2026-02-15 00:00:00"


def incremental_tfidf_refresh(spark: SparkSession, data_dir: str, split_at: str = REFRESH_SPLIT) -> DataFrame:
    """Store term statistics of lines that arrived before ``split_at`` (UTC), merge the rest.

    The result equals a TF-IDF run over the whole table; only the documents touched
    by the later lines are re-counted.
    """
    lines = read_table(spark, data_dir, "article_lines")
    cut = F.to_timestamp(F.lit(split_at))
    state = incremental.term_state(spark, run_folder(spark, "tfidf-state"))
    # Copies of a line are equal in every column, so both halves see whole lines.
    incremental.merge_term_increment(state, parse_articles(lines.where(F.col("arrived_at") < cut)), "before")
    incremental.merge_term_increment(state, parse_articles(lines.where(F.col("arrived_at") >= cut)), "after")
    return incremental.weights_from_state(state)


WEEK_SECONDS = 7 * 24 * 3600


def article_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every article, upserted batch by batch (one batch per week of arrival)."""
    lines = read_table(spark, data_dir, "article_lines")
    store = incremental.article_snapshot(spark, run_folder(spark, "article-snapshot"))
    week = F.floor(F.unix_seconds("arrived_at") / WEEK_SECONDS)
    for (w,) in lines.select(week.alias("week")).distinct().orderBy("week").collect():
        start, end = (F.timestamp_seconds(F.lit(x * WEEK_SECONDS)) for x in (w, w + 1))
        arrived = lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
        incremental.upsert_latest_articles(store, parse_articles(arrived, extra=["arrived_at", "edited_at"]))
    return store.read("snapshot").select("doc_id", "title", "text", "edited_at", "source_file", "line_no")


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of documents with similar TF-IDF vectors."""
    from corpusgraph.operators.models import article_clusters as clusters

    return clusters(tfidf_weights(spark, data_dir), k=8).select("doc_id", "cluster")


def article_clusters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty clusters after exactly 25 rounds, with each document's similarity to its centre."""
    from corpusgraph.operators.models import article_clusters as clusters

    return clusters(tfidf_weights(spark, data_dir), k=20, rounds=25)


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.operators.models import article_topics as topics

    return topics(_inputs.articles(spark, data_dir))
