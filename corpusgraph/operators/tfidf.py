"""Term statistics over articles: counts, augmented TF, IDF and TF-IDF.

All lines sharing a ``doc_id`` form one document. Terms are cleaned lower-case
words with digits kept. ``N`` counts the distinct documents among valid lines,
including documents without any term; IDF is ``log10(N / doc_freq)`` with no
smoothing, so a term in every document weighs 0.

Joins against per-key tables (document maxima, term IDF) are plain equi-joins:
adaptive execution turns them into broadcasts when the measured side is small and
splits skewed keys (a term present in every document) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.functions.order import rounded_desc
from corpusgraph.functions.text import article_tokens


def article_terms(articles: DataFrame) -> DataFrame:
    """One row per term occurrence: ``(source_file, line_no, pos, doc_id, term)``."""
    return articles.select(
        "source_file",
        "line_no",
        F.posexplode(article_tokens("text")).alias("pos", "term"),
        "doc_id",
    ).select("source_file", "line_no", "pos", "doc_id", "term")


def term_counts(articles: DataFrame) -> DataFrame:
    """Raw frequency of each term in each document: ``(doc_id, term, freq)``."""
    terms = articles.select("doc_id", F.explode(article_tokens("text")).alias("term"))
    return terms.groupBy("doc_id", "term").agg(F.count("*").alias("freq"))


def corpus_size(articles: DataFrame) -> DataFrame:
    """One row ``(n_docs)``: distinct documents among valid lines."""
    return articles.agg(F.count_distinct("doc_id").alias("n_docs"))


def inverse_doc_frequency(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, doc_freq, idf)`` with ``idf = log10(n_docs / doc_freq)``.

    ``n_docs`` is a one-row frame; it enters as a scalar subquery, evaluated once.
    """
    # Every row has a positive freq; counting on it keeps the counts aggregate the
    # same as in the TF branch, so one shuffle of the counts serves both.
    df = counts.groupBy("term").agg(F.count_if(F.col("freq") > 0).alias("doc_freq"))
    n = n_docs.select(F.col("n_docs").cast("double")).scalar()
    return df.select("term", "doc_freq", F.log10(n / F.col("doc_freq")).alias("idf"))


def term_frequency(counts: DataFrame, base: float = 0.5, scale: float = 0.5) -> DataFrame:
    """Augmented TF: ``base + scale * freq / (largest freq in the document)``."""
    doc_max = counts.groupBy("doc_id").agg(F.max("freq").alias("max_freq"))
    return counts.join(doc_max, "doc_id").select(
        "doc_id",
        "term",
        "freq",
        (F.lit(base) + F.lit(scale) * F.col("freq") / F.col("max_freq")).alias("tf"),
    )


def tfidf_table(articles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, freq, tf, doc_freq, tfidf)`` for every document and term.

    ``counts`` may pass in term counts of ``articles`` already computed (for example
    persisted by a job), so the text is tokenised once for both the TF and the
    document-frequency branches.
    """
    counts = term_counts(articles) if counts is None else counts
    idf = inverse_doc_frequency(counts, corpus_size(articles))
    tf = term_frequency(counts)
    return tf.join(idf, "term").select(
        "doc_id",
        "term",
        "freq",
        "tf",
        "doc_freq",
        (F.col("tf") * F.col("idf")).alias("tfidf"),
    )


def tfidf_weights(articles: DataFrame) -> DataFrame:
    """``(doc_id, term, tfidf)``."""
    return tfidf_table(articles).select("doc_id", "term", "tfidf")


def top_terms_per_document(weights: DataFrame, k: int = 5) -> DataFrame:
    """Each document's ``k`` heaviest terms: ``(doc_id, place, term, tfidf)``.

    Weights equal to 12 decimals tie and the lower term wins.
    """
    w = Window.partitionBy("doc_id").orderBy(rounded_desc("tfidf", 12), F.col("term"))
    ranked = weights.select("doc_id", "term", "tfidf", F.row_number().over(w).alias("place"))
    return ranked.where(F.col("place") <= k).select("doc_id", "place", "term", "tfidf")
