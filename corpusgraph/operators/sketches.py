"""Approximate summaries for corpora too large to count exactly.

* distinct unigrams per year: HyperLogLog++ (``approx_count_distinct``) with a
  0.5% relative standard deviation, merged from per-partition sketches;
* most frequent unigrams: counts with map-side combining, so the shuffle is at
  most one row per distinct word and partition, followed by a bounded top-k;
* length quantiles: Greenwald-Khanna sketches (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.functions.text import article_tokens, book_tokens


def approx_distinct_unigrams_by_year(books: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(year, distinct_unigrams)`` estimated with HyperLogLog++.

    Each book contributes its distinct words only (taken inside its row), which
    shrinks the sketch input without changing the estimate.
    """
    words = books.select("year", F.explode(F.array_distinct(book_tokens("body"))).alias("ngram"))
    return words.groupBy("year").agg(
        F.approx_count_distinct("ngram", rsd).cast("double").alias("distinct_unigrams")
    )


def approx_top_unigrams(books: DataFrame, k: int = 100) -> DataFrame:
    """``(ngram, occurrences)`` of the ``k`` most frequent unigrams.

    The counts are exact: partial aggregation bounds the shuffle by the vocabulary
    per partition, and the top-k keeps only ``k`` rows per partition.
    """
    counts = books.select(F.explode(book_tokens("body")).alias("ngram")).groupBy("ngram").agg(
        F.count("*").cast("double").alias("occurrences")
    )
    return counts.orderBy(F.col("occurrences").desc(), F.col("ngram")).limit(k)


def approx_article_length_quantiles(
    articles: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``(q, terms)``: approximate quantiles of the number of terms per document.

    Every distinct doc_id counts, with length 0 when it has no terms.
    """
    per_line = articles.select("doc_id", F.size(article_tokens("text")).alias("n"))
    lengths = per_line.groupBy("doc_id").agg(F.sum("n").alias("terms"))
    pct = lengths.agg(F.percentile_approx("terms", list(qs), accuracy).alias("v"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return pct.select(F.explode(F.arrays_zip(qcol.alias("q"), F.col("v").alias("terms"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.terms").cast("long").alias("terms")
    )
