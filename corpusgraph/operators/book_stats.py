"""Statistics over parsed books: per-book and per-author counts, year trends,
distinctive words, collocations and exact duplicate bodies.

Per-book figures are computed inside the book's own row (token arrays, their
distinct sets), so they need no shuffle; corpus-level figures aggregate with
map-side combining before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.functions.text import book_marked_tokens, book_tokens

FOUR_DIGITS = r"^[0-9]{4}$"


def book_token_stats(books: DataFrame) -> DataFrame:
    """``(book_id, author, year, tokens, distinct_unigrams, bigrams)`` per parsed book."""
    arrays = books.select(
        "book_id", "author", "year", book_tokens("body").alias("t"), book_marked_tokens("body").alias("m")
    )
    return arrays.select(
        "book_id",
        "author",
        "year",
        F.size("t").cast("long").alias("tokens"),
        F.size(F.array_distinct("t")).cast("long").alias("distinct_unigrams"),
        F.greatest(F.size("m") - 1, F.lit(0)).cast("long").alias("bigrams"),
    )


def author_vocabulary(books: DataFrame) -> DataFrame:
    """``(author, books, tokens, distinct_unigrams, ratio)`` per author last name ('' included)."""
    per_book = books.select("author", book_tokens("body").alias("t"))
    totals = per_book.groupBy("author").agg(
        F.count("*").alias("books"), F.sum(F.size("t")).cast("long").alias("tokens")
    )
    vocab = (
        per_book.select("author", F.explode(F.array_distinct("t")).alias("ngram"))
        .groupBy("author", "ngram")
        .agg(F.count("*").alias("n"))
        .groupBy("author")
        .agg(F.count("*").alias("distinct_unigrams"))
    )
    joined = totals.join(vocab, "author", "left")
    distinct = F.coalesce("distinct_unigrams", F.lit(0)).cast("long")
    return joined.select(
        "author",
        "books",
        "tokens",
        distinct.alias("distinct_unigrams"),
        F.when(F.col("tokens") > 0, distinct / F.col("tokens")).alias("ratio"),
    )


def ngram_year_trend(books: DataFrame) -> DataFrame:
    """``(ngram, year, occurrences, year_tokens, share)`` for four-digit years."""
    profile = unigrams_by_year_unsorted(books).where(F.col("year").rlike(FOUR_DIGITS))
    totals = profile.groupBy("year").agg(F.sum("occurrences").alias("year_tokens"))
    return profile.join(totals, "year").select(
        "ngram",
        "year",
        "occurrences",
        F.col("year_tokens").cast("long").alias("year_tokens"),
        (F.col("occurrences") / F.col("year_tokens")).alias("share"),
    )


def bigram_year_trend(books: DataFrame) -> DataFrame:
    """``(ngram, year, occurrences, year_bigrams, share)`` for four-digit years, end markers included."""
    from corpusgraph.operators.books import ngram_profile

    profile = ngram_profile(books, 2, "year", sort=False).where(F.col("year").rlike(FOUR_DIGITS))
    totals = profile.groupBy("year").agg(F.sum("occurrences").cast("long").alias("year_bigrams"))
    return profile.join(totals, "year").select(
        "ngram", "year", "occurrences", "year_bigrams", (F.col("occurrences") / F.col("year_bigrams")).alias("share")
    )


def unigrams_by_year_unsorted(books: DataFrame) -> DataFrame:
    from corpusgraph.operators.books import ngram_profile

    return ngram_profile(books, 1, "year", sort=False)


def first_year_of_unigram(books: DataFrame) -> DataFrame:
    """``(ngram, first_year, volumes, occurrences)``: earliest four-digit year of each unigram."""
    profile = unigrams_by_year_unsorted(books).where(F.col("year").rlike(FOUR_DIGITS))
    first = profile.groupBy("ngram").agg(F.min(F.struct("year", "volumes", "occurrences")).alias("f"))
    return first.select(
        "ngram",
        F.col("f.year").alias("first_year"),
        F.col("f.volumes").alias("volumes"),
        F.col("f.occurrences").alias("occurrences"),
    )


def distinctive_unigrams_by_year(books: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` unigrams of each year, a year's books taken as one TF-IDF document.

    ``(year, place, ngram, weight)``; ties by ngram ascending.
    """
    profile = unigrams_by_year_unsorted(books).select("year", "ngram", F.col("occurrences").alias("freq"))
    year_max = profile.groupBy("year").agg(F.max("freq").alias("m"))
    n_years = year_max.agg(F.count("*").cast("double")).scalar()
    df = profile.groupBy("ngram").agg(F.count("*").alias("df"))
    weighted = (
        profile.join(year_max, "year")
        .join(df, "ngram")
        .select(
            "year",
            "ngram",
            ((F.lit(0.5) + F.lit(0.5) * F.col("freq") / F.col("m")) * F.log10(n_years / F.col("df"))).alias(
                "weight"
            ),
        )
    )
    w = Window.partitionBy("year").orderBy(F.col("weight").desc(), F.col("ngram"))
    ranked = weighted.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return ranked.select("year", "place", "ngram", "weight")


def bigram_collocations(books: DataFrame, min_count: int = 5) -> DataFrame:
    """Word pairs by pointwise mutual information: ``(w1, w2, pair_count, pmi)``.

    Pairs come from the marked bigrams without ``_`` in either word; only pairs seen at
    least ``min_count`` times are kept, before the joins with the unigram counts.
    """
    from corpusgraph.functions.text import adjacent_pairs

    marked = books.select(book_marked_tokens("body").alias("m"))
    pairs = marked.select(F.explode(adjacent_pairs(F.col("m"))).alias("p")).select(
        F.col("p.a").alias("w1"), F.col("p.b").alias("w2")
    )
    pairs = pairs.where(~F.col("w1").contains("_") & ~F.col("w2").contains("_"))
    pair_counts = pairs.groupBy("w1", "w2").agg(F.count("*").alias("pair_count")).where(
        F.col("pair_count") >= min_count
    )
    uni = books.select(F.explode(book_tokens("body")).alias("w")).groupBy("w").agg(F.count("*").alias("c"))
    total = uni.agg(F.sum("c").cast("double")).scalar()
    c1 = uni.select(F.col("w").alias("w1"), F.col("c").alias("c1"))
    c2 = uni.select(F.col("w").alias("w2"), F.col("c").alias("c2"))
    joined = pair_counts.join(c1, "w1").join(c2, "w2")
    pmi = F.log2(F.col("pair_count") * total / (F.col("c1").cast("double") * F.col("c2")))
    return joined.select("w1", "w2", "pair_count", pmi.alias("pmi"))


def duplicate_book_texts(sections: DataFrame) -> DataFrame:
    """Books whose body equals another's: ``(book_id, original, copies)``.

    Bodies are compared by their SHA-256 digest and length, so only 40 bytes per
    book are shuffled instead of the text; two different bodies would have to
    collide in SHA-256 to be grouped. No normalisation: CRLF and LF differ.
    """
    keyed = sections.select("book_id", F.sha2("body", 256).alias("h"), F.length("body").alias("n"))
    groups = keyed.groupBy("h", "n").agg(
        F.count("*").alias("copies"), F.min("book_id").alias("original")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, ["h", "n"]).select("book_id", "original", "copies")
