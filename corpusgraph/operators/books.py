"""Book parsing and n-gram profiles.

A book is one whole file: header lines, a start marker (`` ***``), then the body.
The operators here turn the ``books`` table (one row per file) into sections,
author and year attributes, token streams and the four n-gram profiles:

* unigrams by release year (A1) and by author last name (B1),
* bigrams by release year (A2) and by author last name (B2).

A profile row counts the n-gram's occurrences and the number of distinct books
(volumes) that contain it. Each book is tokenised inside its own row, so the
per-book distinct set is taken with ``array_distinct`` and the only shuffle is
the partially aggregated one on ``(ngram, attribute)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusgraph.functions.text import (
    adjacent_pairs,
    book_marked_tokens,
    book_tokens,
    first_line_after,
    pair_text,
)

MARKER = " ***"


def _marker_at(raw: Column) -> Column:
    return F.instr(raw, MARKER)


def author_name(header: Column) -> Column:
    """Text after the first ``Author: `` up to the line end, spaces trimmed; '' if absent."""
    return F.trim(first_line_after(header, "Author: "))


def author_last(header: Column) -> Column:
    """Last space-separated word of the author name ('' when there is none)."""
    return F.substring_index(author_name(header), " ", -1)


def author_first(header: Column) -> Column:
    """First space-separated word of the author name ('' when there is none)."""
    return F.substring_index(author_name(header), " ", 1)


def release_year(header: Column) -> Column:
    """First four consecutive digits of the ``Release Date: `` line, else the line, else ''."""
    line = first_line_after(header, "Release Date: ")
    digits = F.regexp_extract(line, r"([0-9]{4})", 1)
    return F.when(digits != "", digits).otherwise(line)


def book_sections(books: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split each book at the first `` ***`` into header and body; books without it give no row.

    ``books`` has ``path`` and ``raw``; ``book_id`` is the path. The rest of the marker
    line, the end marker and any trailer stay in the body. Nothing is trimmed.
    Columns named in ``keep`` are carried along after ``book_id``.
    """
    keep = keep or []
    at = _marker_at(F.col("raw"))
    return (
        books.select("path", *keep, "raw")
        .where(at > 0)
        .select(
            F.col("path").alias("book_id"),
            *keep,
            F.expr(f"substr(raw, 1, instr(raw, '{MARKER}') - 1)").alias("header"),
            F.expr(f"substr(raw, instr(raw, '{MARKER}') + {len(MARKER)})").alias("body"),
        )
    )


def book_authors(sections: DataFrame) -> DataFrame:
    """Author last name and first word of each book's first ``Author: `` line."""
    header = F.col("header")
    return sections.select(
        "book_id",
        author_last(header).alias("author_last"),
        author_first(header).alias("author_first"),
    )


def book_years(sections: DataFrame) -> DataFrame:
    """Release year string of each book (see :func:`release_year`)."""
    return sections.select("book_id", release_year(F.col("header")).alias("year"))


def book_unigrams(books: DataFrame) -> DataFrame:
    """One row per cleaned lower-case word of each body: ``(book_id, pos, ngram)``."""
    return books.select("book_id", F.posexplode(book_tokens("body")).alias("pos", "ngram"))


def book_bigrams(books: DataFrame) -> DataFrame:
    """One row per adjacent word pair of each marked body: ``(book_id, pos, ngram)``."""
    marked = books.select("book_id", book_marked_tokens("body").alias("m"))
    pairs = marked.select("book_id", F.posexplode(adjacent_pairs(F.col("m"))).alias("pos", "pair"))
    return pairs.select("book_id", "pos", pair_text(F.col("pair")).alias("ngram"))


def _grams(books: DataFrame, n: int, attributes: list[str]) -> DataFrame:
    """``(*attributes, g)`` with ``g`` the array of a book's unigrams or bigrams.

    The token array is a column before the pairs are formed, so the body is
    tokenised once per book.
    """
    if n == 1:
        return books.select(*attributes, book_tokens("body").alias("g"))
    if n == 2:
        marked = books.select(*attributes, book_marked_tokens("body").alias("m"))
        return marked.select(*attributes, F.transform(adjacent_pairs(F.col("m")), pair_text).alias("g"))
    raise ValueError("n must be 1 (unigrams) or 2 (bigrams)")


def weighted_grams(books: DataFrame, n: int, attributes: list[str]) -> DataFrame:
    """Per book, one row per n-gram instance and one per distinct n-gram.

    Output ``(attr..., ngram, occ, vol)``: instance rows carry ``occ=1, vol=0`` and the
    book's distinct n-grams carry ``occ=0, vol=1``; summing both over a group gives
    occurrences and volumes with a single partially aggregated shuffle. Distinctness
    is decided inside the book's row, which is valid because book ids are unique.
    """
    grams = _grams(books, n, attributes)
    both = grams.select(
        *attributes,
        F.explode(
            F.array(
                F.struct(F.col("g").alias("items"), F.lit(1).alias("occ"), F.lit(0).alias("vol")),
                F.struct(
                    F.array_distinct("g").alias("items"), F.lit(0).alias("occ"), F.lit(1).alias("vol")
                ),
            )
        ).alias("part"),
    )
    return both.select(
        *attributes,
        F.explode("part.items").alias("ngram"),
        F.col("part.occ").alias("occ"),
        F.col("part.vol").alias("vol"),
    )


def ngram_profile(books: DataFrame, n: int, attribute: str, sort: bool = True) -> DataFrame:
    """Profile of n-grams (1 or 2) by a book attribute (``year`` or ``author``).

    Returns ``(ngram, <attribute>, occurrences, volumes)``, ordered by n-gram and then
    attribute comparing UTF-8 bytes (Spark's binary string order) when ``sort``.
    """
    rows = weighted_grams(books, n, [attribute])
    profile = rows.groupBy("ngram", attribute).agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("vol").cast("long").alias("volumes"),
    )
    return profile.orderBy("ngram", attribute) if sort else profile


def unigrams_by_year(books: DataFrame) -> DataFrame:
    """Profile A1: unigram occurrences and volumes per release year."""
    return ngram_profile(books, 1, "year")


def unigrams_by_author(books: DataFrame) -> DataFrame:
    """Profile B1: unigram occurrences and volumes per author last name."""
    return ngram_profile(books, 1, "author")


def bigrams_by_year(books: DataFrame) -> DataFrame:
    """Profile A2: bigram occurrences and volumes per release year."""
    return ngram_profile(books, 2, "year")


def bigrams_by_author(books: DataFrame) -> DataFrame:
    """Profile B2: bigram occurrences and volumes per author last name."""
    return ngram_profile(books, 2, "author")


PROFILES = {"A1": (1, "year"), "A2": (2, "year"), "B1": (1, "author"), "B2": (2, "author")}


def all_profiles(books: DataFrame) -> DataFrame:
    """All four profiles from one pass over the parsed books, in one aggregation.

    Output ``(profile, ngram, attribute, occurrences, volumes)``. Each book's token
    arrays are built once and feed the four profiles, so the books are parsed and
    tokenised a single time; one shuffle on ``(profile, ngram, attribute)`` follows.
    """
    tokens = books.select("year", "author", book_tokens("body").alias("u"), book_marked_tokens("body").alias("m"))
    base = tokens.select("year", "author", "u", F.transform(adjacent_pairs(F.col("m")), pair_text).alias("b"))
    stacked = base.select(
        F.explode(
            F.array(
                F.struct(F.lit("A1").alias("profile"), F.col("year").alias("attribute"), F.col("u").alias("g")),
                F.struct(F.lit("B1").alias("profile"), F.col("author").alias("attribute"), F.col("u").alias("g")),
                F.struct(F.lit("A2").alias("profile"), F.col("year").alias("attribute"), F.col("b").alias("g")),
                F.struct(F.lit("B2").alias("profile"), F.col("author").alias("attribute"), F.col("b").alias("g")),
            )
        ).alias("s")
    ).select("s.profile", "s.attribute", "s.g")
    both = stacked.select(
        "profile",
        "attribute",
        F.explode(
            F.array(
                F.struct(F.col("g").alias("items"), F.lit(1).alias("occ"), F.lit(0).alias("vol")),
                F.struct(
                    F.array_distinct("g").alias("items"), F.lit(0).alias("occ"), F.lit(1).alias("vol")
                ),
            )
        ).alias("part"),
    ).select(
        "profile",
        "attribute",
        F.explode("part.items").alias("ngram"),
        F.col("part.occ").alias("occ"),
        F.col("part.vol").alias("vol"),
    )
    return both.groupBy("profile", "ngram", "attribute").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("vol").cast("long").alias("volumes"),
    )
