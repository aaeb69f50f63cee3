"""Mentions of very many phrases in a corpus, found together.

Each phrase is looked up by one key that its text must hold: the only term of a short phrase,
or two adjacent terms of a longer one, around its rarest term. Texts and phrases are joined by
that key alone, and what is left of a phrase is compared in place. Both sides of each join grow with
the corpus and their files are far smaller than their rows, so all joins are sort-merge joins:
none may be broadcast on the strength of a file's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.functions.text import adjacent_pairs, article_tokens, pair_text
from corpusgraph.session import run_folder

_LINE = ["source_file", "line_no"]


def title_phrases(titles: DataFrame) -> DataFrame:
    """``(page_id, title, words)``: the terms of each title, of equal ones the lowest page's; titles without a term drop out."""
    words = article_tokens(F.translate("title", "_", " "))
    phrases = titles.select("page_id", "title", words.alias("words")).where(F.size("words") > 0)
    return phrases.groupBy("words").agg(F.min(F.struct("page_id", "title")).alias("page")).select("page.*", "words")


def keyed_phrases(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """``phrases`` with ``key``, a term or two adjacent ones, and ``at``, its place in the phrase.

    ``term_counts`` is ``(term, n)`` over the texts; a phrase with a term that they lack gets a
    key with that term, so it is never looked at again.
    """
    long = phrases.where(F.size("words") > 2)
    terms = long.select("page_id", F.posexplode("words").alias("pos", "term")).join(term_counts.hint("merge"), "term", "left")
    rarest = terms.groupBy("page_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "pos"))["pos"].alias("pos"))
    long = long.join(rarest.hint("merge"), "page_id").withColumn("at", F.least("pos", F.size("words") - 2)).drop("pos")
    both = phrases.where(F.size("words") <= 2).withColumn("at", F.lit(0)).unionByName(long)
    return both.withColumn("key", F.array_join(F.slice("words", F.col("at") + 1, 2), " "))


def title_mentions(articles: DataFrame, titles: DataFrame) -> DataFrame:
    """``(doc_id, page_id, title, mentions)``: how often a document's lines hold each page's title as a phrase.

    Case and punctuation don't matter, mentions may overlap, and none spans two lines.
    """
    path = f"{run_folder(articles.sparkSession, 'mentions')}/lines"
    articles.select(*_LINE, "doc_id", article_tokens("text").alias("terms")).write.parquet(path)
    lines = articles.sparkSession.read.parquet(path)
    counts = lines.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    phrases = keyed_phrases(title_phrases(titles), counts)

    one = phrases.where(F.size("words") == 1).select("key", "page_id", "title")
    terms = lines.select("doc_id", F.explode("terms").alias("key")).groupBy("doc_id", "key").agg(F.count("*").alias("n"))
    found = terms.join(one.hint("merge"), "key").select("doc_id", "page_id", "title", "n")

    more = phrases.where(F.size("words") > 1).select("key", "page_id", "title", "words", "at")
    pairs = lines.where(F.size("terms") > 1).select(*_LINE, "doc_id", F.posexplode(adjacent_pairs(F.col("terms"))).alias("pos", "pair"))
    near = pairs.select(*_LINE, "doc_id", "pos", pair_text(F.col("pair")).alias("key")).join(more.hint("merge"), "key")
    whole = near.where(F.size("words") == 2).select("doc_id", "page_id", "title", F.lit(1).cast("long").alias("n"))

    # Longer phrases are compared with the line's terms, which are fetched once a line.
    start = (F.col("pos") - F.col("at")).alias("start")
    parts = near.where((F.size("words") > 2) & (F.col("pos") >= F.col("at"))).groupBy(*_LINE).agg(
        F.collect_list(F.struct(start, "page_id", "title", "words")).alias("near")
    )
    same = F.filter("near", lambda x: F.slice(F.col("terms"), x["start"] + 1, F.size(x["words"])) == x["words"])
    compared = lines.join(parts.hint("merge"), _LINE).select("doc_id", F.explode(same).alias("hit")).select(
        "doc_id", "hit.page_id", "hit.title", F.lit(1).cast("long").alias("n")
    )
    every = found.unionByName(whole).unionByName(compared)
    return every.groupBy("doc_id", "page_id", "title").agg(F.sum("n").alias("mentions"))
