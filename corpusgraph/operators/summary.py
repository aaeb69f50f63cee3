"""Extractive summaries: split articles into sentences, score them by TF-IDF, pick the best.

A sentence ends at a full stop followed by a space; both characters are removed
and the rest of the wording is kept. A document's sentences are numbered across
all its lines in order of file, line and place in the line. A sentence's score is
the sum of its five heaviest token weights (repeats count each time, a missing
weight counts 0); sentences without tokens are never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.functions.order import rounded_desc
from corpusgraph.functions.text import article_tokens, line_breaks_to_spaces
from corpusgraph.operators.sequence import line_offsets

SCORE_PLACES = 9


def article_sentences(articles: DataFrame) -> DataFrame:
    """``(doc_id, pos, sentence)``: every non-empty piece between ``'. '`` cuts."""
    pieces = F.array_remove(F.split(line_breaks_to_spaces("text"), r"\. ", -1), "")
    lines = articles.select("source_file", "line_no", "doc_id", pieces.alias("pieces"))
    lines = lines.withColumn("n", F.size("pieces"))
    offsets = line_offsets(lines.where(F.col("n") > 0), "doc_id", "source_file", "line_no", "n")
    placed = lines.where(F.col("n") > 0).join(offsets, ["doc_id", "source_file", "line_no"])
    exploded = placed.select(
        "doc_id", "offset", F.posexplode("pieces").alias("i", "sentence")
    )
    return exploded.select(
        "doc_id", (F.col("offset") + F.col("i")).cast("int").alias("pos"), "sentence"
    )


def save_sentences(articles: DataFrame, path: str) -> DataFrame:
    """Write ``(doc_id, pos, sentence, terms)`` to ``path`` and read it back.

    The text is cut and tokenised once; term counts and scores both start from here.
    """
    sentences = article_sentences(articles).withColumn("terms", article_tokens("sentence"))
    sentences.write.parquet(path)
    return articles.sparkSession.read.parquet(path)


def sentence_terms(sentences: DataFrame) -> DataFrame:
    """``(doc_id, pos, k, term)``: cleaned terms of every sentence, saved ones if there are any."""
    terms = F.col("terms") if "terms" in sentences.columns else article_tokens("sentence")
    return sentences.select("doc_id", "pos", F.posexplode(terms).alias("k", "term"))


def term_counts(sentences: DataFrame) -> DataFrame:
    """``(doc_id, term, freq)``: as over whole texts, since a cut never parts or joins terms."""
    return sentence_terms(sentences).groupBy("doc_id", "term").agg(F.count("*").alias("freq"))


def sentence_term_weights(sentences: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach the document's TF-IDF weight to each token occurrence (null if none)."""
    terms = sentence_terms(sentences)
    w = weights.select("doc_id", "term", "tfidf")
    return terms.join(w, ["doc_id", "term"], "left").select("doc_id", "pos", "k", "term", "tfidf")


def score_table(sentences: DataFrame, weights: DataFrame, top_terms: int = 5) -> DataFrame:
    """``(doc_id, pos, score)``: sum of the ``top_terms`` largest token weights."""
    tw = sentence_term_weights(sentences, weights).select(
        "doc_id", "pos", F.coalesce("tfidf", F.lit(0.0)).alias("w")
    )
    heaviest = Window.partitionBy("doc_id", "pos").orderBy(F.col("w").desc())
    top = tw.withColumn("r", F.row_number().over(heaviest)).where(F.col("r") <= top_terms)
    return top.groupBy("doc_id", "pos").agg(F.sum("w").alias("score"))


def sentence_scores(sentences: DataFrame, weights: DataFrame, top_terms: int = 5) -> DataFrame:
    """``(doc_id, pos, sentence, score)`` of every sentence that has terms."""
    return _with_text(score_table(sentences, weights, top_terms), sentences).select(
        "doc_id", "pos", "sentence", "score"
    )


def _with_text(scored: DataFrame, sentences: DataFrame | None) -> DataFrame:
    if sentences is None:
        return scored
    return scored.join(sentences.select("doc_id", "pos", "sentence"), ["doc_id", "pos"])


def summarize(scores: DataFrame, k: int = 5, sentences: DataFrame | None = None) -> DataFrame:
    """Each document's ``k`` best sentences with ``place``; equal scores (9 places) keep pos order.

    ``scores`` either carries the text, or ``sentences`` gives it for the chosen ones only.
    """
    w = Window.partitionBy("doc_id").orderBy(rounded_desc("score", SCORE_PLACES), F.col("pos"))
    best = scores.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return _with_text(best, sentences).select("doc_id", "pos", "sentence", "score", "place")


def summary_coverage(sentences: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    """``(doc_id, terms, covered, coverage)``: share of a document's terms found in its summary.

    ``terms`` and ``covered`` count distinct terms. Documents without terms give no row.
    """
    w = Window.partitionBy("doc_id").orderBy(rounded_desc("score", SCORE_PLACES), F.col("pos"))
    best = scores.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    chosen = best.select("doc_id", "pos", F.lit(True).alias("chosen"))
    terms = sentence_terms(sentences).join(chosen, ["doc_id", "pos"], "left")
    per_term = terms.groupBy("doc_id", "term").agg(F.max("chosen").alias("chosen"))
    per_doc = per_term.groupBy("doc_id").agg(F.count("*").alias("terms"), F.count("chosen").alias("covered"))
    return per_doc.withColumn("coverage", F.col("covered") / F.col("terms"))


def top_sentences(scores: DataFrame, k: int = 5, sentences: DataFrame | None = None) -> DataFrame:
    """The ``k`` best sentences of the corpus: ``(place, doc_id, pos, sentence, score)``."""
    best = scores.orderBy(
        rounded_desc("score", SCORE_PLACES), F.col("doc_id"), F.col("pos")
    ).limit(k)
    w = Window.orderBy(rounded_desc("score", SCORE_PLACES), F.col("doc_id"), F.col("pos"))
    # The window runs over at most k rows left by the limit.
    placed = best.withColumn("place", F.row_number().over(w))
    return _with_text(placed, sentences).select("place", "doc_id", "pos", "sentence", "score")


def distinct_summary(sentences: DataFrame, weights: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """``(doc_id, place, pos, sentence, gain)``: up to ``k`` sentences that each add something new.

    A sentence's gain is the weight of its distinct terms that no sentence chosen before it in
    the document holds. The greatest gain is chosen ``k`` times over; equal gains (9 places) go
    to the lower ``pos``, and gains of 0 are never chosen. Every document takes its next
    sentence in the same round; what is left after a round is written below ``folder``.
    """
    spark = sentences.sparkSession

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    terms = sentence_term_weights(sentences, weights).where(F.col("tfidf") > 0)
    new = saved("terms", terms.select("doc_id", "pos", "term", "tfidf").distinct())
    rank = F.struct(F.round("gain", SCORE_PLACES), -F.col("pos"))
    for place in range(1, k + 1):
        gains = new.groupBy("doc_id", "pos").agg(F.sum("tfidf").alias("gain"))
        best = gains.where(F.round("gain", SCORE_PLACES) > 0).groupBy("doc_id").agg(
            F.max_by(F.struct("pos", "gain"), rank).alias("best")
        )
        chosen = saved(f"chosen/place={place}", best.select("doc_id", "best.*"))
        if place < k:
            told = new.join(chosen.select("doc_id", "pos"), ["doc_id", "pos"]).select("doc_id", "term")
            new = saved(f"new/{place}", new.join(told, ["doc_id", "term"], "left_anti"))
    summary = spark.read.schema("doc_id string, pos int, gain double, place int").parquet(f"{folder}/chosen")
    return _with_text(summary, sentences).select("doc_id", "place", "pos", "sentence", "gain")
