"""Batch jobs that read raw inputs and write their results as text folders.

Each job takes its inputs as DataFrames and its output folder as a path, writes
the outputs, and returns its result: read back from the folders where the job
is a round trip, otherwise the persisted table the folders were written from. The
``*_run`` functions bind a job to a data folder and a fresh output folder below
the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.operators import books as bops
from corpusgraph.operators import components as comp
from corpusgraph.operators import history as hist
from corpusgraph.operators import linkfarm as lf
from corpusgraph.operators import mentions as ment
from corpusgraph.operators import pagerank as pr
from corpusgraph.operators import summary as summ
from corpusgraph.operators import tfidf as tfm
from corpusgraph.session import run_folder, state_folder
from corpusgraph.sources import sinks
from corpusgraph.sources.articles import load_articles, quarantined_articles
from corpusgraph.sources.books import load_books, quarantined_books
from corpusgraph.sources.links import load_links, quarantined_links
from corpusgraph.sources.tables import read_table
from corpusgraph.sources.titles import load_titles

# Text folders of the TF-IDF job and the value that each holds.
TERM_FOLDERS = {"counts": "freq", "tf": "tf", "weights": "tfidf"}


def ngram_profiles_job(raw_books: DataFrame, out: str) -> DataFrame:
    """Write profiles A1, A2, B1 and B2 to ``out/<name>``; quarantine books without marker.

    Books are parsed and tokenised once; the four profiles come out of a single
    aggregation, persisted while the four sorted folders are written.
    """
    spark = raw_books.sparkSession
    out = out.rstrip("/")
    quarantined_books(raw_books).write.mode("overwrite").parquet(f"{out}/quarantine")
    profiles = bops.all_profiles(load_books(raw_books)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in ("A1", "A2", "B1", "B2"):
            part = profiles.where(F.col("profile") == name)
            sinks.write_tsv(
                part, f"{out}/{name}", ["ngram", "attribute", "occurrences", "volumes"], ["ngram", "attribute"]
            )
    finally:
        profiles.unpersist()
    written = [
        sinks.read_profile(spark, f"{out}/{name}").select(F.lit(name).alias("profile"), "*")
        for name in ("A1", "A2", "B1", "B2")
    ]
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result


def tfidf_job(article_lines: DataFrame, out: str) -> DataFrame:
    """Write ``counts``, ``tf`` and ``weights`` TSV folders; quarantine invalid lines.

    The table is sorted once, and all three folders are written from that order.
    Returns ``(doc_id, term, freq, tf, doc_freq, tfidf)``, read from ``out/table``.
    """
    out = out.rstrip("/")
    quarantined_articles(article_lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    articles = load_articles(article_lines)
    counts = tfm.term_counts(articles).persist(StorageLevel.MEMORY_AND_DISK)
    table = tfm.tfidf_table(articles, counts).orderBy("doc_id", "term").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table.write.mode("overwrite").parquet(f"{out}/table")
        for folder, value in TERM_FOLDERS.items():
            sinks.write_term_table(table, f"{out}/{folder}", value, is_sorted=True)
    finally:
        table.unpersist()
        counts.unpersist()
    return article_lines.sparkSession.read.parquet(f"{out}/table")


def term_tables_round_trip(article_lines: DataFrame, out: str) -> DataFrame:
    """Run the TF-IDF job and read its three text folders back: ``(doc_id, term, freq, tf, tfidf)``.

    A pair that a folder lacks gets null there.
    """
    spark = article_lines.sparkSession
    tfidf_job(article_lines, out)
    counts, tf, weights = (sinks.read_term_table(spark, f"{out}/{f}", v) for f, v in TERM_FOLDERS.items())
    both = counts.join(tf, ["doc_id", "term"], "full_outer")
    return both.join(weights, ["doc_id", "term"], "full_outer").select("doc_id", "term", *TERM_FOLDERS.values())


def summary_job(article_lines: DataFrame, weights_dir: str, out: str, k: int = 5) -> DataFrame:
    """Summaries from stored TF-IDF weights; one sentence per line in ``out``.

    Returns ``(doc_id, pos, sentence, score, place)``.
    """
    spark = article_lines.sparkSession
    weights = sinks.read_term_table(spark, weights_dir, "tfidf")
    out = out.rstrip("/")
    sentences = summ.save_sentences(load_articles(article_lines), f"{run_folder(spark, 'sentences')}/rows")
    best = summ.summarize(summ.score_table(sentences, weights), k, sentences)
    table = f"{run_folder(spark, 'summaries')}/rows"
    best.write.parquet(table)
    best = spark.read.parquet(table)
    sinks.write_summaries(best, out)
    return best


def load_term_table(article_lines: DataFrame, out: str) -> DataFrame:
    """Round trip of the TF-IDF weights through tab-separated text."""
    spark = article_lines.sparkSession
    sinks.write_term_table(tfm.tfidf_weights(load_articles(article_lines)), out, "tfidf")
    return sinks.read_term_table(spark, out, "tfidf")


def pagerank_top_job(
    link_lines: DataFrame,
    page_titles: DataFrame,
    out: str,
    beta: float = 1.0,
    rounds: int = 25,
    k: int = 10,
    state: str | None = None,
) -> DataFrame:
    """PageRank for ``rounds`` rounds, the ``k`` best pages with titles, written as one file.

    Round state goes to ``state`` (``out/state`` by default), from which a stopped run resumes;
    unusable link lines go to ``out/quarantine``. Returns ``(page_id, title, rank, place)``.
    """
    out = out.rstrip("/")
    quarantined_links(link_lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    edges = load_links(link_lines)
    ranks = pr.pagerank(edges, rounds=rounds, beta=beta, state_dir=state or f"{out}/state")
    top = pr.top_ranks(ranks, k)
    titled = top.join(load_titles(page_titles), "page_id").select(
        "page_id", "title", "rank", F.col("place").cast("int").alias("place")
    )
    return _with_text(titled, out)


def _with_text(best: DataFrame, out: str) -> DataFrame:
    """Save a bounded ranking to ``out/table`` and as one text file to ``out/ranking``; returns the table."""
    best.write.mode("overwrite").parquet(f"{out}/table")
    best = best.sparkSession.read.parquet(f"{out}/table")
    sinks.write_ranking(best, f"{out}/ranking")
    return best


def full_ranking_job(link_lines: DataFrame, page_titles: DataFrame, out: str, rounds: int = 25) -> DataFrame:
    """Every titled page by ideal PageRank, written as text files whose names keep the order.

    Unusable link lines go to ``out/quarantine``. Returns ``(place, page_id, title, rank)``.
    """
    out = out.rstrip("/")
    quarantined_links(link_lines).write.parquet(f"{out}/quarantine")
    ranks = pr.pagerank_ideal(load_links(link_lines), rounds=rounds)
    pr.titled_ranking(ranks, load_titles(page_titles)).write.parquet(f"{out}/table")
    ranked = link_lines.sparkSession.read.parquet(f"{out}/table")
    sinks.write_full_ranking(ranked, f"{out}/ranking")
    return ranked


def link_bomb_job(
    link_lines: DataFrame,
    page_titles: DataFrame,
    out: str,
    keyword: str = lf.KEYWORD,
    target: str = lf.TARGET,
    factor: int = 2,
    rounds: int = 25,
    k: int = 10,
) -> DataFrame:
    """Back ``target`` with a link farm for ``keyword``, rank by ideal PageRank, write the top ``k``.

    Fails with ``ValueError`` when the target title is absent. Of the ``k`` best pages
    of the new graph, topic, target and farm pages are kept with their titles.
    Returns ``(page_id, title, rank)``.
    """
    out = out.rstrip("/")
    titles = load_titles(page_titles)
    edges = load_links(link_lines)
    farm = lf.build_farm(titles, edges, keyword, target, factor)
    ranks = pr.pagerank(farm.links, rounds=rounds, beta=1.0)
    top = pr.top_ranks(ranks, k)
    titled = top.join(farm.pages.select("page_id", "title"), "page_id").select("page_id", "title", "rank", "place")
    return _with_text(titled, out).select("page_id", "title", "rank")


def link_bow_tie_job(link_lines: DataFrame, out: str) -> DataFrame:
    """Write each page's strongly connected component and region to ``out/regions``.

    Unusable link lines go to ``out/quarantine``. Returns ``(page_id, component, region)``.
    """
    out = out.rstrip("/")
    quarantined_links(link_lines).write.parquet(f"{out}/quarantine")
    load_links(link_lines).distinct().write.parquet(f"{out}/links")
    comp.bow_tie(link_lines.sparkSession.read.parquet(f"{out}/links")).write.parquet(f"{out}/regions")
    return link_lines.sparkSession.read.parquet(f"{out}/regions")


def link_history_job(link_lines: DataFrame, out: str) -> DataFrame:
    """Write how long every link stood, crawl by crawl, to ``out/history``.

    Lines without a source or a crawl time go to ``out/quarantine``. Returns
    ``(src, dst, first_seen, gone_at, crawls)``.
    """
    out = out.rstrip("/")
    hist.uncrawled_lines(link_lines).write.parquet(f"{out}/quarantine")
    hist.link_history(link_lines).write.parquet(f"{out}/history")
    return link_lines.sparkSession.read.parquet(f"{out}/history")


def title_mentions_job(article_lines: DataFrame, page_titles: DataFrame, out: str) -> DataFrame:
    """Write which page titles each document mentions to ``out/mentions``.

    Invalid article lines go to ``out/quarantine``. Returns ``(doc_id, page_id, title, mentions)``.
    """
    out = out.rstrip("/")
    quarantined_articles(article_lines).write.parquet(f"{out}/quarantine")
    ment.title_mentions(load_articles(article_lines), load_titles(page_titles)).write.parquet(f"{out}/mentions")
    return article_lines.sparkSession.read.parquet(f"{out}/mentions")


def link_bow_tie_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_bow_tie_job(read_table(spark, data_dir, "link_lines"), run_folder(spark, "link-bow-tie"))


def link_history_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_history_job(read_table(spark, data_dir, "link_lines"), run_folder(spark, "link-history"))


def title_mentions_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, titles = (read_table(spark, data_dir, name) for name in ("article_lines", "page_titles"))
    return title_mentions_job(lines, titles, run_folder(spark, "title-mentions"))


def ngram_profiles_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-gram profile job over ``books``, writing below a fresh run folder."""
    return ngram_profiles_job(read_table(spark, data_dir, "books"), run_folder(spark, "ngram-profiles"))


def tfidf_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_job(read_table(spark, data_dir, "article_lines"), run_folder(spark, "tfidf"))


def summary_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF job, then summaries from the weights it stored."""
    lines = read_table(spark, data_dir, "article_lines")
    folder = run_folder(spark, "summary")
    tfidf_job(lines, f"{folder}/tfidf")
    return summary_job(lines, f"{folder}/tfidf/weights", f"{folder}/summaries")


def load_term_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_term_table(read_table(spark, data_dir, "article_lines"), run_folder(spark, "term-table"))


def term_table_sink_round_trip_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, TF and TF-IDF tables as text and back again, as later stages reuse them."""
    return term_tables_round_trip(read_table(spark, data_dir, "article_lines"), run_folder(spark, "term-tables"))


def pagerank_ideal_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank_top_job(
        read_table(spark, data_dir, "link_lines"),
        read_table(spark, data_dir, "page_titles"),
        run_folder(spark, "pagerank-ideal"),
        beta=1.0,
        state=state_folder(spark, "pagerank"),
    )


def pagerank_taxed_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank_top_job(
        read_table(spark, data_dir, "link_lines"),
        read_table(spark, data_dir, "page_titles"),
        run_folder(spark, "pagerank-taxed"),
        beta=0.85,
        state=state_folder(spark, "pagerank"),
    )


def link_bomb_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_bomb_job(
        read_table(spark, data_dir, "link_lines"),
        read_table(spark, data_dir, "page_titles"),
        run_folder(spark, "link-bomb"),
    )


def full_ideal_ranking_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ranking job over the link dump and the title list."""
    return full_ranking_job(
        read_table(spark, data_dir, "link_lines"),
        read_table(spark, data_dir, "page_titles"),
        run_folder(spark, "full-ranking"),
    )
