"""How long links stand, from repeated crawls of the same pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.sources.links import load_links, parsed_link_lines


def uncrawled_lines(link_lines: DataFrame) -> DataFrame:
    """Lines that belong to no crawl, with a reason: ``(source_file, line_no, value, reason)``."""
    parsed = parsed_link_lines(link_lines, ["crawled_at"])
    reason = F.when(F.col("src").isNull(), F.lit("no source")).when(F.col("crawled_at").isNull(), F.lit("no crawl time"))
    return parsed.select("source_file", "line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def link_history(link_lines: DataFrame) -> DataFrame:
    """``(src, dst, first_seen, gone_at, crawls)``: every unbroken run of crawls that hold a link.

    A crawl is one source page at one time, from all of its lines; it may hold no link at
    all. ``gone_at`` is the page's first crawl after the run, null while the link stands.
    """
    lines = parsed_link_lines(link_lines, ["crawled_at"])
    in_time = Window.partitionBy("src").orderBy("crawled_at")
    crawls = (
        lines.where(F.col("src").isNotNull() & F.col("crawled_at").isNotNull())
        .select("src", "crawled_at")
        .distinct()
        .select("src", "crawled_at", F.row_number().over(in_time).alias("n"), F.lead("crawled_at").over(in_time).alias("next_at"))
    )
    links = load_links(link_lines, keep_line=True, extra=["crawled_at"]).select("src", "dst", "crawled_at").distinct()
    # Within a run the crawl's number and the link's own count rise together.
    run = F.col("n") - F.row_number().over(Window.partitionBy("src", "dst").orderBy("n"))
    held = links.join(crawls, ["src", "crawled_at"]).withColumn("run", run)
    return (
        held.groupBy("src", "dst", "run")
        .agg(
            F.min("crawled_at").alias("first_seen"),
            F.max_by("next_at", "n").alias("gone_at"),
            F.count("*").alias("crawls"),
        )
        .drop("run")
    )
