"""Link-farm what-if analysis: how far a farm of fake pages lifts a target page.

Given a keyword and a target title, the topic pages are those whose title holds
the keyword (ASCII case-insensitive), the target excluded. The farm adds
``factor * m`` new pages (``m`` topic pages) with ids from ``F = 2 +`` the largest
id in titles or edges, so they collide with no existing page. The new graph keeps
only the edges leaving topic pages, adds one edge topic page -> target for each
topic page with out-links, and links every farm page to and from the target.

Only scalars (the target id, ``m`` and ``F``) return to the driver; every page and
edge set stays a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYWORD = "surfing"
TARGET = "Quillmere_Highlands_Park"


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def title_lookup(titles: DataFrame, title: str = TARGET) -> DataFrame:
    """The lowest page id whose title equals ``title`` exactly (0 or 1 row)."""
    return titles.where(F.col("title") == F.lit(title)).orderBy("page_id").limit(1).select("page_id", "title")


def title_search(titles: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Pages whose title contains ``keyword``, ASCII letters compared case-insensitively."""
    needle = keyword.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return titles.where(F.instr(_ascii_lower(F.col("title")), needle) > 0).select("page_id", "title")


def find_target(titles: DataFrame, title: str = TARGET) -> int:
    """Id of the target page; a clear error when no title matches."""
    row = title_lookup(titles, title).first()
    if row is None:
        raise ValueError(f"target page {title!r} not found in the title list")
    return int(row["page_id"])


def topic_pages(titles: DataFrame, keyword: str, target_id: int) -> DataFrame:
    return title_search(titles, keyword).where(F.col("page_id") != F.lit(target_id))


def topic_subgraph(edges: DataFrame, topic: DataFrame) -> DataFrame:
    """Edges whose source is a topic page; destinations are not filtered."""
    return edges.join(topic.select(F.col("page_id").alias("src")), "src", "left_semi").select("src", "dst")


@dataclass
class Farm:
    """The what-if graph: its pages with roles, its edges and the scalars behind them."""

    pages: DataFrame  # (page_id, title, role)
    links: DataFrame  # (src, dst)
    target_id: int
    topic_count: int
    first_id: int


def first_free_id(titles: DataFrame, edges: DataFrame) -> int:
    """2 + the largest page id among titles and both ends of the edges."""
    top = titles.agg(F.max("page_id")).first()[0]
    e = edges.agg(F.max("src"), F.max("dst")).first()
    ids = [v for v in (top, e[0], e[1]) if v is not None]
    return (max(ids) if ids else 0) + 2


def build_farm(
    titles: DataFrame,
    edges: DataFrame,
    keyword: str = KEYWORD,
    target: str = TARGET,
    factor: int = 2,
    first_id: int | None = None,
) -> Farm:
    """Pages and edges of the link farm for ``keyword`` backing ``target``."""
    spark = titles.sparkSession
    target_id = find_target(titles, target)
    topic = topic_pages(titles, keyword, target_id)
    m = topic.count()
    start = first_free_id(titles, edges) if first_id is None else first_id
    farm_ids = spark.range(start, start + factor * m).select(F.col("id").alias("page_id"))
    target_row = title_lookup(titles, target).select("page_id", "title", F.lit("target").alias("role"))
    pages = (
        topic.select("page_id", "title", F.lit("topic").alias("role"))
        .unionByName(target_row)
        .unionByName(
            farm_ids.select(
                "page_id",
                F.concat(F.lit("fake "), F.col("page_id").cast("string")).alias("title"),
                F.lit("farm").alias("role"),
            )
        )
    )
    kept = topic_subgraph(edges, topic)
    t = F.lit(target_id).cast("long")
    to_target = kept.select("src").distinct().select("src", t.alias("dst"))
    farm_in = farm_ids.select(F.col("page_id").alias("src"), t.alias("dst"))
    farm_out = farm_ids.select(t.alias("src"), F.col("page_id").alias("dst"))
    links = kept.unionByName(to_target).unionByName(farm_in).unionByName(farm_out)
    return Farm(pages, links, target_id, m, start)


def farm_graphs(
    titles: DataFrame,
    edges: DataFrame,
    factors: list[int],
    keyword: str = KEYWORD,
    target: str = TARGET,
) -> tuple[DataFrame, DataFrame, int, int, int]:
    """Farm edge lists for several factors at once, keyed by ``factor``.

    Returns ``(links(factor, src, dst), topic(page_id, title), target_id, m, F)``.
    The topic part of the graph is shared; farm ids come from one range.
    """
    spark = titles.sparkSession
    target_id = find_target(titles, target)
    topic = topic_pages(titles, keyword, target_id)
    m = topic.count()
    start = first_free_id(titles, edges)
    kept = topic_subgraph(edges, topic)
    t = F.lit(target_id).cast("long")
    to_target = kept.select("src").distinct().select("src", t.alias("dst"))
    base = kept.unionByName(to_target)
    each = F.explode(F.array(*[F.lit(int(f)) for f in factors])).alias("factor")
    shared = base.select(each, "src", "dst")
    widest = max(factors) * m
    ids = spark.range(start, start + widest).select(F.col("id").alias("page_id"))
    farm = ids.select(each, "page_id").where(F.col("page_id") < F.lit(start) + F.col("factor") * m)
    farm_links = farm.select("factor", F.col("page_id").alias("src"), t.alias("dst")).unionByName(
        farm.select("factor", t.alias("src"), F.col("page_id").alias("dst"))
    )
    links = shared.select("factor", "src", "dst").unionByName(farm_links)
    return links, topic, target_id, m, start
