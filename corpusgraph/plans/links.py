"""Link-graph queries over a data folder holding ``link_lines`` and ``page_titles``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.operators import graph as g
from corpusgraph.operators import linkfarm as lf
from corpusgraph.operators import pagerank as pr
from corpusgraph.plans import _inputs
from corpusgraph.session import run_folder
from corpusgraph.sources.links import quarantined_links
from corpusgraph.sources.tables import read_table


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges; lines that give none are set aside below a fresh run folder."""
    raw = read_table(spark, data_dir, "link_lines")
    quarantined_links(raw).write.parquet(f"{run_folder(spark, 'links')}/quarantine")
    return _inputs.edges(spark, data_dir)


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs.titles(spark, data_dir)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.out_degrees(_inputs.edges(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degrees(_inputs.edges(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.initial_ranks(_inputs.edges(spark, data_dir))


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _inputs.edges(spark, data_dir)
    graph = pr.prepare_graph(edges)
    ranks = pr.RoundState(spark, None).save(pr.rank_step(graph, pr.initial_ranks(edges)), 1)
    graph.release()
    return ranks


def pagerank_ideal(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_ideal(_inputs.edges(spark, data_dir))


def pagerank_taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_taxed(_inputs.edges(spark, data_dir))


def pagerank_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_all_nodes(_inputs.edges(spark, data_dir), _inputs.titles(spark, data_dir))


def top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank_ideal(spark, data_dir)
    return pr.top_ranks(ranks, 10).select(F.col("place").cast("int"), "page_id", "rank")


def titled_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.titled_ranking(pagerank_taxed(spark, data_dir), _inputs.titles(spark, data_dir))


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.title_lookup(_inputs.titles(spark, data_dir))


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.title_search(_inputs.titles(spark, data_dir))


def topic_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that leave keyword pages, the target aside where there is one."""
    titles = _inputs.titles(spark, data_dir)
    topic = lf.title_search(titles).join(lf.title_lookup(titles).select("page_id"), "page_id", "left_anti")
    return lf.topic_subgraph(_inputs.edges(spark, data_dir), topic)


def farm_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.build_farm(_inputs.titles(spark, data_dir), _inputs.edges(spark, data_dir)).pages


def farm_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lf.build_farm(_inputs.titles(spark, data_dir), _inputs.edges(spark, data_dir)).links


def link_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.link_graph_profile(_inputs.edges(spark, data_dir), _inputs.titles(spark, data_dir))


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    from corpusgraph.sources.links import load_links as parse
    from corpusgraph.sources.tables import read_table

    return g.merged_adjacency(parse(read_table(spark, data_dir, "link_lines"), keep_line=True))


def dead_end_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.dead_end_pruning(_inputs.edges(spark, data_dir))


def rank_mass_by_round(spark: SparkSession, data_dir: str, rounds: int = 25) -> DataFrame:
    """Pages and total rank after each round, ideal and taxed variants ranked in one loop."""
    edges = _inputs.edges(spark, data_dir)
    graph = pr.prepare_graph(edges)
    n = pr.source_counts(edges).first()["n"] or 1
    start = pr.initial_ranks(edges).select("page_id", F.col("rank").alias("ideal"), F.col("rank").alias("taxed"))
    stats = []

    def record(r, ranks):
        sums = ranks.agg(F.count("*").alias("pages"), F.sum("ideal").alias("ideal"), F.sum("taxed").alias("taxed"))
        each = F.array(*[F.struct(F.lit(v).alias("variant"), F.col(v).alias("total")) for v in ("ideal", "taxed")])
        stats.append(sums.select(F.lit(r).cast("int").alias("round"), "pages", F.inline(each)))

    pr.iterate(graph, start, rounds, beta={"ideal": 1.0, "taxed": 0.85}, n=n, checkpoint_every=1, on_round=record)
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    # A graph without cycles runs out of ranked pages; its later rounds count as empty.
    return result.select("variant", "round", "pages", F.coalesce("total", F.lit(0.0)).alias("total"))


def clicks_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest clicks from every page to the link-farm target, with the next page to click."""
    target = lf.find_target(_inputs.titles(spark, data_dir))
    return g.clicks_to_target(_inputs.edges(spark, data_dir), target)


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub and authority scores of every page after 25 rounds."""
    return g.hub_authority_scores(_inputs.edges(spark, data_dir))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_converged(_inputs.edges(spark, data_dir))


def topic_sensitive_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = lf.title_search(_inputs.titles(spark, data_dir))
    return pr.topic_sensitive_pagerank(_inputs.edges(spark, data_dir), topic)


def keyword_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword pages ordered by taxed PageRank (0 when unranked), with their place."""
    candidates = lf.title_search(_inputs.titles(spark, data_dir))
    ranks = pagerank_taxed(spark, data_dir)
    joined = candidates.join(ranks, "page_id", "left").select(
        "page_id", "title", F.coalesce("rank", F.lit(0.0)).alias("rank")
    )
    placed = pr.global_place(joined, [F.round("rank", pr.RANK_PLACES).desc(), F.col("page_id")])
    return placed.select("place", "page_id", "title", "rank")


def _target_standing(ranks: DataFrame, candidates: DataFrame, target_id: int, keys: list[str]) -> DataFrame:
    """Per key: target rank (0 if unranked) and place among the candidates."""
    cand = candidates.join(ranks, [*keys, "page_id"], "left").select(
        *keys, "page_id", F.coalesce("rank", F.lit(0.0)).alias("rank")
    )
    t = cand.where(F.col("page_id") == target_id).select(*keys, F.col("rank").alias("t_rank"))
    above = cand.join(t, keys).where(
        (F.round("rank", pr.RANK_PLACES) > F.round("t_rank", pr.RANK_PLACES))
        | ((F.round("rank", pr.RANK_PLACES) == F.round("t_rank", pr.RANK_PLACES)) & (F.col("page_id") < target_id))
    )
    counts = cand.groupBy(*keys).agg(F.count("*").alias("candidates"))
    higher = above.groupBy(*keys).agg(F.count("*").alias("higher"))
    return (
        t.join(counts, keys)
        .join(higher, keys, "left")
        .select(
            *keys,
            F.col("t_rank").alias("target_rank"),
            (F.coalesce("higher", F.lit(0)) + 1).cast("long").alias("target_place"),
            "candidates",
        )
    )


def link_bomb_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rank and place among keyword pages before and after the link farm."""
    titles = _inputs.titles(spark, data_dir)
    edges = _inputs.edges(spark, data_dir)
    farm = lf.build_farm(titles, edges)
    graphs = edges.select(F.lit("before").alias("variant"), "src", "dst").unionByName(
        farm.links.select(F.lit("after").alias("variant"), "src", "dst")
    )
    graph = pr.prepare_graph(graphs, keys=["variant"])
    ranks = pr.iterate(graph, pr.initial_ranks(graphs, ["variant"]), 25, beta=1.0)
    cands = farm.pages.where(F.col("role") != "farm").select("page_id")
    cands = cands.select(F.explode(F.array(F.lit("before"), F.lit("after"))).alias("variant"), "page_id")
    standing = _target_standing(ranks, cands, farm.target_id, ["variant"])
    return standing.select(
        "variant", F.lit(farm.target_id).cast("long").alias("target_id"), "target_rank", "target_place", "candidates"
    )


def farm_size_sweep(spark: SparkSession, data_dir: str, factors: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Target standing for several farm sizes, all graphs ranked in one loop."""
    titles = _inputs.titles(spark, data_dir)
    edges = _inputs.edges(spark, data_dir)
    links, topic, target_id, m, _ = lf.farm_graphs(titles, edges, list(factors))
    graph = pr.prepare_graph(links, keys=["factor"])
    ranks = pr.iterate(graph, pr.initial_ranks(links, ["factor"]), 25, beta=1.0)
    each = F.explode(F.array(*[F.lit(int(f)) for f in factors])).alias("factor")
    cands = topic.select("page_id").unionByName(
        spark.range(1).select(F.lit(target_id).cast("long").alias("page_id"))
    ).select(each, "page_id")
    standing = _target_standing(ranks, cands, target_id, ["factor"])
    best_topic = (
        topic.select(each, "page_id")
        .join(ranks, ["factor", "page_id"], "left")
        .groupBy("factor")
        .agg(F.max(F.coalesce("rank", F.lit(0.0))).alias("best_topic_rank"))
    )
    factor_rows = spark.range(1).select(each)
    return (
        factor_rows.join(standing, "factor", "left")
        .join(best_topic, "factor", "left")
        .select(
            F.col("factor").cast("int").alias("factor"),
            (F.col("factor") * F.lit(m)).cast("long").alias("farm_pages"),
            F.coalesce("target_rank", F.lit(0.0)).alias("target_rank"),
            "target_place",
            F.coalesce("best_topic_rank", F.lit(0.0)).alias("best_topic_rank"),
        )
    )
