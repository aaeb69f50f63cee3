"""PageRank over an edge list, as a loop of DataFrame joins and aggregations.

Semantics (the "as computed" form): ``N`` is the number of distinct sources, each
source starts at ``1/N`` and every round *replaces* the vector. A page that is the
destination of an edge from a ranked page receives the sum of
``rank(src) / out_degree(src)`` over those edges; a page that receives nothing
drops out. With taxation each receiving page gets ``(1 - beta)/N + beta * sum``;
``beta = 1`` is the ideal form. Dead ends leak rank and nothing renormalises.
A ``teleport`` table switches to forms where chosen pages always get a share
(every titled page for the textbook form, keyword pages for a topic).

:func:`iterate` packs the links by blocks of pages for its rounds (``rank_blocks``). The
plan of a single round, which scores over links share:

* repeated edges collapse to ``(src, dst, w = multiplicity / out_degree)``;
* the edges of ordinary sources are hash-partitioned on ``src`` and persisted.
  The rank vector leaves each round's aggregation hash-partitioned on the page
  id with the same partition count, so the next round's join needs no shuffle:
  one partially aggregated shuffle of contributions per round, never the edges;
* sources with a very large fan-out (one crawler page may hold a third of all
  links) are kept apart: their edges stay spread over all partitions and meet a
  broadcast of just those sources' ranks. A source is split off when it has more
  than a quarter of a partition's even share of edges (and a million at least), so there are at most
  ``4 * partitions`` of them, a proven bound for broadcasting;
* lineage is cut every few rounds with a reliable checkpoint, or by writing the
  vector to a state folder from which a stopped run resumes.

Several independent graphs can be ranked in one loop by passing ``keys``: every
table then carries those columns and each graph keeps its own ``N``.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.functions.order import rounded_desc
from corpusgraph.operators.rank_blocks import RankBlocks
from corpusgraph.session import checkpoint_root, run_folder, shuffle_partitions

RANK_PLACES = 14
#: Links that a task reads in about a second: sources with fewer never need to be split off.
MIN_SPLIT_FANOUT = 1_000_000


@dataclass
class PreparedGraph:
    """Loop-invariant tables of one or more graphs (see module doc)."""

    edges: DataFrame  # (*keys, src, dst, w) of ordinary sources, partitioned by (*keys, src)
    hot_edges: DataFrame | None  # (*keys, src, dst, w) of split sources
    hot: DataFrame | None  # (*keys, src) of split sources; at most 4 * partitions rows
    keys: list[str] = field(default_factory=list)
    partitions: int = 8
    sources: int = 0  # distinct (keys, src) pairs: N for a single graph

    def source_ranks(self) -> DataFrame:
        """``(*keys, page_id)`` of every source, read from the persisted edges.

        The edges are partitioned by source, so the distinct needs no shuffle.
        """
        srcs = self.edges.select(*self.keys, "src").distinct()
        if self.hot is not None:
            srcs = srcs.unionByName(self.hot.select(*self.keys, "src"))
        return srcs.withColumnRenamed("src", "page_id")

    def release(self) -> None:
        self.edges.unpersist()
        if self.hot is not None:
            self.hot_edges.unpersist()
            self.hot.unpersist()


def out_degrees(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, src, out_degree)``: edge rows per source, repeats and self-links counted."""
    keys = keys or []
    return edges.groupBy(*keys, "src").agg(F.count("*").alias("out_degree"))


def initial_ranks(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, page_id, rank)``: ``1/N`` for each of the ``N`` distinct sources of a graph."""
    keys = keys or []
    sources = edges.select(*keys, "src").distinct()
    if not keys:
        n = sources.agg(F.count("*").cast("double")).scalar()
        return sources.select(F.col("src").alias("page_id"), (F.lit(1.0) / n).alias("rank"))
    # One row per graph: the table is as small as the number of graphs ranked together.
    n = sources.groupBy(*keys).agg(F.count("*").alias("n"))
    joined = sources.join(F.broadcast(n), keys)
    return joined.select(*keys, F.col("src").alias("page_id"), (F.lit(1.0) / F.col("n")).alias("rank"))


def source_counts(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, n)``: number of distinct sources per graph."""
    keys = keys or []
    return edges.select(*keys, "src").distinct().groupBy(*keys).agg(F.count("*").alias("n"))


def prepare_graph(
    edges: DataFrame,
    keys: list[str] | None = None,
    min_split_fanout: int = MIN_SPLIT_FANOUT,
    partitions: int | None = None,
    weighted: bool = True,
) -> PreparedGraph:
    """Collapse, weight, split and partition the edges once for all rounds.

    Without ``weighted`` every distinct edge has ``w = 1``, however often it is repeated.
    """
    keys = keys or []
    spark = edges.sparkSession
    parts = partitions or shuffle_partitions(spark)
    # Parsing the edges is the costly part; the collapsed edges feed both the
    # degrees and the weighted table, so they are computed once and kept.
    adj = edges.groupBy(*keys, "src", "dst").agg(F.count("*").alias("mult")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    deg = adj.groupBy(*keys, "src").agg(
        F.sum("mult").alias("out_degree"), F.count("*").alias("fanout")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    stats = deg.agg(F.sum("fanout"), F.count("*")).first()
    total, sources = stats[0] or 0, stats[1]
    threshold = max(min_split_fanout, math.ceil(total / (4 * parts)))
    hot = deg.where(F.col("fanout") > threshold).select(*keys, "src")
    if weighted:
        links = adj.join(deg.select(*keys, "src", "out_degree"), [*keys, "src"]).select(
            *keys, "src", "dst", (F.col("mult") / F.col("out_degree")).alias("w")
        )
    else:
        links = adj.select(*keys, "src", "dst", F.lit(1.0).alias("w"))
    hot_edges = None
    if hot.limit(1).count() > 0:
        hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
        hot_edges = links.join(F.broadcast(hot), [*keys, "src"], "left_semi").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        links = links.join(F.broadcast(hot), [*keys, "src"], "left_anti")
        hot_edges.count()
    else:
        hot = None
    prepared = links.repartition(parts, *keys, "src").persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    deg.unpersist()
    adj.unpersist()
    return PreparedGraph(prepared, hot_edges, hot, keys, parts, sources)


def contributions(graph: PreparedGraph, ranks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(*keys, page_id, received)``: summed ``rank * w`` per destination.

    With ``columns``, each of these rank columns is summed under its own name.
    """
    keys = graph.keys
    sums = {c: c for c in columns} if columns else {"rank": "received"}
    passed = [(F.col(c) * F.col("w")).alias(c) for c in sums]
    r = ranks.select(*keys, F.col("page_id").alias("src"), *sums)
    # The edges and the vector share their partitioning, so a hash join built on
    # the vector's partition streams the persisted edges with no shuffle or sort.
    parts = graph.edges.join(r.hint("shuffle_hash"), [*keys, "src"]).select(*keys, "dst", *passed)
    if graph.hot is not None:
        hot_ranks = r.join(F.broadcast(graph.hot), [*keys, "src"], "left_semi")
        from_hot = graph.hot_edges.join(F.broadcast(hot_ranks), [*keys, "src"]).select(*keys, "dst", *passed)
        parts = parts.unionByName(from_hot)
    return parts.groupBy(*keys, F.col("dst").alias("page_id")).agg(*[F.sum(c).alias(to) for c, to in sums.items()])


def rank_step(
    graph: PreparedGraph,
    ranks: DataFrame,
    beta: float | Column | dict[str, float] = 1.0,
    n: DataFrame | int | None = None,
    teleport: DataFrame | None = None,
    teleport_covers_all: bool = False,
) -> DataFrame:
    """One round. Returns ``(*keys, page_id, rank)``.

    Without ``teleport``: receiving pages get ``(1 - beta)/N + beta * received``; ``n``
    gives N (an int for one graph or a ``(*keys, n)`` frame), unused when beta is 1.
    With ``teleport`` ``(*keys, page_id, share)``: every page in it or receiving gets
    ``beta * received + share``. ``teleport_covers_all`` says every receiving page is
    in ``teleport``, which keeps the teleport table's partitioning for the next round.

    Variants that differ in ``beta`` only reach the same pages. A dict ``{column: beta}``
    ranks them side by side, each in its column of ``ranks``; ``n`` is then an int.
    """
    keys = graph.keys
    if isinstance(beta, dict):
        got = contributions(graph, ranks, list(beta))
        return got.select(*keys, "page_id", *[((1 - b) / n + b * F.col(c)).alias(c) for c, b in beta.items()])
    got = contributions(graph, ranks)
    b = beta if isinstance(beta, Column) else F.lit(float(beta))
    if teleport is not None:
        how = "left" if teleport_covers_all else "full_outer"
        both = teleport.join(got, [*keys, "page_id"], how)
        value = b * F.coalesce(F.col("received"), F.lit(0.0)) + F.coalesce(F.col("share"), F.lit(0.0))
        return both.select(*keys, "page_id", value.alias("rank"))
    if isinstance(beta, (int, float)) and float(beta) == 1.0:
        return got.select(*keys, "page_id", F.col("received").alias("rank"))
    if isinstance(n, DataFrame):
        # One row per graph ranked together.
        got = got.join(F.broadcast(n), keys)
        n_col = F.col("n").cast("double")
    else:
        n_col = F.lit(float(n))
    value = (F.lit(1.0) - b) / n_col + b * F.col("received")
    return got.select(*keys, "page_id", value.alias("rank"))


class RoundState:
    """Where round vectors are kept: reliable checkpoints, or a resumable state folder.

    Without a folder a vector is persisted, checkpointed to the session's
    checkpoint directory (computed once, then written from the cache) and
    released. With a state folder, the vector of every saved round is written to a
    folder of its own, and only then is its path appended to ``<folder>/rounds``. A new
    run goes on where one with fewer rounds stopped; finished runs are left alone.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/") if state_dir else None
        self.run = uuid.uuid4().hex
        if self.state_dir is None:
            checkpoint_root(spark)

    def latest(self, rounds: int) -> tuple[int, DataFrame | None]:
        """The last round of a run that stopped before ``rounds``, with its vector; 0 when there is none."""
        if self.state_dir is None:
            return 0, None
        try:
            done = self.spark.read.parquet(f"{self.state_dir}/rounds")
        except Exception as exc:  # no round saved yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0, None
            raise
        last = done.groupBy("run").agg(F.max(F.struct("round", "path")).alias("last")).select("last.*", "run")
        row = last.where(F.col("round") < rounds).orderBy(F.desc("round"), "run").first()
        if row is None:
            return 0, None
        self.run = row["run"]
        return row["round"], self.spark.read.parquet(row["path"])

    def save(self, ranks: DataFrame, round_no: int) -> DataFrame:
        if self.state_dir is None:
            cached = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            saved = cached.checkpoint(eager=True)
            cached.unpersist()
            return saved
        path = f"{self.state_dir}/round-{round_no}-{uuid.uuid4().hex}"
        ranks.write.parquet(path)
        listed = self.spark.range(1).select(
            F.lit(self.run).alias("run"), F.lit(round_no).alias("round"), F.lit(path).alias("path")
        )
        listed.write.mode("append").parquet(f"{self.state_dir}/rounds")
        return self.spark.read.parquet(path)


def iterate(
    graph: PreparedGraph,
    start: DataFrame,
    rounds: int = 25,
    beta: float | Column | dict[str, float] = 1.0,
    n: DataFrame | int | None = None,
    teleport: DataFrame | None = None,
    teleport_covers_all: bool = False,
    checkpoint_every: int = 5,
    state_dir: str | None = None,
    on_round=None,
) -> DataFrame:
    """Run exactly ``rounds`` rounds from ``start``; returns the last vector.

    ``on_round(r, ranks)`` is called after each round with the vector of round ``r``
    (use ``checkpoint_every=1`` so that those vectors are materialised). The graph's
    persisted edges are released once the last vector is saved.
    """
    state = RoundState(start.sparkSession, state_dir)
    done, saved = state.latest(rounds)
    blocks = packed_graph(graph, beta, n, teleport)
    # The start may be read from the edges, which are not needed beyond it.
    ranks = saved if done else start.persist(StorageLevel.MEMORY_AND_DISK)
    ranks.count()
    graph.release()
    sums = None
    for r in range(done + 1, rounds + 1):
        sums = blocks.send(ranks) if sums is None else blocks.pass_on(sums)
        if r % checkpoint_every == 0 or r == rounds:
            ranks, sums = state.save(blocks.receive(sums), r), None
        if on_round is not None:
            on_round(r, ranks if sums is None else blocks.receive(sums))
    blocks.release()
    start.unpersist()
    return ranks


def packed_graph(
    graph: PreparedGraph, beta: float | Column | dict[str, float], n: DataFrame | int | None, teleport: DataFrame | None
) -> RankBlocks:
    """The links of ``graph`` packed for many rounds, with the arguments of :func:`rank_step`."""
    keys = graph.keys
    betas = beta if isinstance(beta, dict) else {"rank": beta}
    # One row per graph ranked together.
    graphs = n if isinstance(n, DataFrame) else graph.source_ranks().select(*keys, F.lit(n or 1).alias("n")).distinct()
    rates = {}
    for row in graphs.select(*keys, "n", *[(b if isinstance(b, Column) else F.lit(float(b))).alias(f"_{c}") for c, b in betas.items()]).collect():
        each = [row[f"_{c}"] for c in betas]
        rates[tuple(row[k] for k in keys)] = [(b, 0.0 if teleport is not None else (1 - b) / row["n"]) for b in each]
    return RankBlocks(graph.edges, graph.hot_edges, keys, graph.partitions, list(betas), rates, teleport)


def pagerank(
    edges: DataFrame,
    rounds: int = 25,
    beta: float = 1.0,
    checkpoint_every: int = 5,
    state_dir: str | None = None,
    min_split_fanout: int = MIN_SPLIT_FANOUT,
) -> DataFrame:
    """Ranks ``(page_id, rank)`` after exactly ``rounds`` rounds over ``(src, dst)`` edges.

    With ``state_dir`` a stopped run resumes. Below it each graph and ``beta`` has its own
    folder, so other inputs never meet saved vectors of these.
    """
    if state_dir:
        edge = F.xxhash64("src", "dst")
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(edge), F.sum(F.pmod(edge, F.lit(1 << 31)))).first()
        state_dir = f"{state_dir.rstrip('/')}/{hashlib.sha256(repr((*seen, float(beta))).encode()).hexdigest()[:16]}"
    graph = prepare_graph(edges, min_split_fanout=min_split_fanout)
    n = graph.sources
    start = graph.source_ranks().select("page_id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    return iterate(
        graph,
        start,
        rounds=rounds,
        beta=beta,
        n=n,
        checkpoint_every=checkpoint_every,
        state_dir=state_dir,
    )


def pagerank_ideal(edges: DataFrame, rounds: int = 25, **kw) -> DataFrame:
    """Ideal PageRank: no teleport, dead ends leak."""
    return pagerank(edges, rounds=rounds, beta=1.0, **kw)


def pagerank_taxed(edges: DataFrame, beta: float = 0.85, rounds: int = 25, **kw) -> DataFrame:
    """PageRank with taxation; only receiving pages get the ``(1 - beta)/N`` share."""
    return pagerank(edges, rounds=rounds, beta=beta, **kw)


def pagerank_all_nodes(
    edges: DataFrame, nodes: DataFrame, beta: float = 0.85, rounds: int = 25, **kw
) -> DataFrame:
    """Textbook taxed PageRank over a fixed node set ``(page_id)``.

    Edges are kept when both ends are nodes; every node starts at ``1/N`` and gets
    ``(1 - beta)/N`` each round whether or not it receives anything.
    """
    checkpoint_every = kw.pop("checkpoint_every", 5)
    state_dir = kw.pop("state_dir", None)
    node_ids = nodes.select("page_id").distinct()
    n = node_ids.count()
    inside = edges.join(node_ids.withColumnRenamed("page_id", "src"), "src", "left_semi").join(
        node_ids.withColumnRenamed("page_id", "dst"), "dst", "left_semi"
    )
    graph = prepare_graph(inside, **kw)
    teleport = (
        node_ids.select("page_id", F.lit((1.0 - beta) / n).alias("share"))
        .repartition(graph.partitions, "page_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    start = node_ids.select("page_id", F.lit(1.0 / n).alias("rank"))
    ranks = iterate(
        graph, start, rounds, beta=beta, teleport=teleport, teleport_covers_all=True,
        checkpoint_every=checkpoint_every, state_dir=state_dir,
    )
    teleport.unpersist()
    return ranks


def topic_sensitive_pagerank(
    edges: DataFrame, topic: DataFrame, beta: float = 0.85, rounds: int = 25, **kw
) -> DataFrame:
    """PageRank whose teleport goes only to the ``topic`` pages ``(page_id)``.

    Start ``1/|S|`` on each topic page; each round ``beta * received`` plus
    ``(1 - beta)/|S|`` on topic pages. Rows with rank 0 are left out.
    """
    checkpoint_every = kw.pop("checkpoint_every", 5)
    state_dir = kw.pop("state_dir", None)
    s = topic.select("page_id").distinct()
    size = s.count()
    if size == 0:
        return s.select("page_id", F.lit(0.0).alias("rank")).where(F.lit(False))
    graph = prepare_graph(edges, **kw)
    teleport = s.select("page_id", F.lit((1.0 - beta) / size).alias("share")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    start = s.select("page_id", F.lit(1.0 / size).alias("rank"))
    ranks = iterate(
        graph, start, rounds, beta=beta, teleport=teleport,
        checkpoint_every=checkpoint_every, state_dir=state_dir,
    )
    teleport.unpersist()
    return ranks.where(F.col("rank") > 0)


def l1_distance(a: DataFrame, b: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row ``(*keys, distance)``: L1 distance of two vectors, a missing page counting 0."""
    keys = keys or []
    both = a.select(*keys, "page_id", F.col("rank").alias("ra")).join(
        b.select(*keys, "page_id", F.col("rank").alias("rb")), [*keys, "page_id"], "full_outer"
    )
    diff = F.abs(F.coalesce(F.col("ra"), F.lit(0.0)) - F.coalesce(F.col("rb"), F.lit(0.0)))
    return both.groupBy(*keys).agg(F.sum(diff).alias("distance"))


def pagerank_converged(
    edges: DataFrame,
    beta: float = 0.85,
    tolerance: float = 1e-8,
    max_rounds: int = 200,
    **kw,
) -> DataFrame:
    """Taxed PageRank repeated until the L1 change falls below ``tolerance``.

    Returns ``(page_id, rank, rounds)``. Each round's vector is checkpointed so the
    distance test reads materialised data; only the distance returns to the driver.
    """
    graph = prepare_graph(edges, **kw)
    n = graph.sources
    ranks = graph.source_ranks().select("page_id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    state = RoundState(edges.sparkSession, None)
    ranks = state.save(ranks, 0)
    rounds = 0
    while rounds < max_rounds:
        nxt = state.save(rank_step(graph, ranks, beta=beta, n=n), rounds + 1)
        rounds += 1
        dist = l1_distance(ranks, nxt).first()
        ranks = nxt
        if dist is None or dist["distance"] is None or dist["distance"] < tolerance:
            break
    graph.release()
    return ranks.select("page_id", "rank", F.lit(rounds).cast("int").alias("rounds"))


def top_ranks(ranks: DataFrame, k: int | None = 10, keys: list[str] | None = None) -> DataFrame:
    """Best ``k`` pages with ``place`` (all when ``k`` is None).

    Ranks equal to 14 decimals tie and the lower page id wins. Without keys and with
    ``k`` set this is a bounded global top-k (``TakeOrderedAndProject``).
    """
    from pyspark.sql import Window

    keys = keys or []
    order = [rounded_desc("rank", RANK_PLACES), F.col("page_id")]
    if keys or k is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        placed = ranks.withColumn("place", F.row_number().over(w))
        return placed.where(F.col("place") <= k) if k is not None else placed
    best = ranks.orderBy(*order).limit(k)
    return best.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def titled_ranking(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """``(place, page_id, title, rank)`` of every titled page, best first.

    ``place`` comes from a global ordering: a range-partitioned sort, then the row
    counts of the sorted partitions are prefix-summed (one row per partition) to
    number the rows without moving them into one task.
    """
    joined = ranks.join(titles.select("page_id", "title"), "page_id")
    return global_place(joined, [rounded_desc("rank", RANK_PLACES), F.col("page_id")]).select(
        "place", "page_id", "title", "rank"
    )


def global_place(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place`` = 1, 2, ... in ``order`` over the whole frame, sorted by it.

    The frame is range-sorted and written once, each row with its partition and its
    number there. Both the rows and the partitions' offsets come from that copy: a
    second sort could choose other partition bounds.
    """
    from pyspark.sql import Window

    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_rid", F.monotonically_increasing_id())
    copy = f"{run_folder(df.sparkSession, 'sorted')}/rows"
    sorted_df.write.parquet(copy)
    sorted_df = df.sparkSession.read.parquet(copy)
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    counts = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    placed = sorted_df.join(F.broadcast(counts), "_part").withColumn(
        "place", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long")
    )
    return placed.drop("_part", "_rid", "_n", "_first", "_offset").orderBy("place")
