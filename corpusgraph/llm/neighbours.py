"""Nearest vectors by cosine, from an inverted file whose lists are scanned adaptively.

All vectors are brought to length one and rotated at random, which spreads their distance
evenly over the dimensions. Each goes to the list of its nearest centre, and a query reads
the lists of the centres nearest to it. Within a list the dimensions are read in blocks of
columns: after each block, a candidate whose partial distance would hardly belong to one of
the nearest is abandoned. What is left is scored on the original vectors in double precision.

Equal vectors are searched once and keep only the smallest ids that can appear in a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors from which the centres are learned; all vectors are indexed.
SAMPLE = 20_000
MAX_LISTS = 2_048
#: Candidates of a list that are searched in one group, about.
LIST_ROWS = 50_000
#: Columns read between two tests, and how sure a test is before it abandons a candidate.
BLOCK, CAUTION = 16, 2.1
SEED = 7


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_centres(sample: np.ndarray, n_lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit vectors by k-means on the sphere."""
    centres = sample[np.random.default_rng(SEED).permutation(len(sample))[:n_lists]]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(x @ centres.T, axis=1) for x in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def scan_list(rotated: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Places of the candidates that may be among the ``k`` nearest to ``query``.

    The first few candidates set the distance to beat; later ones are read block by block.
    """
    opening = min(len(rotated), 8 * k)
    near = ((rotated[:opening] - query) ** 2).sum(axis=1)
    beat = np.partition(near, k - 1)[k - 1] if opening >= k else np.inf
    going = np.arange(opening, len(rotated))
    partial = np.zeros(len(going))
    n_dims = rotated.shape[1]
    for low in range(0, n_dims, BLOCK):
        high = min(low + BLOCK, n_dims)
        partial = partial + ((rotated[going, low:high] - query[low:high]) ** 2).sum(axis=1)
        slack = 1.0 if high == n_dims else (1 + CAUTION / math.sqrt(high)) ** 2
        stays = partial * n_dims / high <= beat * slack * (1 + 1e-9)
        going, partial = going[stays], partial[stays]
    return np.concatenate([np.flatnonzero(near <= beat * (1 + 1e-9)), going])


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, probes: float = 0.7, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` nearest other vectors of each query row.

    ``is_query`` picks the query rows; every row is a candidate for all queries but itself.
    Ties go to the smaller key. A query reads the share ``probes`` of all lists, at least 16.
    Vectors that are null, empty, zero, or hold a null or non-finite component take no part,
    nor do rows with a null key or vectors of another length than the commonest (of equally
    common ones, the shortest). Repeated rows count once. An empty table gives an empty result.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & sound & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).distinct()
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    n_dims = lengths.length if lengths else 1
    rows = rows.where(F.size("vector") == n_dims)
    sample = rows.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    sample = _unit(np.array(sample or [[1.0]], float))

    # No more than k + 1 of equal vectors can be in a result; Spark drops the rest before the shuffle.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.select("id", "vector").withColumn("place", order).where(F.col("place") <= k + 1)
    distinct = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    asked = rows.where("asks").groupBy("vector").agg(F.min("id").alias("asked"))
    n_lists = int(min(MAX_LISTS, len(sample), max(16, math.isqrt(distinct.count()) // 4)))
    centres = learn_centres(sample, n_lists)
    turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(n_dims, n_dims)))[0]
    n_probes = min(n_lists, max(16, math.ceil(probes * n_lists)))
    kind = rows.schema["id"].dataType.simpleString()
    element = rows.schema["vector"].dataType.simpleString()

    def to_lists(n: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, 4096):
                    some = batch.slice(low, 4096)
                    near = np.argpartition(-(_unit(_matrix(some.column("vector"))) @ centres.T), n - 1, axis=1)[:, :n]
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(near.astype(np.int32).ravel()), n)
                    yield pa.RecordBatch.from_arrays([*some.columns, lists.cast(pa.list_(pa.int32()))], [*some.schema.names, "lists"])
        return assign

    held = distinct.mapInArrow(to_lists(1), f"vector {element}, ids array<{kind}>, lists array<int>").select(
        "vector", "ids", F.col("lists")[0].alias("list")
    )
    sizes = dict(held.groupBy("list").count().collect())  # a row a list
    parts = F.array(*[F.lit(max(1, math.ceil(sizes.get(n, 0) / LIST_ROWS))) for n in range(n_lists)])
    held = held.withColumn("part", F.pmod(F.xxhash64("vector"), F.get(parts, F.col("list"))).cast("int"))
    asking = asked.mapInArrow(to_lists(n_probes), f"vector {element}, asked {kind}, lists array<int>").select(
        "vector", "asked", F.explode("lists").alias("list")
    ).select("*", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("list")) - 1)).alias("part"))

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if own.num_rows and queries.num_rows:
            vectors = _matrix(own["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            rotated = np.asfortranarray((vectors / norms[:, None]) @ turn)
            ids = own["ids"].to_pylist()
            for asked_id, query in zip(queries["asked"].to_pylist(), _matrix(queries["vector"]), strict=True):
                size = np.linalg.norm(query)
                places = scan_list(rotated, (query / size) @ turn, k + 1)
                scores = (vectors[places] * query).sum(axis=1) / (norms[places] * size)
                least = np.sort(scores)[::-1][min(k, len(scores) - 1)]
                found += [(asked_id, i, s) for p, s in zip(places.tolist(), scores.tolist(), strict=True) if s >= least for i in ids[p]]
        columns = zip(*found, strict=True) if found else [[]] * 3
        kinds = [queries.schema.field("asked").type, queries.schema.field("asked").type, pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["asked", "near", "score"])

    near = held.groupBy("list", "part").cogroup(asking.groupBy("list", "part")).applyInArrow(
        search, f"asked {kind}, near {kind}, score double"
    )
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "near")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    near = near.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("place", "near", "score"))).alias("near"))
    results = rows.where("asks").join(asked, "vector").select(F.col("id").alias("query_id"), "asked").join(near, "asked")
    others = F.slice(F.filter("near", lambda x: x["near"] != F.col("query_id")), 1, k)
    ranked = results.select("query_id", F.posexplode(others).alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.near").alias(key), "hit.score")
