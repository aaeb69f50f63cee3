"""The greatest inner products, exactly, by the threshold algorithm over sorted lists.

Each dimension's components are kept as a sorted list. A query reads all lists at once, from
the end that raises its score, and scores each vector that it meets on the way. No vector that
is still unread can score more than one made of the components last read from the lists; once
the kth best score exceeds that, the search is over. Where the lists have shown most vectors
by then, the last ones are scored without further reading.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.llm.blocks import greatest_component, matrix, meet, saved, whole_vector

#: Entries read from each list before the bound is first tested; twice as many each further time.
FIRST_READ = 8
#: Share of vectors met from which reading the lists costs more than scoring the rest.
MOST = 0.5


class SortedLists:
    """Whole-number vectors with a sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray, exact: type = np.int64):
        self.vectors = vectors.astype(exact)
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def top(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of the ``k`` best vectors but ``skip``, ties to the lower place; and how many were scored."""
        n = len(self.vectors)
        query = query.astype(self.vectors.dtype)
        dims = np.flatnonzero(query)[:, None]
        weights, rising = query[dims[:, 0]], query[dims] < 0
        met = np.zeros(n, bool)
        if skip >= 0:
            met[skip] = True
        places, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        n_scored, low, read = 0, 0, FIRST_READ
        while True:
            high = min(low + read, n)
            new = ~met
            if n_scored < MOST * n and high < n and len(dims):
                depth = np.arange(low, high)
                new = np.zeros(n, bool)
                new[self.order[dims, np.where(rising, depth, n - 1 - depth)]] = True
                new &= ~met
            new = np.flatnonzero(new)
            met[new] = True
            n_scored += len(new)
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.vectors[new] @ query])
            best = np.lexsort((places, -scores))[:k] if len(scores) <= 4 * k else self._best(places, scores, k)
            places, scores = places[best], scores[best]
            if met.all():
                break
            last = self.sorted[dims[:, 0], np.where(rising[:, 0], high - 1, n - high)]
            if len(scores) == k and scores[-1] > last @ weights:
                break
            low, read = high, 2 * read
        return places, scores, n_scored

    @staticmethod
    def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort((places[some], -scores[some]))[:k]]


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` other rows with the greatest inner product for each query row.

    Components are first multiplied by ``scale`` and rounded down, so scores are whole numbers.
    Ties go to the smaller key. Every row is searched, and a query meets the vectors of its own
    length. Rows with a null key and vectors that are null, empty or hold a null or non-finite
    component take no part. Repeated rows count once; of different rows with one key, the one
    with the greatest vector counts. An empty table gives an empty result, other columns are not
    read, and components so large that a score might not fit 64 bits raise ValueError.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), whole_vector(F.col(vector), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("vector is not null")
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = saved(rows.withColumn("n_dims", F.size("vector")), "vectors")
    top = greatest_component(rows)
    kind = rows.schema["id"].dataType.simpleString()

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found_ids, found_scores, counts = [], [], []
        if own.num_rows and asking.num_rows:
            own = own.sort_by("id")
            held = matrix(own["vector"])
            # Doubles are exact up to 2**53, and faster to multiply.
            lists = SortedLists(held, np.float64 if held.shape[1] * (top + 1) ** 2 < 2**53 else np.int64)
            place = {x: i for i, x in enumerate(own["id"].to_pylist())}
            for x, query in zip(asking["id"].to_pylist(), matrix(asking["vector"]), strict=True):
                places, scores, _ = lists.top(query, k, place.get(x, -1))
                found_ids.append(places)
                found_scores.append(scores.astype(np.int64))
                counts.append(len(places))
        else:
            own, asking = own.slice(0, 0), asking.slice(0, 0)
        places = np.concatenate([np.zeros(0, np.int64), *found_ids])
        return pa.table({
            "query_id": asking["id"].take(pa.array(np.repeat(np.arange(len(counts)), counts))),
            key: own["id"].take(pa.array(places)),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *found_scores])),
        })

    found = meet(
        rows.where("asks").select("id", "vector", "n_dims"), rows.select("id", "vector", "n_dims"), ["n_dims"],
        search, f"query_id {kind}, `{key}` {kind}, score long",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
