"""Ranked lexical search: the best documents for many texts at once, exactly.

Documents are first reduced to how often they hold each query term. For each query, a bitmap
a term then tells which documents hold it, and together the bitmaps give each document a mask of
the terms it matches. Documents with the same mask form a group, whose score can't exceed what
its terms give at best. Groups are scored from the highest such bound down, until the next
bound is below the score that a document must beat by then.

A term counts more the rarer it is among the documents, and further occurrences in a document
add less and less, the longer the document is. All but the logarithm is done in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.llm.batches import blocks, words_of
from corpusgraph.llm.blocks import saved

#: Bytes of query text that are searched in one pass, and so sent to every task.
QUERY_BYTES = 32 << 20
#: ASCII characters except digits and letters become blanks, A to Z become a to z.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Share of a document's length, in percent, that decides how much repeats add.
LENGTH_PERCENT = 75


class Statistics(NamedTuple):
    """Documents with a term, terms of all documents, and documents that hold each query term."""

    n_docs: int
    n_terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.n_docs + 2) / (2 * self.holding + 1))).astype(np.int64)

    def gains(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences in a document of so many terms multiply a term's weight by."""
        size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * self.n_docs // max(self.n_terms, 1)
        return 1_000_000_000 * times // (1000 * times + 8 * size)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """First term of each text, with a last entry for the end, and the terms; null has none."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    plain = bytes(memoryview(data)[bounds[0] : bounds[-1]] if data else b"").translate(PLAIN)
    return words_of(pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain)))


def term_index(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``(id, length, terms, times)`` of each row ``(id, text)``: how often it holds which terms of the vocabulary."""
    kind = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, words = terms_of(block.column("text"))
            coded = words.dictionary_encode()
            known = pc.fill_null(pc.index_in(coded.dictionary, value_set=shared.value), -1).to_numpy()
            term = known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
            doc = np.repeat(np.arange(block.num_rows), np.diff(first))[term >= 0]
            own, times = np.unique(doc * len(shared.value) + term[term >= 0], return_counts=True)
            doc, term = np.divmod(own, max(len(shared.value), 1))
            bounds = pa.array(np.searchsorted(doc, np.arange(block.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, times)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(first)), *lists], ["id", "length", "terms", "times"]
            )

    return docs.mapInArrow(index, f"id {kind}, length long, terms array<int>, times array<int>")


class Postings:
    """Some documents of a term index, in order of their ids."""

    def __init__(self, batch: pa.RecordBatch, stats: Statistics):
        batch = batch.take(pc.sort_indices(batch.column("id")))
        self.ids = batch.column("id")
        terms = batch.column("terms")
        self.bounds = terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py()
        doc = np.repeat(np.arange(batch.num_rows), np.diff(self.bounds))
        self.terms = terms.flatten().to_numpy()
        lengths = batch.column("length").to_numpy()
        self.gains = stats.gains(batch.column("times").flatten().to_numpy().astype(np.int64), lengths[doc])
        by_term = np.argsort(self.terms, kind="stable")
        self.by_term, self.docs, self.best = self.terms[by_term], doc[by_term], self.gains[by_term]

    def masks(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document, 64 terms a row, which it matches; and the most that each term adds to a score."""
        masks = np.zeros((-(-len(terms) // 64), len(self.ids)), np.uint64)
        most = np.zeros(len(terms), np.int64)
        ends = np.searchsorted(self.by_term, terms, "right").tolist()
        for n, (low, high) in enumerate(zip(np.searchsorted(self.by_term, terms).tolist(), ends, strict=True)):
            if low < high:
                masks[n // 64, self.docs[low:high]] |= np.uint64(1 << n % 64)
                most[n] = weights[n] * self.best[low:high].max()
        return masks, most

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Whole scores of documents that hold a term each; ``weight_of`` goes by term."""
        counts = self.bounds[docs + 1] - self.bounds[docs]
        starts = np.cumsum(counts) - counts
        own = np.arange(counts.sum()) + np.repeat(self.bounds[docs] - starts, counts)
        return np.add.reduceat(weight_of[self.terms[own]] * self.gains[own], starts)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, k: int, beat: int = 0
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of the ``k`` best documents with ``beat`` or more, and how many were scored."""
        masks, most = self.masks(terms, weights)
        docs = np.flatnonzero(masks.any(axis=0))
        docs = docs[np.lexsort(masks[:, docs])] if len(docs) else docs
        own = masks[:, docs]
        first = np.flatnonzero(np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(axis=0)])) if len(docs) else docs
        bound = np.zeros(len(first), np.int64)
        for n in np.flatnonzero(most).tolist():
            bound += (own[n // 64, first] >> np.uint64(n % 64) & np.uint64(1)).astype(np.int64) * most[n]
        order = np.argsort(-bound, kind="stable")
        sizes = np.diff(np.append(first, len(docs)))
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, n_scored, some = 0, 0, 4
        while done < len(order) and bound[order[done]] >= max(beat, 1):
            # Groups whose bound is too low by now are left out of the next lot as well.
            lot = order[done : done + some]
            lot = lot[bound[lot] >= beat]
            n = sizes[lot]
            new = docs[np.arange(n.sum()) + np.repeat(first[lot] - np.cumsum(n) + n, n)]
            n_scored += len(new)
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.scores(new, weight_of)])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            if len(scores) == k:
                beat = max(beat, int(scores[-1]))
            done, some = done + some, 2 * some
        kept = scores >= max(beat, 1)
        return places[kept], scores[kept], n_scored


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(item_key, rank, key, score)``: the ``k`` documents that match each item's terms best.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z in lower case, of
    whole texts of any length. Only scores above 0 are listed, ties by the smaller key. Null and
    empty texts have no terms: such documents are never found, and such items find nothing. Rows
    of documents are documents each, though they share a key, unless the key is null. Items without
    a key are left out, repeated ones count once, and different texts of one item are searched
    as one. Either table may be empty. Other columns are not read.
    """
    items = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((items, "item"), (docs, "id"))]
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(n_bytes / QUERY_BYTES) or 1
    found = [
        _search(docs, items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).distinct().toArrow(), k, kinds)
        for n in range(passes)
    ]
    for other in found[1:]:
        found[0] = found[0].union(other)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found[0].withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score"
    )


def _search(docs: DataFrame, items: pa.Table, k: int, kinds: list[str]) -> DataFrame:
    """``(item, id, score)`` with each item's best documents of every part of the table."""
    queries: defaultdict[object, Counter] = defaultdict(Counter)
    first, words = terms_of(items["text"].combine_chunks())
    coded = words.dictionary_encode()
    numbers = coded.indices.to_pylist()
    for item, low, high in zip(items["item"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
        queries[item].update(numbers[low:high])

    index = saved(term_index(docs, coded.dictionary), "terms")
    n_docs, n_terms = index.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    counts = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row a query term at most
    holding = np.zeros(len(coded.dictionary), np.int64)
    holding[counts["term"].to_numpy()] = counts["count"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((dict(queries), Statistics(n_docs, n_terms or 0, holding)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, stats = shared.value
        weights, weight_of = stats.weights(), np.zeros(len(stats.holding), np.int64)
        best: dict[object, list[tuple]] = {item: [] for item in queries}
        for batch in batches:
            postings = Postings(batch, stats)
            for item, times in queries.items():
                if not times:
                    continue
                terms = np.fromiter(times, np.int64, len(times))
                own = weights[terms] * np.fromiter(times.values(), np.int64, len(times))
                weight_of[terms] = own
                beat = -best[item][-1][0] if len(best[item]) == k else 0
                places, scores, _ = postings.top(terms, own, weight_of, k, beat)
                weight_of[terms] = 0
                near = zip((-scores).tolist(), postings.ids.take(pa.array(places)).to_pylist(), strict=True)
                best[item] = sorted([*best[item], *near])[:k]
        rows = [(item, x, -score) for item, near in best.items() for score, x in near]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([
            pa.array(x, t) for x, t in zip(columns, (items.schema.field("item").type, id_type, pa.int64()), strict=True)
        ], ["item", "id", "score"])

    id_type = docs.select("id").limit(0).toArrow().schema.field("id").type
    items = items.slice(0, 0)  # the tasks need its types only
    return index.where(F.size("terms") > 0).where("id is not null").mapInArrow(search, f"item {kinds[0]}, id {kinds[1]}, score long")
