"""Hard negatives for contrastive training, scored exactly through subset-sum tables.

Components are whole numbers, held as bit planes: eight dimensions of one plane are one byte.
For each group of eight dimensions of an anchor, a table lists the sum of its components over
every subset. A candidate's byte picks the right sum, so that its inner product with the anchor
is a sum of table entries, doubled from plane to plane; no component is ever multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.llm.blocks import greatest_component, matrix, meet, saved, whole_vector

#: Anchors whose tables are looked up together, and candidates scored in one go.
TABLES, SCORED = 64, 4096


def bit_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """``(vector, plane, group)`` bytes of two's complement numbers, the sign's plane first."""
    shifts = np.arange(n_planes - 1, -1, -1)[:, None]
    return np.packbits((vectors[:, None, :] >> shifts & 1).astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """``(group, byte, anchor)``: the sum of the anchor's components that the byte's bits pick."""
    n_groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((n_groups * 8, len(anchors)), kind)
    padded[: anchors.shape[1]] = anchors.T
    sums = np.zeros((n_groups, 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[bit::8][:, None]
    return sums


def scores_of(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``(anchor, candidate)`` inner products."""
    out = np.empty((sums.shape[2], len(planes)), sums.dtype)
    for low in range(0, len(planes), SCORED):
        some = planes[low : low + SCORED]
        total = np.zeros((len(some), sums.shape[2]), sums.dtype)
        for plane in range(planes.shape[1]):
            total += total
            for group, table in enumerate(sums):
                if plane:
                    total += table[some[:, plane, group]]
                else:  # the sign's plane weighs minus its power of two
                    total -= table[some[:, plane, group]]
        out[:, low : low + SCORED] = total.T
    return out


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least: int = 80, most: int = 100,
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product with the anchor, whose components, like all, were multiplied by
    ``scale`` and rounded down. An anchor's positives are its ``n_positives`` best-scoring other
    rows of the same label. For each of them, the best ``n_negatives`` rows of other labels follow
    that score from ``least`` to ``most`` percent of the positive's score. Ties go to the smaller key.

    Every row is a candidate for all anchors, of vectors of the anchor's length. Rows with a null
    key or label and vectors that are null, empty or hold a null or non-finite component take no
    part. Repeated rows count once; of different rows with one key, the one with the greatest
    label, then vector, counts. An anchor without positives or negatives has no rows, and an
    empty table gives an empty result. Other columns are not read. Components so large that a
    score might not fit 64 bits raise ValueError.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("id"), F.col(label).alias("label"), whole_vector(F.col(vector), scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where("vector is not null")
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"), F.max("asks").alias("asks"))
    rows = saved(rows.select("id", "row.*", "asks", F.size("row.vector").alias("n_dims")), "vectors")
    top = greatest_component(rows)
    n_planes = top.bit_length() + 1
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_dims").to_numpy()
            planes = [b""] * batch.num_rows
            for n in np.unique(sizes):
                own = np.flatnonzero(sizes == n)
                packed = bit_planes(matrix(pa.chunked_array([batch.column("vector").take(pa.array(own))])), n_planes)
                for i, x in zip(own.tolist(), packed, strict=True):
                    planes[i] = x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label", "n_dims")), pa.array(planes, pa.binary())],
                ["id", "label", "n_dims", "planes"],
            )

    held = saved(rows.select("id", "label", "n_dims", "vector").mapInArrow(
        pack, f"id {kinds['id']}, label {kinds['label']}, n_dims int, planes binary"
    ), "planes")
    anchors = rows.where("asks").select("id", "label", "n_dims", "vector")

    def scored(own: pa.Table, asking: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Number and scores of each anchor in turn; ``own`` is in order of its ids."""
        if not own.num_rows or not asking.num_rows:
            return
        query = matrix(asking["vector"])
        kind = np.int32 if query.shape[1] * (top + 1) ** 2 < 2**31 else np.int64
        data = np.frombuffer(b"".join(own["planes"].to_pylist()), np.uint8).reshape(own.num_rows, n_planes, -1)
        for low in range(0, len(query), TABLES):
            yield from enumerate(scores_of(data, subset_sums(query[low : low + TABLES], kind)), low)

    def best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` places with the highest scores, ties to the lower place."""
        if len(places) > k:
            own = scores[places]
            places = places[own >= np.partition(own, len(own) - k)[len(own) - k]]
        return places[np.argsort(-scores[places].astype(np.int64), kind="stable")[:k]]

    def positives(own: pa.Table, asking: pa.Table) -> pa.Table:
        own = own.sort_by("id")
        ids, names = np.array(own["id"].to_pylist(), object), asking["id"].to_pylist()
        found = [
            (names[n], ids[p], int(scores[p]))
            for n, scores in scored(own, asking)
            for p in best(np.flatnonzero(ids != names[n]), scores, n_positives)
        ]
        return _table(found, {"id": own["id"].type, "positive_id": own["id"].type, "positive_score": pa.int64()})

    near = meet(
        anchors, held, ["n_dims", "label"], positives, f"id {kinds['id']}, positive_id {kinds['id']}, positive_score long"
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= n_positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )

    def negatives(own: pa.Table, asking: pa.Table) -> pa.Table:
        own = own.sort_by("id")
        ids, names = own["id"].to_pylist(), asking["id"].to_pylist()
        labels = pa.chunked_array([*own["label"].chunks, *asking["label"].chunks], own["label"].type)
        labels = labels.combine_chunks().dictionary_encode().indices.to_numpy()
        found = []
        for n, scores in scored(own, asking):
            bounds = [
                (p["positive_id"], p["positive_score"], -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100)
                for p in asking["positives"][n].as_py()
            ]
            others = np.flatnonzero(scores >= min(b[2] for b in bounds))
            others = others[labels[others] != labels[own.num_rows + n]]
            for positive, score, low, high in bounds:
                fits = others[(scores[others] >= low) & (scores[others] <= high)]
                found += [(names[n], positive, ids[p], score, int(scores[p])) for p in best(fits, scores, n_negatives)]
        kind = own["id"].type
        return _table(found, {
            "anchor_id": kind, "positive_id": kind, "negative_id": kind, "positive_score": pa.int64(), "negative_score": pa.int64()
        })

    found = meet(
        saved(anchors.join(near, "id"), "positives"), held, ["n_dims"], negatives,
        f"anchor_id {kinds['id']}, positive_id {kinds['id']}, negative_id {kinds['id']}, positive_score long, negative_score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    )
    return found.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.table({name: pa.array(x, kind) for (name, kind), x in zip(kinds.items(), columns, strict=True)})
