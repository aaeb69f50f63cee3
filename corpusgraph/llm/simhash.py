"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Two 64-bit fingerprints that differ in at most four bits agree in at least one of five
blocks of bits. So five top trees are built, one a block: a tree sends a fingerprint to a
shard by the block's Hamming distances to a few vantage points. Where two blocks agree all
these distances do, so the triangle bound leaves one shard a tree to search, and no shard
of another task. Within a shard a vantage-point tree over the whole fingerprint splits at
the median distance, and only points near the boundary are compared across it.

Copies have one fingerprint and count once. Shards report a star for each group of close
fingerprints, never its pairs, and the stars are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.llm.batches import blocks, words_of
from corpusgraph.llm.components import components
from corpusgraph.session import checkpoint_root

SEED = 42
#: Vantage points of a top tree; more make smaller shards.
VANTAGE_POINTS = 4
#: Fingerprints that are compared pair by pair in a leaf.
LEAF = 512


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is set where over half of the shingles' hashes set it.

    Words are lower-cased in A to Z only. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    first, words = words_of(pc.ascii_lower(pc.fill_null(texts, "")))
    n = np.diff(first)
    prints = np.zeros(len(n), np.uint64)
    if not len(words):
        return prints
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes + np.arange(len(words))
    ends = starts + sizes
    joined = " ".join(words.to_pylist()).encode()
    shingles = np.maximum(n - shingle + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], shingles) + np.repeat(first[:-1], shingles)
    last = np.minimum(at + shingle, np.repeat(first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist(), strict=True)),
        np.uint64, len(at),
    )
    full = n > 0
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), bounds[:-1][full])
        prints[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` for each row, the fingerprint as a long with the same bits."""
    narrow = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            prints = fingerprints_of(block.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(prints)], ["key", "fingerprint"])

    return narrow.mapInArrow(sign, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(a[:, None] ^ b[None, :]) <= radius


def _mark_across(prints: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int, linked: np.ndarray) -> None:
    """Mark the points of either side that have a close one on the other."""
    for i in range(0, len(a), LEAF):
        for j in range(0, len(b), LEAF):
            near = _close(prints[a[i : i + LEAF]], prints[b[j : j + LEAF]], radius)
            linked[a[i : i + LEAF]] |= near.any(axis=1)
            linked[b[j : j + LEAF]] |= near.any(axis=0)


def linked_points(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which of the distinct fingerprints have another within ``radius``, by a vantage-point tree."""
    linked = np.zeros(len(prints), bool)
    nodes = [np.arange(len(prints))]
    while nodes:
        own = nodes.pop()
        distance = np.bitwise_count(prints[own] ^ prints[own[0]]) if len(own) else own
        middle = np.median(distance) if len(own) else 0
        inner = distance <= middle
        if len(own) <= LEAF or inner.all():
            for i in range(0, len(own), LEAF):
                rows = own[i : i + LEAF]
                near = _close(prints[rows], prints[rows], radius)
                linked[rows] |= near.sum(axis=1) > 1
                _mark_across(prints, rows, own[i + LEAF :], radius, linked)
            continue
        # By the triangle bound, close points on both sides lie within the radius of the boundary.
        _mark_across(
            prints, own[inner & (distance > middle - radius)], own[~inner & (distance <= middle + radius)], radius, linked
        )
        nodes += [own[inner], own[~inner]]
    return linked


def stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each linked fingerprint to one of its group; groups are found by flooding.

    A point leaves the pool when it is reached, so a dense group costs about one comparison
    a point once its centre is known, and no list of pairs is made.
    """
    pool = prints[linked_points(prints, radius)]
    nodes, roots = [], []
    while len(pool):
        root, reached = pool[0], [pool[:1]]
        pool = pool[1:]
        while reached and len(pool):
            for point in reached.pop():
                near = np.bitwise_count(pool ^ point) <= radius
                if near.any():
                    found, pool = pool[near], pool[~near]
                    nodes.append(found)
                    roots.append(np.full(len(found), root))
                    reached.append(found)
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def near_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, root)`` of fingerprints joined by steps of at most ``radius`` bits.

    ``prints`` holds distinct fingerprints; those with no other nearby are left out.
    """
    n_blocks = radius + 1
    edges = np.linspace(0, 64, n_blocks + 1).astype(int)
    points = np.random.default_rng(SEED).integers(0, 2**64, VANTAGE_POINTS, np.uint64, endpoint=False)
    shards = []
    for tree, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        mask = np.uint64((1 << int(high)) - (1 << int(low)))
        own = [
            F.bit_count(F.col("fingerprint").bitwiseAND(int(mask.view(np.int64))).bitwiseXOR(int((p & mask).view(np.int64))))
            for p in points
        ]
        shards.append(F.struct(F.lit(tree).alias("tree"), F.array(*own).alias("distances")))
    placed = prints.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    placed = placed.select("fingerprint", F.xxhash64("shard").alias("shard")).repartition("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (received := list(batches)):
            return
        table = pa.Table.from_batches(received)
        own, shard = table["fingerprint"].to_numpy().view(np.uint64), table["shard"].to_numpy()
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        for members in np.split(own[order], cuts):
            nodes, roots = stars(members, radius)
            if len(nodes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.array(roots.view(np.int64))], ["node", "root"]
                )

    found = components(placed.mapInArrow(search, "node long, root long"))
    return found.union(found.select("root", "root").distinct()).toDF("fingerprint", "root")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest key among the documents that links of at most
    ``radius`` differing bits reach. Null texts count as empty; documents without words
    share fingerprint zero, which is linked like any other. Repeated rows each keep a row,
    a null key never is the smallest unless its component has no other, and an empty table
    gives an empty result. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = near_groups(distinct.select("fingerprint"), radius)
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(key, "fingerprint", "component_id")
