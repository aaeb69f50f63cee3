"""The links of a graph packed into blocks of pages, for loops that pass ranks along them many times.

A page belongs to the block that a hash of its id names. The links leaving a block and the
sums arriving in it are packed once into arrays. Both ends of a pair of blocks keep their
sums in the same order, so a round moves bare numbers: one for each page of a block that
another block links to, without its id.

A source split off for its very many links sends its rank to each block instead, and the
block holding the destinations passes it on. So no block holds all links of such a source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Links that a task holds at once, at some 50 bytes each while they are packed.
LINKS_A_BLOCK = 2_000_000
#: Smaller blocks are not worth a task of their own.
LEAST_LINKS = 100_000

_ARRAYS = {
    "pages": np.int64, "out_page": np.int32, "out_slot": np.int32, "out_weight": np.float64, "out_sizes": np.int32,
    "in_page": np.int32, "in_slot": np.int32, "in_weight": np.float64, "in_sizes": np.int32,
    "shared": np.int32, "share": np.float64,
}


def _slots(table: pa.Table, other: str, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order of their sums, the number of each row's sum, and how many each other block has."""
    block, via, slot = (table[c].to_numpy() for c in (other, "split", "slot"))
    order = np.lexsort((slot, via, block))
    block, via, slot = block[order], via[order], slot[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(block) != 0) | (via[1:] != via[:-1]) | (np.diff(slot) != 0)
    return order, np.cumsum(new) - 1, np.bincount(block[new], minlength=blocks)


def _pack(blocks: int, leaving: pa.Table, arriving: pa.Table) -> list[pa.Array]:
    """One row with the arrays of a block; shares that come from no block belong to its own pages."""
    given = arriving.filter(pc.less(arriving["from"], 0))
    arriving = arriving.filter(pc.greater_equal(arriving["from"], 0))
    src, dst, shared = leaving["src"].to_numpy(), arriving["dst"].to_numpy(), given["dst"].to_numpy()
    pages = np.unique(np.concatenate([src, dst, shared]))
    out_order, out_slot, out_sizes = _slots(leaving, "to", blocks)
    in_order, in_slot, in_sizes = _slots(arriving, "from", blocks)
    in_weight = arriving["weight"].to_numpy()[in_order]
    if len(in_slot) == in_sizes.sum() and (in_weight == 1).all():
        in_slot = in_weight = np.zeros(0)  # each sum belongs to one page, as it is
    arrays = {
        "pages": pages, "out_page": np.searchsorted(pages, src[out_order]), "out_slot": out_slot,
        "out_weight": leaving["weight"].to_numpy()[out_order], "out_sizes": out_sizes,
        "in_page": np.searchsorted(pages, dst[in_order]), "in_slot": in_slot, "in_weight": in_weight,
        "in_sizes": in_sizes, "shared": np.searchsorted(pages, shared), "share": given["weight"].to_numpy(),
    }
    return [pa.array([arrays[c].astype(t).tobytes()], pa.binary()) for c, t in _ARRAYS.items()]


def _unpacked(packed: pa.Table) -> dict[str, np.ndarray]:
    return {c: np.frombuffer(packed[c][0].as_buffer(), t) for c, t in _ARRAYS.items()}


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Values, a row for each rank column, summed by ``at``; NaN where none but NaN arrives."""
    known = ~np.isnan(values[0])
    if not known.all():
        at, values = at[known], values[:, known]
    sums = np.stack([np.bincount(at, row, minlength=size) for row in values])
    sums[:, np.bincount(at, minlength=size) == 0] = np.nan
    return sums


def _started(block: dict[str, np.ndarray], rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Ranks of a block's pages from rows, a row for each rank column; NaN for pages that have none."""
    ranks = np.full((len(columns), len(block["pages"])), np.nan)
    ids = rows["page_id"].to_numpy()
    known = np.isin(ids, block["pages"])
    ranks[:, np.searchsorted(block["pages"], ids[known])] = [rows[c].to_numpy()[known] for c in columns]
    return ranks


def _sent(block: dict[str, np.ndarray], ranks: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The blocks that a block sends sums to, and these sums."""
    sizes = block["out_sizes"]
    sums = _sums(block["out_slot"], ranks[:, block["out_page"]] * block["out_weight"], sizes.sum())
    ends, to = np.cumsum(sizes), np.flatnonzero(sizes)
    parts = (np.ascontiguousarray(sums[:, ends[q] - sizes[q] : ends[q]]) for q in to)
    # Bytes of the same significance stand together: those of the exponents compress well.
    return to, [part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in parts]


def _ranked(block: dict[str, np.ndarray], messages: pa.Table, rates: list[tuple[float, float]]) -> np.ndarray:
    """New ranks of a block's pages, in the form of ``_started``."""
    sizes = block["in_sizes"]
    ends = np.cumsum(sizes)
    sums = np.full((len(rates), sizes.sum()), np.nan)
    for sender, values in zip(messages["from"].to_pylist(), messages["sums"], strict=True):
        part = np.ascontiguousarray(np.frombuffer(values.as_buffer(), np.uint8).reshape(8, -1).T)
        sums[:, ends[sender] - sizes[sender] : ends[sender]] = part.view(np.float64).reshape(len(rates), -1)
    if len(block["in_slot"]):
        sums = sums[:, block["in_slot"]] * block["in_weight"]
    got = _sums(block["in_page"], sums, len(block["pages"]))
    beta, base = np.array(rates).T[:, :, None]
    ranks, shared = base + beta * got, block["shared"]
    ranks[:, shared] = np.nan_to_num(ranks[:, shared]) + block["share"]
    return ranks


class RankBlocks:
    """Packed links of one or more graphs, and the rounds that pass ranks along them.

    ``edges`` are ``(*keys, src, dst, w)``, each link once; ``split_edges`` those of split sources.
    ``columns`` names the rank columns. ``rates`` holds a pair ``(beta, base)`` for each of them,
    by the keys of a graph: a page that receives ``x`` gets ``base + beta * x``. Pages of
    ``teleport`` ``(*keys, page_id, share)`` always get their share on top.
    """

    def __init__(
        self, edges: DataFrame, split_edges: DataFrame | None, keys: list[str], partitions: int, columns: list[str],
        rates: dict[tuple, list[tuple[float, float]]], teleport: DataFrame | None = None,
    ):
        links = edges.count()
        self.blocks = blocks = max(1, min(partitions, links // LEAST_LINKS), -(-links // LINKS_A_BLOCK))
        self.keys, self.columns, self.rates = keys, columns, rates
        self.types = [f"`{f.name}` {f.dataType.simpleString()}" for f in edges.select(*keys).schema] if keys else []
        home, away = self._block("src"), self._block("dst")
        plain, split, whole = F.lit(False).alias("split"), F.lit(True).alias("split"), F.lit(1.0).alias("weight")
        leaving = edges.select(
            *keys, home.alias("block"), "src", away.alias("to"), plain, F.col("dst").alias("slot"), F.col("w").alias("weight")
        )
        met = edges.select(*keys, away.alias("block"), home.alias("from"), "dst").distinct()
        arriving = met.select(*keys, "block", "from", plain, F.col("dst").alias("slot"), "dst", whole)
        if split_edges is not None:
            told = split_edges.select(*keys, home.alias("block"), "src", away.alias("to")).distinct()
            leaving = leaving.unionByName(told.select("*", split, F.col("src").alias("slot"), whole))
            arriving = arriving.unionByName(split_edges.select(
                *keys, away.alias("block"), home.alias("from"), split, F.col("src").alias("slot"), "dst",
                F.col("w").alias("weight"),
            ))
        if teleport is not None:
            arriving = arriving.unionByName(teleport.select(
                *keys, self._block("page_id").alias("block"), F.lit(-1).alias("from"), plain, F.col("page_id").alias("slot"),
                F.col("page_id").alias("dst"), F.col("share").alias("weight"),
            ))

        def pack(key: tuple, a: pa.Table, b: pa.Table) -> list[pa.Array]:
            return [*(pa.array([k.as_py()], k.type) for k in key), *_pack(blocks, a, b)]

        packed = self._together(leaving, arriving, pack, {c: "binary" for c in _ARRAYS})
        self.packed = packed.repartition(partitions, *keys, "block").persist(StorageLevel.MEMORY_AND_DISK)
        self.packed.count()

    def _block(self, page: str) -> Column:
        return F.pmod(F.xxhash64(page), F.lit(self.blocks)).cast("int")

    def _together(self, left: DataFrame, right: DataFrame, work: Callable, columns: dict[str, str]) -> DataFrame:
        """``work`` on the rows that both tables have for a block; it returns the keys, the block and ``columns``."""
        by = [*self.keys, "block"]
        names = [*by, *columns]

        def table(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
            return pa.Table.from_arrays(work(key, a, b), names)

        schema = ", ".join([*self.types, "block int", *(f"`{c}` {t}" for c, t in columns.items())])
        # Both tables may come from the same edges; new names for the keys tell them apart.
        left = left.select(*[F.col(c).alias(c) for c in left.columns])
        return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(table, schema)

    def _round(self, rows: DataFrame, ranks: Callable) -> DataFrame:
        """What each block sends once ``ranks`` has told the ranks of its pages."""

        def work(key: tuple, a: pa.Table, packed: pa.Table) -> list[pa.Array]:
            to, sums = [], []
            if packed.num_rows:  # else pages without links
                block = _unpacked(packed)
                to, sums = _sent(block, ranks(key, block, a))
            senders = pa.repeat(pa.scalar(key[-1].as_py(), pa.int32()), len(to))
            return [*(pa.repeat(k, len(to)) for k in key[:-1]), pa.array(to, pa.int32()), senders, pa.array(sums, pa.binary())]

        return self._together(rows, self.packed, work, {"from": "int", "sums": "binary"})

    def _new_ranks(self) -> Callable:
        rates = self.rates
        return lambda key, block, messages: _ranked(block, messages, rates[tuple(k.as_py() for k in key[:-1])])

    def send(self, ranks: DataFrame) -> DataFrame:
        """The sums of the first round after ``ranks`` ``(*keys, page_id, *columns)``."""
        columns = self.columns
        rows = ranks.select(*self.keys, self._block("page_id").alias("block"), "page_id", *columns)
        return self._round(rows, lambda key, block, rows: _started(block, rows, columns))

    def pass_on(self, messages: DataFrame) -> DataFrame:
        """The sums of the round after that of ``messages``."""
        return self._round(messages, self._new_ranks())

    def receive(self, messages: DataFrame) -> DataFrame:
        """``(*keys, page_id, *columns)`` of every page that has a rank after the round of ``messages``."""
        new_ranks = self._new_ranks()

        def work(key: tuple, sums: pa.Table, packed: pa.Table) -> list[pa.Array]:
            block = _unpacked(packed)
            ranks = new_ranks(key, block, sums)
            known = ~np.isnan(ranks[0])
            return [*(pa.repeat(k, int(known.sum())) for k in key), pa.array(block["pages"][known]), *map(pa.array, ranks[:, known])]

        columns = {"page_id": "bigint", **dict.fromkeys(self.columns, "double")}
        return self._together(messages, self.packed, work, columns).drop("block")

    def release(self) -> None:
        self.packed.unpersist()
