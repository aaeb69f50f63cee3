"""Token ids of a corpus in files that give any single token without decoding a block.

Ids are stored as directly addressable codes. The lowest byte of every id forms the first
level; a bitmap marks the ids that go on, and their next bytes form the next level. To
follow id ``i`` one level down takes its rank among the marked ids, which a directory of
counts for each 512 bits answers with one short count. Frequent ids are small in BPE
vocabularies, so many need one byte.

A file holds segments of whole documents, then an index of its documents and segments:

    segment    ids (8 bytes), levels (8 bytes), then for each level
               its length, its bytes, its bitmap and its directory of 8-byte counts
    index      Arrow streams: documents (id, start, n_tokens), segments (first, offset)
    last 24    offsets of the two streams and the text ``tokens01``
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.llm.batches import blocks
from corpusgraph.llm.pieces import piece_table
from corpusgraph.session import shuffle_partitions

MAGIC = b"tokens01"
#: A segment is closed at the first document end after so many ids.
SEGMENT_IDS = 1 << 20
#: Bits between two entries of a rank directory.
SPAN = 512


class Part(NamedTuple):
    """One file of an archive, in order: where it lies, its documents, ids and first id's number."""

    path: str
    n_docs: int
    n_ids: int
    start: int


def pack(ids: np.ndarray) -> bytes:
    """A segment: the ids split into byte levels with continuation bitmaps."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (SPAN // 8), np.uint8)])
        set_bits = np.bitwise_count(bits).reshape(-1, SPAN // 8).sum(axis=1, dtype=np.int64)
        ranks = np.concatenate([[0], np.cumsum(set_bits)]).astype("<i8")
        low = (rest & 255).astype(np.uint8)
        levels.append(struct.pack("<q", len(rest)) + low.tobytes() + bits.tobytes() + ranks.tobytes())
        if not more.any():
            return struct.pack("<qq", len(ids), len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Segment:
    """Reads a packed segment in place."""

    def __init__(self, data: memoryview | bytes):
        self.n_ids, n_levels = struct.unpack_from("<qq", data)
        self.levels, at = [], 16
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<q", data, at)
            n_bits = -(-n // SPAN) * (SPAN // 8)
            low = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, n_bits, at + 8 + n)
            ranks = np.frombuffer(data, "<i8", n_bits * 8 // SPAN + 1, at + 8 + n + n_bits)
            self.levels.append((low, bits, ranks))
            at += 8 + n + n_bits + ranks.nbytes

    def token(self, i: int) -> int:
        """The id at place ``i``, from one byte and one rank a level."""
        value = 0
        for k, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[i]) << (8 * k)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // SPAN
            own = bits[block * SPAN // 8 : i >> 3]
            below = int(bits[i >> 3]) & ((1 << (i & 7)) - 1)
            i = int(ranks[block]) + int(np.bitwise_count(own).sum()) + below.bit_count()
        return value

    def ids(self) -> np.ndarray:
        """All ids, put together level by level."""
        value = np.zeros(0, "<u4")
        for low, bits, _ in reversed(self.levels):
            own = low.astype("<u4")
            if len(value):
                own[np.unpackbits(bits, count=len(low), bitorder="little").view(bool)] |= value << 8
            value = own
        return value


class TokenFile:
    """An archive file, of which only the parts asked for are read."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        docs, segments, magic = struct.unpack("<qq8s", self.file.read_at(24, size - 24))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.docs = pa.ipc.open_stream(self.file.read_at(segments - docs, docs)).read_all()
        table = pa.ipc.open_stream(self.file.read_at(size - 24 - segments, segments)).read_all()
        self.firsts = table["first"].to_numpy()
        self.offsets = [*table["offset"].to_pylist(), docs]

    def segment(self, k: int) -> Segment:
        return Segment(self.file.read_at(self.offsets[k + 1] - self.offsets[k], self.offsets[k]))

    def token(self, i: int) -> int:
        """The file's ``i``-th id."""
        k = int(np.searchsorted(self.firsts, i, side="right")) - 1
        return self.segment(k).token(i - int(self.firsts[k]))

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Each document's id, the number of ids before it in the file, and its ids."""
        starts, sizes = self.docs["start"].to_numpy(), self.docs["n_tokens"].to_numpy()
        keys, row = self.docs["id"], 0
        for k, first in enumerate(self.firsts):
            ids = self.segment(k).ids()
            while row < len(starts) and starts[row] < first + len(ids):
                at = int(starts[row] - first)
                yield keys[row].as_py(), int(starts[row]), ids[at : at + int(sizes[row])]
                row += 1


def with_end(bounds: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bounds and ids with ``end_id`` after each text."""
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    full = np.full(len(ids) + len(ends), end_id, np.uint32)
    own = np.ones(len(full), bool)
    own[ends] = False
    full[own] = ids
    return np.concatenate([[0], ends + 1]), full


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
    order: str | None = None,
) -> list[Part]:
    """Encode each row's text and write the ids to ``folder`` in ascending order of ``order``, or else of ``key``.

    A null text is an empty one and leaves its end id alone. Nulls come first in the order; rows
    equal in it follow each other in the order they are read. An empty table writes no file.
    ``folder`` is a URI that every executor reaches. A task that is run again writes a new
    file, and only the files of tasks that succeeded are listed in the result.
    """
    spark = docs.sparkSession
    narrow = docs.select(docs[key].alias("id"), docs[text].alias("text"), *([docs[order].alias("order")] if order else []))
    narrow = narrow.withColumn("row", F.monotonically_increasing_id())
    by = ("order" if order else "id", "row")
    ranged = narrow.repartitionByRange(shuffle_partitions(spark), *by).sortWithinPartitions(*by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer)
        part = TaskContext.get().partitionId()
        store, place = fs.FileSystem.from_uri(f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens")
        keys, sizes, firsts, offsets = [], [], [], []
        waiting, n_waiting, n_ids = [], 0, 0
        out = None

        def close_segment() -> None:
            nonlocal waiting, n_waiting, n_ids
            firsts.append(n_ids)
            offsets.append(out.tell())
            out.write(pack(np.concatenate(waiting)))
            n_ids += n_waiting
            waiting, n_waiting = [], 0

        for block in blocks(batches):
            if out is None:
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place)
            bounds, ids = with_end(*table.encode(block.column("text")), end_id)
            keys.append(block.column("id"))
            sizes.append(np.diff(bounds))
            start = 0
            while start < block.num_rows:
                stop = int(np.searchsorted(bounds, bounds[start] + SEGMENT_IDS - n_waiting))
                stop = min(max(stop, start + 1), block.num_rows)
                waiting.append(ids[bounds[start] : bounds[stop]])
                n_waiting += len(waiting[-1])
                if n_waiting >= SEGMENT_IDS:
                    close_segment()
                start = stop
        if out is None:
            return
        if n_waiting:
            close_segment()
        sizes = np.concatenate(sizes)
        index = pa.table({"id": pa.chunked_array(keys), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        ends = []
        for stream in (index, pa.table({"first": firsts, "offset": offsets})):
            ends.append(out.tell())
            buffer = io.BytesIO()
            with pa.ipc.new_stream(buffer, stream.schema) as writer:
                writer.write_table(stream)
            out.write(buffer.getvalue())
        out.write(struct.pack("<qq8s", *ends, MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [place], "n_docs": [len(sizes)], "n_ids": [n_ids]}
        )

    # One row a file: as many as there are partitions, however large the corpus.
    written = ranged.mapInArrow(write, "part long, path string, n_docs long, n_ids long").collect()
    parts, start = [], 0
    for row in sorted(written):
        path = f"{folder}/{row.path.rpartition('/')[2]}"
        parts.append(Part(path, row.n_docs, row.n_ids, start))
        start += row.n_ids
    return parts


def read_tokens(spark: SparkSession, parts: list[Part], id_type: str = "long") -> DataFrame:
    """Documents of an archive: ``(doc_id, start, n_tokens, ids_crc32)``, read from its files.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the CRC-32 of the
    document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                file = TokenFile(part["path"])
                own = file.docs
                sums = np.fromiter((zlib.crc32(ids) for _, _, ids in file.documents()), np.int64, len(own))
                starts = pa.array(own["start"].to_numpy() + part["start"])
                rows = pa.table(
                    {"doc_id": own["id"], "start": starts, "n_tokens": own["n_tokens"], "ids_crc32": sums}
                )
                yield from rows.to_batches(max_chunksize=100_000)

    files = spark.createDataFrame(parts or [], "path string, n_docs long, n_ids long, start long")
    files = files.repartition(max(1, len(parts)), "path")
    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
