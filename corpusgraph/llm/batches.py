"""Arrow helpers shared by the text operators: blocks of bounded size and word arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes worked on at once in a task; one longer text forms a block of its own.
BLOCK_BYTES = 8 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``BLOCK_BYTES`` of text each, in order.

    After each, Arrow's free memory goes back to the system: Python workers live on between tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of each text, cut at runs of ASCII white space (null: none).

    Returns the first word's number per text, with a last entry for the end, and the words.
    """
    cut = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = cut.offsets.to_numpy().astype(np.int64)
    words = cut.values
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(full)])
    return kept[bounds], words.filter(pa.array(full))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; equal words are hashed once."""
    coded = words.dictionary_encode()
    table = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)
    )
    return table[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
