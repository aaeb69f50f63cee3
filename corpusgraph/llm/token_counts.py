"""Token counts of documents, without building their token ids.

Byte-level BPE encodes each pre-token on its own, so a text's token count is the sum over
its pre-tokens. Each task keeps a table of the pre-tokens it has met with their numbers of
pieces, joins the pre-token numbers of each document to it and sums. Nothing is shuffled:
the work is one pass over the texts, and its memory is bounded by the table and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corpusgraph.llm.batches import blocks
from corpusgraph.llm.pieces import piece_table


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for each row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the executors can read.
    A null text counts as an empty one, repeated rows are counted each, a null key stays
    null, and an empty table gives an empty result. Other columns are not read.
    """
    narrow = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer)
        for block in blocks(batches):
            texts = block.column("text")
            tokens = pa.array(table.counts(texts))
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), sizes, tokens, pc.greater(tokens, limit)],
                ["key", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"key {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return narrow.mapInArrow(count, schema).withColumnRenamed("key", key)
