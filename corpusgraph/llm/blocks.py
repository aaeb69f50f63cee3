"""Scoring every question against every row, in blocks that fit a task."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusgraph.session import run_folder

#: Rows and questions that one task holds at most, about.
HELD_ROWS, ASKED_ROWS = 50_000, 20_000
#: Rows under which a further task isn't worth its start.
LEAST_ROWS = 2_000


def saved(table: DataFrame, name: str) -> DataFrame:
    """The table, computed once and read from the shared folder from now on."""
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def whole_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null unless all components are finite numbers."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def greatest_component(rows: DataFrame, vector: str = "vector") -> int:
    """The greatest absolute component; raises ValueError where products might not fit 64 bits."""
    ends = F.greatest(F.abs(F.array_max(vector).cast("double")), F.abs(F.array_min(vector).cast("double")))
    top, n_dims = rows.agg(F.max(ends), F.max(F.size(vector))).first()
    if top and n_dims * (top + 1) ** 2 >= 2.0**63:
        raise ValueError(f"components up to {top:g} give inner products beyond 64 bits")
    return int(top or 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def meet(
    asking: DataFrame, held: DataFrame, keys: list[str],
    answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """``answer(some of held, some of asking)`` so that all rows with equal ``keys`` meet once.

    Both tables have a column ``id``, by which they are dealt into blocks of bounded size
    however many rows share a key. A block of one side is sent once to each block of the other.
    """
    n_held = held.count()
    rows = max(LEAST_ROWS, min(HELD_ROWS, math.ceil(n_held / held.sparkSession.sparkContext.defaultParallelism)))
    sizes = held.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_parts")).join(
        asking.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ASKED_ROWS).cast("int").alias("_blocks")), keys
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("_other")
        table = table.join(sizes, keys).select(*table.columns, F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("_own"), every)
        return table.toDF(*table.columns[:-2], own, other)  # new columns, as both sides may stem from one table

    cells = [*keys, "_parts", "_blocks"]
    left, right = dealt(held, "_parts", "_blocks"), dealt(asking, "_blocks", "_parts")
    return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(answer, schema)
