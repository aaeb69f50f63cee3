"""Numbering items across ordered lines without gathering a whole group in one task.

Sentences of a document are numbered across all the document's lines, in order of
file and line. A plain window over the document would sort every line of a very
large document in a single task. Instead the running count is split in two:

* inside one file, a window over ``(group, file)`` ordered by line number; a file
  is a bounded unit, so this group is bounded too;
* across files, a window over the per-file totals of the group, one row per file
  holding the group.

The two partial sums add up to each line's first item number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_offsets(
    lines: DataFrame, group: str, file_col: str, line_col: str, size_col: str
) -> DataFrame:
    """``(group, file_col, line_col, offset)``: items of the group on earlier lines.

    ``lines`` has one row per line with ``size_col`` items on it.
    """
    narrow = lines.select(group, file_col, line_col, size_col)
    before = Window.unboundedPreceding, -1
    in_file = Window.partitionBy(group, file_col).orderBy(line_col).rowsBetween(*before)
    narrow = narrow.withColumn("in_file", F.coalesce(F.sum(size_col).over(in_file), F.lit(0)))
    files = narrow.groupBy(group, file_col).agg(F.sum(size_col).alias("file_items"))
    across = Window.partitionBy(group).orderBy(file_col).rowsBetween(*before)
    files = files.select(
        group, file_col, F.coalesce(F.sum("file_items").over(across), F.lit(0)).alias("file_offset")
    )
    return narrow.join(files, [group, file_col]).select(
        group, file_col, line_col, (F.col("file_offset") + F.col("in_file")).cast("int").alias("offset")
    )
