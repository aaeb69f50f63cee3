"""Line numbering of text files at scale.

``spark.read.text`` splits large files into blocks read by different tasks, and
neither ``monotonically_increasing_id`` nor partition order gives consecutive line
numbers. Each row gets its file, the start of its block and a monotonic id; the
per-block row counts form a small table (one row per block), whose prefix sums
give every block its first line number. Only that block table is ordered as a
whole; the lines themselves never leave their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str, across_files: bool = False) -> DataFrame:
    """``(file_path, line_no, value)``; ``line_no`` restarts at 1 per file unless ``across_files``."""
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("rid"),
        "value",
    )
    blocks = rows.groupBy("file_path", "block_start").agg(
        F.count("*").alias("n"), F.min("rid").alias("first_rid")
    )
    order = ["file_path", "block_start"]
    frame = Window.orderBy(*order) if across_files else Window.partitionBy("file_path").orderBy("block_start")
    blocks = blocks.withColumn(
        "offset", F.coalesce(F.sum("n").over(frame.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # The block table has one row per file block, so broadcasting it is bounded by
    # the number of blocks, not by the number of lines.
    joined = rows.join(F.broadcast(blocks.select(*order, "offset", "first_rid")), order)
    return joined.select(
        "file_path",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
        "value",
    )
