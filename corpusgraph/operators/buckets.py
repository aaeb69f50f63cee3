"""Stored tables of which an update rewrites only the parts it touches.

Rows are spread over buckets by a hash of their table's key. An update writes new
copies of the buckets it changes under ``<folder>/<table>/<update>/bucket=<b>``, and
then one marker file under ``<folder>/done/v=<n>`` that puts them in force, for all
tables at once. Readers take each bucket's newest marked copy, so a stopped update
changes nothing and can be run again. No file is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BucketedTables:
    """Tables in one folder; ``keys`` names each table's key column.

    ``buckets`` is fixed once the first update is stored. Choose it so that a bucket holds
    some gigabytes: every update rewrites at least one, and a list of them is kept.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str], buckets: int = 64):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.buckets = buckets

    def _marks(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/done")
        except Exception as exc:  # nothing stored yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def latest(self) -> int:
        """The number of the newest update in force, 0 before the first."""
        marks = self._marks()
        return 0 if marks is None else marks.agg(F.max("v")).first()[0]

    def applied(self, batch: str) -> bool:
        """Whether an update under this name is in force."""
        marks = self._marks()
        return marks is not None and not marks.where(F.col("batch") == batch).isEmpty()

    def bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(self.keys[table]), F.lit(self.buckets)).cast("int")

    def touched(self, table: str, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self.bucket(table)).distinct().collect())

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The stored rows, of all buckets or of those given; None where none is stored."""
        marks = self._marks()
        if marks is None:
            return None
        newest = marks.where(F.col("table") == table).groupBy("bucket").agg(
            F.max_by("update", "v"), F.max("buckets")
        ).collect()
        if any(of != self.buckets for _, _, of in newest):
            raise ValueError(f"{self.folder} is stored in {newest[0][2]} buckets, not {self.buckets}")
        wanted = [(b, update) for b, update, _ in newest if buckets is None or b in buckets]
        paths = [f"{self.folder}/{table}/{update}/bucket={b}" for b, update in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, tables: dict[str, tuple[DataFrame, list[int]]], batch: str = "") -> int:
        """Store whole new contents of the buckets listed with each table; returns the update's number."""
        version = self.latest() + 1
        update = f"{version}-{uuid.uuid4().hex[:12]}"
        marks = []
        for table, (rows, buckets) in tables.items():
            # Rebalancing gathers a bucket's rows in few files and still splits a large bucket.
            spread = rows.withColumn("bucket", self.bucket(table)).hint("rebalance", F.col("bucket"))
            spread.write.partitionBy("bucket").parquet(f"{self.folder}/{table}/{update}")
            marks += [(table, b, self.buckets, update, batch) for b in buckets]
        schema = "table string, bucket int, buckets int, update string, batch string"
        self.spark.createDataFrame(marks, schema).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/done/v={version}"
        )
        return version
