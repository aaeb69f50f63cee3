"""Incremental maintenance of stored tables: term statistics and latest article versions.

Both keep their tables in buckets (:mod:`corpusgraph.operators.buckets`), so an update
costs what it touches. :class:`VersionedStore` serves streams, whose tables live in a
folder as numbered versions. A version is written under
``<folder>/v=<n>/<table>`` and only then marked done under
``<folder>/done/v=<n>``; readers use the newest marked version, so a stopped
update leaves the previous version in force and can simply be run again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusgraph.operators import tfidf as tfm
from corpusgraph.operators.buckets import BucketedTables


class VersionedStore:
    """A folder of numbered table versions with completion markers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def latest(self) -> int:
        try:
            done = self.spark.read.parquet(f"{self.folder}/done")
        except Exception as exc:  # nothing stored yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0
            raise
        v = done.agg(F.max("v")).first()[0]
        return int(v) if v is not None else 0

    def read(self, table: str, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        return self.spark.read.parquet(f"{self.folder}/v={v}/{table}")

    def read_newest(self, table: str, keys: list[str]) -> DataFrame:
        """Rows of all versions in force, the newest one of each key."""
        rows = self.spark.read.option("basePath", self.folder).parquet(f"{self.folder}/v=*/{table}")
        values = [c for c in rows.columns if c not in {*keys, "v"}]
        newest = rows.where(F.col("v") <= self.latest()).groupBy(*keys).agg(
            F.max_by(F.struct(*values), "v").alias("newest")
        )
        return newest.select(*keys, "newest.*")

    def save(self, tables: dict[str, DataFrame], version: int) -> None:
        """Write tables of a version that is not in force yet."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.folder}/v={version}/{name}")

    def write(self, tables: dict[str, DataFrame], version: int) -> None:
        """Write tables and put the version in force."""
        self.save(tables, version)
        self.spark.range(1).select(F.lit(version).alias("v")).write.mode("overwrite").parquet(
            f"{self.folder}/done/v={version}"
        )


def term_state(spark: SparkSession, folder: str, buckets: int = 64) -> BucketedTables:
    """The stored term statistics in ``folder``: term frequencies, documents, document frequencies."""
    return BucketedTables(spark, folder, {"counts": "doc_id", "docs": "doc_id", "doc_freq": "term"}, buckets)


def merge_term_increment(state: BucketedTables, increment: DataFrame, batch: str) -> int:
    """Merge article lines into the stored statistics, also as the first lines of all.

    Lines of known documents are pooled into them, new documents are added. Only buckets
    with touched documents, and with terms whose document frequency changes, are read and
    rewritten. ``batch`` names the increment: merging a name again changes nothing.
    Returns the number of the newest update.
    """
    if state.applied(batch):
        return state.latest()
    touched = increment.select("doc_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    doc_buckets = state.touched("docs", touched)
    if not doc_buckets:
        touched.unpersist()
        return state.latest()
    arrived = tfm.term_counts(increment).persist(StorageLevel.MEMORY_AND_DISK)
    stored = state.read("counts", doc_buckets)
    if stored is None:
        stored = tfm.term_frequency(arrived).limit(0)
    before = stored.join(touched, "doc_id", "left_semi").select("doc_id", "term", "freq")
    pooled = before.unionByName(arrived).groupBy("doc_id", "term").agg(F.sum("freq").alias("freq"))
    counts = stored.join(touched, "doc_id", "left_anti").unionByName(tfm.term_frequency(pooled))

    docs = state.read("docs", doc_buckets)
    docs = touched if docs is None else docs.unionByName(touched).distinct()

    # Pooling only ever adds terms to a document.
    added = arrived.join(before, ["doc_id", "term"], "left_anti").groupBy("term").agg(F.count("*").alias("doc_freq"))
    added = added.persist(StorageLevel.MEMORY_AND_DISK)
    term_buckets = state.touched("doc_freq", added)
    doc_freq = state.read("doc_freq", term_buckets)
    doc_freq = added if doc_freq is None else doc_freq.unionByName(added)
    doc_freq = doc_freq.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))

    # Documents without terms leave no counts, and so may whole buckets.
    count_buckets = state.touched("counts", counts)
    tables = {
        "counts": (counts, count_buckets),
        "docs": (docs, doc_buckets),
        "doc_freq": (doc_freq, term_buckets),
    }
    version = state.write({name: part for name, part in tables.items() if part[1]}, batch)
    for frame in (touched, arrived, added):
        frame.unpersist()
    return version


def weights_from_state(state: BucketedTables) -> DataFrame:
    """``(doc_id, term, freq, tfidf)`` from the stored statistics.

    A new document changes N and with it every weight, so weights are computed when read.
    """
    n = state.read("docs").agg(F.count("*").cast("double")).scalar()
    idf = state.read("doc_freq").select("term", F.log10(n / F.col("doc_freq")).alias("idf"))
    weight = (F.col("tf") * F.col("idf")).alias("tfidf")
    return state.read("counts").join(idf, "term").select("doc_id", "term", "freq", weight)


def _age(row: str = "") -> Column:
    """Orders versions of an article; a null edit time is older than any time."""
    edited = F.col(f"{row}edited_at")
    return F.struct(edited.isNotNull(), edited, *[F.col(f"{row}{c}") for c in ("arrived_at", "source_file", "line_no")])


def _latest_per_doc(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("doc_id").orderBy(_age().desc())
    return versions.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).drop("r")


SNAPSHOT_COLUMNS = ["doc_id", "title", "text", "edited_at", "arrived_at", "source_file", "line_no"]


def article_snapshot(spark: SparkSession, folder: str, buckets: int = 64) -> BucketedTables:
    """The stored latest version of every article in ``folder``."""
    return BucketedTables(spark, folder, {"snapshot": "doc_id"}, buckets)


def upsert_latest_articles(store: BucketedTables, batch: DataFrame) -> int:
    """Upsert a batch of valid article lines into the snapshot keyed by ``doc_id``.

    The newer of the stored and the incoming version wins per document, so batches may be
    applied in any order. Only buckets in which a document changes are rewritten; a batch
    applied again changes none. Returns the number of the newest update.
    """
    incoming = _latest_per_doc(batch.select(*SNAPSHOT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    newer = incoming
    stored = store.read("snapshot", store.touched("snapshot", incoming))
    if stored is not None:
        known = stored.select("doc_id", _age().alias("stored_age"))
        age = F.col("stored_age")
        newer = incoming.join(known, "doc_id", "left").where(age.isNull() | (_age() > age)).drop("stored_age")
    buckets = store.touched("snapshot", newer)
    version = store.latest()
    if buckets:
        kept = store.read("snapshot", buckets)
        merged = newer if kept is None else kept.join(newer.select("doc_id"), "doc_id", "left_anti").unionByName(newer)
        version = store.write({"snapshot": (merged, buckets)})
    incoming.unpersist()
    return version
