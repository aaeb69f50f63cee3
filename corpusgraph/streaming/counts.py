"""Structured Streaming forms of the counting jobs.

Each job reads a folder of arriving files with ``readStream``, drops redelivered
copies with streaming deduplication on the line (or path) key, keeps running
totals in Spark's state store (RocksDB, so that they need not fit in memory), and after every micro-batch adds the totals that
changed to a stored table (``foreachBatch``); a reader takes the newest total of
each key. The stored table is a
:class:`~corpusgraph.operators.incremental.VersionedStore`, so a batch is seen
whole or not at all.

Restarting a job with the same checkpoint folder resumes from the last
committed batch: the source offsets and the state are restored, and a batch
that is replayed writes the same totals again, so no file or line is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpusgraph.functions.text import ARTICLE_DELIMITER, article_tokens
from corpusgraph.operators.books import weighted_grams
from corpusgraph.operators.incremental import VersionedStore
from corpusgraph.sources.books import load_books
from corpusgraph.sources.links import line_destinations, line_source


def _reader(spark: SparkSession, schema: StructType, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


PROFILE_KEYS = ["ngram", "year"]
TERM_KEYS = ["doc_id", "term"]
DEGREE_KEYS = ["src"]
WINDOW_KEYS = ["window_start", "doc_id"]


def add_totals(store: VersionedStore):
    """A ``foreachBatch`` function storing the totals that a batch changed as a new version."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write({"totals": batch}, store.latest() + 1)

    return apply


_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own settings come back."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start(frame: DataFrame, checkpoint: str, sink, mode: str = "update", once: bool = True) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(frame.sparkSession):
        return writer.start()


def _quarantine(frame: DataFrame, path: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(frame.sparkSession):
        return writer.start()


def unigram_profile_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_batch: int = 1,
    once: bool = True,
) -> StreamingQuery:
    """Keep the unigram-by-year profile current while book files arrive.

    Source rows are books ``(path, modified_at, raw)``. A path seen before is
    ignored; books without the start marker contribute nothing. Totals
    ``(ngram, year, occurrences, volumes)`` go to ``<work_dir>/profile``.
    """
    books = _reader(spark, schema, source_dir, files_per_batch).dropDuplicates(["path"])
    rows = weighted_grams(load_books(books), 1, ["year"])
    totals = rows.groupBy("ngram", "year").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("vol").cast("long").alias("volumes")
    )
    store = VersionedStore(spark, f"{work_dir}/profile")
    return _start(totals, f"{work_dir}/checkpoint", add_totals(store), once=once)


def _article_fields(lines: DataFrame) -> DataFrame:
    f = F.split(F.col("value"), ARTICLE_DELIMITER, -1)
    n = F.size(f)
    rest = F.array_join(F.slice(f, F.lit(3), F.greatest(n - 2, F.lit(1))), "")
    valid = (n >= 3) & (rest != "")
    return lines.select("*", valid.alias("valid"), f.getItem(1).alias("doc_id"), f.getItem(2).alias("text"))


def term_counts_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_batch: int = 1,
    once: bool = True,
) -> list[StreamingQuery]:
    """Keep per-document term counts current while article dump lines arrive.

    A redelivered ``(source_file, line_no)`` counts once, also across batches.
    Invalid lines are appended to ``<work_dir>/quarantine``; totals
    ``(doc_id, term, freq)`` go to ``<work_dir>/counts``.
    """
    lines = _reader(spark, schema, source_dir, files_per_batch).dropDuplicates(["source_file", "line_no"])
    fields = _article_fields(lines)
    bad = fields.where(~F.col("valid")).select("source_file", "line_no", "value")
    terms = fields.where("valid").select("doc_id", F.explode(article_tokens("text")).alias("term"))
    totals = terms.groupBy("doc_id", "term").agg(F.count("*").alias("freq"))
    store = VersionedStore(spark, f"{work_dir}/counts")
    return [
        _quarantine(bad, f"{work_dir}/quarantine", f"{work_dir}/checkpoint-quarantine", once),
        _start(totals, f"{work_dir}/checkpoint", add_totals(store), once=once),
    ]


def link_degrees_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_batch: int = 1,
    once: bool = True,
) -> list[StreamingQuery]:
    """Keep out-degrees ``(src, out_degree, lines)`` current while link dump lines arrive.

    Each distinct line contributes its digit-only destination tokens to its
    source's out-degree and 1 to its line count; lines giving no edge are appended
    to ``<work_dir>/quarantine``.
    """
    lines = _reader(spark, schema, source_dir, files_per_batch).dropDuplicates(["source_file", "line_no"])
    parsed = lines.select(
        "source_file", "line_no", "value", line_source().alias("src"), F.size(line_destinations()).alias("n")
    )
    usable = F.col("src").isNotNull() & (F.col("n") > 0)
    bad = parsed.where(~usable).select("source_file", "line_no", "value")
    totals = parsed.where(usable).groupBy("src").agg(
        F.sum("n").cast("long").alias("out_degree"), F.count("*").alias("lines")
    )
    store = VersionedStore(spark, f"{work_dir}/degrees")
    return [
        _quarantine(bad, f"{work_dir}/quarantine", f"{work_dir}/checkpoint-quarantine", once),
        _start(totals, f"{work_dir}/checkpoint", add_totals(store), once=once),
    ]


def article_window_counts_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    lateness: str = "45 days",
    files_per_batch: int = 1,
    once: bool = True,
) -> StreamingQuery:
    """Hourly windows of edit time: lines and documents per window, late lines included.

    The watermark on ``edited_at`` trails the newest edit time by ``lateness``, so a
    line arriving up to that long after its edit still counts and older window
    state can be dropped. Per ``(window, doc_id)`` line counts go to
    ``<work_dir>/windows``; :func:`window_totals` sums them per window.
    """
    edited = _reader(spark, schema, source_dir, files_per_batch).where(F.col("edited_at").isNotNull())
    # Copies of a line share its edit time; with it in the key, the watermark ends their state too.
    lines = edited.withWatermark("edited_at", lateness).dropDuplicates(["source_file", "line_no", "edited_at"])
    counted = (
        _article_fields(lines)
        .where("valid")
        .groupBy(F.window("edited_at", "1 hour").alias("w"), "doc_id")
        .agg(F.count("*").alias("lines"))
        .select(F.col("w.start").alias("window_start"), "doc_id", "lines")
    )
    store = VersionedStore(spark, f"{work_dir}/windows")
    return _start(counted, f"{work_dir}/checkpoint", add_totals(store), once=once)


def window_totals(store: VersionedStore) -> DataFrame:
    """``(window_start, lines, docs)`` from the stored per-document window counts."""
    per_doc = store.read_newest("totals", WINDOW_KEYS)
    return per_doc.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.count("*").alias("docs")
    )


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input, surfacing any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
