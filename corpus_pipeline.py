"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables; it returns documents with the same columns, or a listing at the end. The mix adds
the column ``training_position``, by which the token files are ordered. Results are written as Parquet between stages, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.llm import queries
from corpusgraph.llm.decontaminate import find_contamination
from corpusgraph.llm.mixing import mix_sources, training_order
from corpusgraph.llm.simhash import near_duplicates
from corpusgraph.llm.sizing import word_list
from corpusgraph.llm.token_archive import read_tokens, write_tokens
from corpusgraph.llm.toxicity import score_toxicity
from corpusgraph.session import run_folder
from corpusgraph.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``(row, text)``: all columns but the text in one, so that none meets an operator's own."""
    return docs.select(F.struct(*[c for c in _quoted(docs) if c != "`text`"]).alias("row"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[c if c == "`text`" else f"row.{c}" for c in _quoted(docs)])


def _quoted(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Null and empty texts stay. Repeated rows are judged each, and all alike.
    """
    model = queries.toxicity_model(spark, folder, docs)
    keyed = docs.select(F.struct(*_quoted(docs)).alias("row"), "text")
    kept = score_toxicity(keyed, model, key="row").where(F.col("score") < queries.TOXIC_FROM)
    return kept.select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows may share an id, so a row goes by its id and a hash of all its columns; of rows equal
    in all columns one stays. Texts without words, null ones too, are a group of their own.
    """
    rows = docs.select("doc_id", F.xxhash64(*_quoted(docs)).alias("hash"), F.struct(*_quoted(docs)).alias("row"))
    key = F.struct("doc_id", "hash").alias("key")
    groups = near_duplicates(rows.select(key, F.col("row.text").alias("text")), shingle=4, radius=4, key="key")
    first = groups.where("key = component_id").select(F.col("key.hash").alias("hash")).distinct()
    return rows.join(first, "hash", "left_semi").dropDuplicates(["doc_id", "hash"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item.

    Null and empty texts stay, as do all repeated rows of a clean document.
    """
    found = find_contamination(_packed(docs), read_table(spark, folder, "benchmark"), window=10)
    return _unpacked(found.where("n_hit = 0"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix uses them, with their ``training_position``.

    Where a source's share ends inside a document, the document is used whole or not at all,
    whichever comes nearer to the share. Null sources are one source, and null texts have no words.
    """
    sized = _packed(docs).select(
        "row", "text", "row.doc_id", "row.source", F.size(word_list(F.col("text"))).cast("long").alias("size")
    )
    mixed = mix_sources(
        sized, queries.SOURCE_WEIGHTS, queries.SOURCE_RAMPS, queries.MIX_SHARE, queries.MIX_REPEATS
    )
    used = training_order(mixed).where(2 * F.col("words") >= F.col("size"))
    columns = [c if c == "`text`" else f"row.{c}" for c in _quoted(docs) if c != "`training_position`"]
    return used.select(*columns, F.col("position").alias("training_position"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents in training order, and the listing read back from them.

    A null or empty text leaves its end id alone; repeated rows are written each.
    """
    parts = write_tokens(docs, run_folder(spark, "tokens"), queries.byte_tokenizer(), order="training_position")
    return read_tokens(spark, parts, docs.schema["doc_id"].dataType.simpleString())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    out = run_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
