"""Ready-made queries over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusgraph.llm.decontaminate import find_contamination
from corpusgraph.llm.lexical import ranked_documents
from corpusgraph.llm.mixing import mix_sources, placed_turns
from corpusgraph.llm.neighbours import nearest_vectors
from corpusgraph.llm.products import top_products
from corpusgraph.llm.simhash import near_duplicates
from corpusgraph.llm.sizing import word_list
from corpusgraph.llm.substrings import drop_repeats
from corpusgraph.llm.token_archive import read_tokens, write_tokens
from corpusgraph.llm.token_counts import count_tokens
from corpusgraph.llm.toxicity import Model, fit, labelled_texts, score_toxicity
from corpusgraph.llm.warc import read_headers, write_records
from corpusgraph.session import run_folder
from corpusgraph.sources.tables import read_table


def byte_tokenizer() -> str:
    """The byte-level BPE tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), byte_tokenizer(), limit=1024)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to an archive and list the documents read back from it."""
    docs = read_table(spark, folder, "documents")
    parts = write_tokens(docs, run_folder(spark, "tokens"), byte_tokenizer())
    return read_tokens(spark, parts, docs.schema["doc_id"].dataType.simpleString())


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and list the records read back."""
    archive = run_folder(spark, "archive")
    write_records(read_table(spark, folder, "pages"), archive, min_bytes=0)
    return read_headers(spark, archive).withColumnRenamed("id", "page_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


#: Weights of the sources by name in turn, how they change during training, and the mix's size.
SOURCE_WEIGHTS, SOURCE_RAMPS, MIX_SHARE, MIX_REPEATS = (3, 1, 2), (-0.5, 0.0, 0.5), 1.5, 2


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, and their places in training."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(sized, SOURCE_WEIGHTS, SOURCE_RAMPS, MIX_SHARE, MIX_REPEATS)
    return placed_turns(mixed).select("doc_id", "size", "source_size", "target", "taken", "turns")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = find_contamination(docs.select("doc_id", "text"), items, window=10)
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def _held_out() -> Column:
    """Whether a document's label is kept from the model, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> Model:
    """A model learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~_held_out())
    return fit(labelled_texts(docs, labels))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the passages that show it."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, folder, docs))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    kept = drop_repeats(read_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def greatest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five other embeddings with the greatest inner product for every fiftieth one, exactly."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return ranked_documents(*(read_table(spark, folder, name) for name in ("documents", "benchmark")), k=10)
