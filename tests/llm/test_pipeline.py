"""The pipeline's stages and its whole run over small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from corpusgraph.llm.toxicity import labelled_texts, least_shingles, without_copies

#: Columns that operators add or use themselves.
CLASHING = ("turns", "target", "size", "position", "items", "n_hit", "n_words", "hash", "row", "kept", "score")


def write_tables(spark, folder: str) -> dict[str, set[int]]:
    """Made-up documents of which some are toxic, copies, or hold a benchmark item; returns their ids."""
    pick = np.random.default_rng(2)

    def words(n: int) -> list[str]:
        return [f"w{x}" for x in pick.integers(0, 5000, n)]

    item = words(14)
    texts = {i: " ".join(words(60)) for i in range(300)}
    kinds = {"toxic": set(range(0, 300, 5)), "copies": {301, 302}, "leaks": {303}}
    for i in kinds["toxic"]:
        texts[i] += " vile" + texts[i][:9]
    texts |= {301: texts[1], 302: texts[1] + " end", 303: " ".join([*words(20), *item, *words(20)]), 304: None, 305: ""}
    rows = [(i, x, "en", f"s{i % 3}" if i % 10 else None) for i, x in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string")
    docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in kinds["toxic"])) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return kinds


def test_every_stage_keeps_clean_documents_and_all_columns(spark, scratch_dir):
    kinds = write_tables(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    gone = set()
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        after = spark.read.parquet(f"{scratch_dir}/{name}")
        if name == "mixing":
            assert after.columns == [*columns, "training_position"] and after.count()
        else:
            assert after.columns == columns
            lost = {r.doc_id for r in docs.select("doc_id").subtract(after.select("doc_id")).collect()}
            # A null text and an empty one are copies of each other.
            assert lost == {"toxicity": kinds["toxic"], "near_duplicates": kinds["copies"] | {305}, "decontamination": kinds["leaks"]}[name]
            gone |= lost
        assert all(after.where(F.col(c) != F.concat(F.lit(c), F.col("doc_id"))).count() == 0 for c in CLASHING)
        docs = after
    listed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert listed and not {r.doc_id for r in listed} & gone


def test_the_pipeline_of_empty_tables(spark, scratch_dir):
    write_tables(spark, f"{scratch_dir}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch_dir}/full/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").collect() == []


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    labels = labels.union(spark.createDataFrame([(1, None), (2500, None), (2, 1)], labels.schema))
    every = {r.text: r.label for r in labelled_texts(docs, labels).collect()}
    assert len(every) == 2000 and every["text 1"] == every["text 2"] == 1 and every["text 4"] == 0
    some = labelled_texts(docs, labels, rows=500).collect()
    assert 400 < len(some) < 600 and all(every[r.text] == r.label for r in some)


def test_copies_of_labelled_texts_count_once(spark):
    pick = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in pick.integers(0, 3000, 80)) for _ in range(30)]
    rows = [(x, 0) for x in texts] + [(texts[3], 1)] * 50 + [(None, 0), ("", 0), ("two words", 0), ("two words", 1)]
    kept = sorted(map(tuple, without_copies(spark.createDataFrame(rows, "text string, label long")).collect()), key=str)
    # A null text and an empty one are one text.
    assert len(kept) == 32 and (texts[3], 1) in kept and (texts[4], 0) in kept and ("two words", 1) in kept
    near = [x + " one more" for x in texts]
    same = least_shingles(pa.array(texts)) == least_shingles(pa.array(near))
    assert same.mean() > 0.8 and len(set(least_shingles(pa.array([*texts, None, "", "a", "b"])).tolist())) == 33
