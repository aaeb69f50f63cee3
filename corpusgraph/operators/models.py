"""Models over the corpora, trained on the cluster.

* ``article_clusters``: documents grouped by the cosine similarity of their TF-IDF
  vectors, which stay packed in blocks of documents.
* ``article_topics``: latent topics from term counts with online LDA; each
  document gets its topic mixture.
* ``book_year_estimate``: a linear regression from a book's unigram shares to its
  release year, trained on books with a four-digit year and applied to the rest.
* ``book_year_by_wording``: the year whose training books make a book's words likeliest.

Feature vectors are built by MLlib transformers inside the executors; the
vocabulary of the topic model is the only table the driver holds. Every term counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.functions.text import article_tokens, book_tokens
from corpusgraph.session import checkpoint_root, shuffle_partitions

SEED = 17
#: Entries of document vectors that a task holds at once, and fewer than are worth a task.
ENTRIES_A_BLOCK, LEAST_ENTRIES = 4_000_000, 100_000
PACKED = ["block", "docs", "terms", "doc_at", "term_at", "x"]


def term_space(docs: DataFrame) -> int:
    """Size of the hashed term space: some eight places for each distinct term of ``docs``."""
    distinct = docs.select(F.explode("terms").alias("term")).agg(F.approx_count_distinct("term")).first()[0]
    return min(1 << 30, 1 << max(10, (8 * distinct).bit_length()))


def document_terms(articles: DataFrame) -> DataFrame:
    """``(doc_id, terms)``: all terms of a document's lines, in no particular order."""
    per_line = articles.select("doc_id", article_tokens("text").alias("t"))
    return per_line.groupBy("doc_id").agg(F.flatten(F.collect_list("t")).alias("terms")).where(
        F.size("terms") > 0
    )


def _packed_documents(vectors: DataFrame, partitions: int) -> DataFrame:
    """``(block, docs, terms, doc_at, term_at, x)``: the vectors in blocks of whole documents.

    An entry of a block is three numbers: the places of its document and its term, and ``x``.
    """
    entries = vectors.count()
    blocks = max(1, min(partitions, entries // LEAST_ENTRIES), -(-entries // ENTRIES_A_BLOCK))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        docs, terms = (rows[c].combine_chunks().dictionary_encode() for c in ("doc_id", "term"))
        names = [pa.ListArray.from_arrays([0, len(c.dictionary)], c.dictionary) for c in (docs, terms)]
        numbers = [c.indices.to_numpy().astype(np.int32) for c in (docs, terms)]
        arrays = [pa.array([a.tobytes()], pa.binary()) for a in (*numbers, rows["x"].to_numpy())]
        return pa.Table.from_arrays([pa.array([key[0].as_py()], pa.int32()), *names, *arrays], PACKED)

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    doc, term = (vectors.schema[c].dataType.simpleString() for c in ("doc_id", "term"))
    schema = f"block int, docs array<{doc}>, terms array<{term}>, doc_at binary, term_at binary, x binary"
    packed = vectors.select(block, "doc_id", "term", "x").groupBy("block").applyInArrow(pack, schema)
    return packed.repartition(partitions, "block").persist(StorageLevel.MEMORY_AND_DISK)


def _assigned(packed: pa.Table, centres: pa.Table, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of each document in a block, its dot product, and the sums ``(term, centre)``."""
    doc_at, term_at, x = (
        np.frombuffer(packed[c][0].as_buffer(), t) for c, t in (("doc_at", np.int32), ("term_at", np.int32), ("x", float))
    )
    n_docs, n_terms, k = len(packed["docs"][0]), len(packed["terms"][0]), len(names)
    at = centres["at"].to_numpy()
    dots = np.zeros((n_docs, k))
    for i, name in enumerate(names):
        values = np.zeros(n_terms)
        values[at] = centres[name].to_numpy()
        dots[:, i] = np.bincount(doc_at, x * values[term_at], n_docs)
    nearest = np.argmax(np.round(dots, 12), axis=1)  # the first of equal ones
    sums = np.bincount(term_at.astype(np.int64) * k + nearest[doc_at], x, n_terms * k).reshape(n_terms, k)
    return nearest, dots[np.arange(n_docs), nearest], sums


def article_clusters(weights: DataFrame, k: int = 8, rounds: int = 20) -> DataFrame:
    """``(doc_id, cluster, similarity)``: spherical k-means over TF-IDF vectors of length 1.

    The first centres are the ``k`` lowest doc_ids. Each round gives every document to the
    centre with the highest dot product (12 decimals; ties to the lowest number), then
    makes each centre the sum of its documents, scaled to length 1; an empty centre stays.
    ``similarity`` is the dot product in the last round. Documents whose weights are all
    zero are left out.

    The vectors are packed once into blocks of documents and stay where they are. A centre is
    a column of one table keyed by term; a round sends a block the rows of its distinct terms
    and gets sums for them back. Only ``k`` lengths come to the driver.
    """
    spark = weights.sparkSession
    checkpoint_root(spark)
    used = weights.where(F.col("tfidf") != 0)
    lengths = used.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    vectors = used.join(lengths, "doc_id").select("doc_id", "term", (F.col("tfidf") / F.col("length")).alias("x"))
    vectors = vectors.checkpoint()
    first = vectors.select("doc_id").distinct().orderBy("doc_id").limit(k)
    # At most k rows are numbered, and broadcast.
    chosen = first.withColumn("cluster", F.row_number().over(Window.orderBy("doc_id")))
    names = [f"c{i}" for i in range(1, chosen.count() + 1)]
    if not names:
        return vectors.select("doc_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("similarity"))

    packed = _packed_documents(vectors, shuffle_partitions(spark))
    places = packed.select("block", F.posexplode("terms").alias("at", "term")).persist(StorageLevel.MEMORY_AND_DISK)
    doc, term = (vectors.schema[c].dataType.simpleString() for c in ("doc_id", "term"))
    columns = ", ".join(f"{c} double" for c in names)

    def new_sums(key: tuple, centres: pa.Table, packed: pa.Table) -> pa.Table:
        sums = _assigned(packed, centres, names)[2]
        return pa.Table.from_arrays([packed["terms"][0].values, *map(pa.array, sums.T)], ["term", *names])

    def placed(key: tuple, centres: pa.Table, packed: pa.Table) -> pa.Table:
        nearest, dots, _ = _assigned(packed, centres, names)
        cluster = pa.array((nearest + 1).astype(np.int32))
        return pa.Table.from_arrays([packed["docs"][0].values, cluster, pa.array(dots)], ["doc_id", "cluster", "similarity"])

    own = [F.sum(F.when(F.col("cluster") == i, F.col("x")).otherwise(0.0)).alias(c) for i, c in enumerate(names, 1)]
    centres = vectors.join(F.broadcast(chosen), "doc_id").groupBy("term").agg(*own).checkpoint()
    for r in range(1, rounds + 1):
        # Both sides stem from the packed documents; a new name for the key tells them apart.
        met = places.join(centres, "term").select(F.col("block").alias("block"), "at", *names)
        both = met.groupBy("block").cogroup(packed.groupBy("block"))
        if r == rounds:
            found = both.applyInArrow(placed, f"doc_id {doc}, cluster int, similarity double").checkpoint()
            places.unpersist()
            packed.unpersist()
            return found
        sums = both.applyInArrow(new_sums, f"term {term}, {columns}")
        new = sums.groupBy("term").agg(*[F.sum(c).alias(c) for c in names]).checkpoint()
        size = new.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in names]).first()
        filled, empty = [c for c in names if size[c]], [c for c in names if not size[c]]
        scaled = new.select("term", *[(F.col(c) / size[c]).alias(c) for c in filled])
        if empty:
            scaled = scaled.join(centres.select("term", *empty), "term", "full_outer").fillna(0.0, names).checkpoint()
        centres = scaled


def article_topics(articles: DataFrame, k: int = 10, max_iter: int = 20) -> DataFrame:
    """``(doc_id, topic, weight)``: each document's mixture over ``k`` learned topics."""
    docs = document_terms(articles)
    cv = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=2**31 - 1, minDF=1).fit(docs)
    counts = cv.transform(docs)
    cached = counts.select("doc_id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=k, maxIter=max_iter, seed=SEED, optimizer="online").fit(cached)
    cached.unpersist()
    mix = model.transform(counts).select("doc_id", vector_to_array("topicDistribution").alias("mix"))
    return mix.select("doc_id", F.posexplode("mix").alias("topic", "weight")).select(
        "doc_id", F.col("topic").cast("int"), "weight"
    )


def book_year_estimate(books: DataFrame) -> DataFrame:
    """``(book_id, year, estimated_year)`` for books without a four-digit year.

    Features are a book's unigram counts hashed into a fixed space and scaled to
    shares of its tokens; the model is an L2-regularised linear regression fitted
    on the dated books.
    """
    toks = books.select("book_id", "year", book_tokens("body").alias("terms")).where(F.size("terms") > 0)
    tf = HashingTF(inputCol="terms", outputCol="raw", numFeatures=term_space(toks)).transform(toks)
    feats = Normalizer(inputCol="raw", outputCol="features", p=1.0).transform(tf)
    dated = feats.where(F.col("year").rlike(r"^[0-9]{4}$")).withColumn("label", F.col("year").cast("double"))
    undated = feats.where(~F.col("year").rlike(r"^[0-9]{4}$"))
    model = LinearRegression(regParam=0.1, elasticNetParam=0.0, maxIter=50).fit(dated)
    return model.transform(undated).select(
        "book_id", "year", F.round("prediction").cast("int").alias("estimated_year")
    )


def split_by_date(books: DataFrame) -> DataFrame:
    """Add ``split``: ``undated`` without a four-digit year, else ``held_out`` or ``train``.

    Held out are the books last modified on days 1 to 6 of a month (UTC).
    """
    days = F.floor(F.unix_micros("modified_at") / F.lit(86_400_000_000)).cast("int")
    day = F.dayofmonth(F.date_add(F.lit("1970-01-01").cast("date"), days))
    split = F.when(~F.col("year").rlike(r"\A[0-9]{4}\z"), "undated").when(day <= 6, "held_out")
    return books.withColumn("split", split.otherwise("train"))


def book_year_by_wording(books: DataFrame, smoothing: float = 20_000.0) -> DataFrame:
    """``(book_id, split, year, estimate)`` of held-out and undated books.

    A multinomial model: word ``w`` has probability ``(c(w, y) + smoothing * p(w)) / (T(y) +
    smoothing)`` in year ``y``, with its count there, its share of all training words and the
    year's words. The estimate is the year that makes the book's known words likeliest, the
    earliest of equals. Books without a known word are left out.

    Only years in which a word occurs are joined to it: elsewhere its term is the same for
    every year and cancels out.
    """
    checkpoint_root(books.sparkSession)
    words = split_by_date(books).select("book_id", "split", "year", F.explode(book_tokens("body")).alias("word"))
    counts = words.groupBy("book_id", "split", "year", "word").agg(F.count("*").alias("n")).checkpoint()
    train = counts.where(F.col("split") == "train").groupBy(F.col("year").cast("int").alias("y"), "word")
    train = train.agg(F.sum("n").cast("double").alias("c"))
    total = train.agg(F.sum("c")).scalar()
    share = train.groupBy("word").agg((F.sum("c") / total).alias("p"))
    gains = train.join(share, "word").select(
        "word", "y", F.log1p(F.col("c") / (F.lit(smoothing) * F.col("p"))).alias("gain")
    )
    known = counts.where(F.col("split") != "train").join(share.select("word"), "word", "left_semi")
    won = known.join(gains, "word").groupBy("book_id", "y").agg(F.sum(F.col("n") * F.col("gain")).alias("won"))
    # Years have four digits, so this list has at most 10,000 entries.
    per_year = train.groupBy("y").agg(F.log(F.sum("c") + F.lit(smoothing)).alias("cost"))
    years = per_year.agg(F.collect_list(F.struct("y", "cost"))).scalar()
    sizes = known.groupBy("book_id", "split", "year").agg(F.sum("n").alias("size"))
    options = sizes.select("*", F.explode(years).alias("o")).select("*", "o.y", "o.cost").drop("o")
    score = F.round(F.coalesce("won", F.lit(0.0)) - F.col("size") * F.col("cost"), 6)
    best = options.join(won, ["book_id", "y"], "left").groupBy("book_id", "split", "year").agg(
        F.max(F.struct(score.alias("score"), (-F.col("y")).alias("y"))).alias("best")
    )
    dated = F.when(F.col("split") == "held_out", F.col("year").try_cast("int"))
    return best.select("book_id", "split", dated.alias("year"), (-F.col("best.y")).alias("estimate"))


def year_errors(books: DataFrame, estimates: DataFrame) -> DataFrame:
    """One row ``(model_error, median_error)``: mean absolute error over held-out books.

    ``median_error`` is that of always guessing the median year of the training books.
    """
    train = split_by_date(books).where(F.col("split") == "train")
    median = train.agg(F.median(F.col("year").try_cast("int"))).scalar()
    held_out = estimates.where(F.col("split") == "held_out")
    return held_out.agg(
        F.avg(F.abs(F.col("estimate") - F.col("year"))).alias("model_error"),
        F.avg(F.abs(median - F.col("year"))).alias("median_error"),
    )
