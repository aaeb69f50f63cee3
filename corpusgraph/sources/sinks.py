"""Writers for the text formats the jobs produce, and readers for tables they reuse.

Tab-separated tables are written unquoted with a header-less line per row. Each
output is globally sorted with a range-partitioned sort, so the part files of a
folder, read in name order, give the rows in order without a single-task stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

TERM_VALUE_TYPES = {"freq": LongType(), "tf": DoubleType(), "tfidf": DoubleType()}


def _text(col: str) -> Column:
    # Doubles print in their shortest round-trip form, so values read back exactly.
    return F.col(col).cast("string")


def write_tsv(df: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """Write ``columns`` as unquoted tab-separated lines, sorted by ``order``; tabs and line ends in texts are escaped."""
    fields = [_escaped(F.col(c)) if df.schema[c].dataType == StringType() else _text(c) for c in columns]
    line = F.concat_ws("\t", *fields).alias("value")
    df.orderBy(*order).select(line).write.mode("overwrite").text(path)


# Characters that would break a line or field, and what is written for them. The
# backslash comes first in writing and last in reading.
ESCAPES = {"\\": "\\s", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escaped(col: Column) -> Column:
    for plain, code in ESCAPES.items():
        col = F.replace(col, F.lit(plain), F.lit(code))
    return col


def _unescaped(col: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        col = F.replace(col, F.lit(code), F.lit(plain))
    return col


def write_term_table(table: DataFrame, path: str, value: str, is_sorted: bool = False) -> None:
    """Save ``(doc_id, term, <value>)`` as TSV lines ordered by document, then term.

    ``is_sorted`` says that the rows already come in that order.
    """
    if not is_sorted:
        table = table.orderBy("doc_id", "term")
    fields = [_escaped(F.col("doc_id")), _escaped(F.col("term")), _text(value)]
    table.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)


def read_term_table(spark: SparkSession, path: str, value: str = "tfidf") -> DataFrame:
    """Read a saved term table back as ``(doc_id string, term string, <value>)``.

    Every field comes back exactly as written: there are no quotes or null markers,
    an empty field is an empty string, and a value that is no number raises an error.
    """
    fields = F.split("value", "\t", -1)
    return spark.read.text(path).select(
        _unescaped(fields[0]).alias("doc_id"),
        _unescaped(fields[1]).alias("term"),
        fields[2].cast(TERM_VALUE_TYPES[value]).alias(value),
    )


def write_profile(profile: DataFrame, path: str, attribute: str) -> None:
    """Write an n-gram profile as ``ngram TAB attribute TAB occurrences TAB volumes`` lines."""
    write_tsv(profile, path, ["ngram", attribute, "occurrences", "volumes"], ["ngram", attribute])


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved profile back as ``(ngram, attribute, occurrences, volumes)``, every text as it was."""
    fields = F.split("value", "\t", -1)
    return spark.read.text(path).select(
        _unescaped(fields[0]).alias("ngram"), _unescaped(fields[1]).alias("attribute"),
        fields[2].cast("long").alias("occurrences"), fields[3].cast("long").alias("volumes"),
    )


def write_ranking(ranked: DataFrame, path: str) -> None:
    """Write one text file of ``(page_id,title,rank)`` lines, best first.

    Only for bounded (top-k) rankings: the rows are brought into one partition.
    Commas in titles are written as they are.
    """
    ranked.coalesce(1).orderBy("place").select(_ranking_line()).write.mode("overwrite").text(path)


def write_full_ranking(ranked: DataFrame, path: str) -> None:
    """Write all ``(page_id,title,rank)`` lines, best first from file to file by name."""
    ranked.orderBy("place").select(_ranking_line()).write.text(path)


def _ranking_line() -> Column:
    fields = [F.col("page_id").cast("string"), F.lit(","), F.col("title"), F.lit(","), F.col("rank").cast("string")]
    return F.concat(F.lit("("), *fields, F.lit(")")).alias("value")


def write_summaries(summary: DataFrame, path: str) -> None:
    """One sentence per line: documents ascending, inside a document ascending score, then pos."""
    summary.orderBy("doc_id", F.round("score", 9), "pos").select("sentence").write.mode("overwrite").text(path)
