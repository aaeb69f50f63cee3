"""Benchmark passages inside documents, found by winnowed fingerprints.

Every run of ``GRAM`` words is hashed, and of each ``window - GRAM + 1`` hashes in a row the
least is kept. A document and an item that share a window of words keep the same hash of it,
so no shared window is missed. Kept hashes of both sides are joined, and each meeting is
extended word by word over the item's words around it, which confirms the exact windows.

Items shorter than a window count as one window; all runs of their length are hashed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusgraph.llm.sizing import let

GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither digits nor lower-case letters, between words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same with upper-case letters inside words.
CASED_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of item fingerprints sent to every task at once; more are joined in further passes.
BROADCAST_BYTES = 32 << 20


def plain_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A to Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS), "")


def _loose_words(text: Column) -> Column:
    """Words in lower case throughout, which is faster; equal plain words are equal here too.

    What a capital sigma becomes depends on the characters after the word, so both small forms are made one.
    """
    lower = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))
    return F.array_remove(F.split(lower, GAPS), "")


def _hashes(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.xxhash64(F.slice(words, i, length))
    )
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def _winnowed(words: Column, window: int) -> Column:
    """The distinct least hashes of every window of words."""
    span = window - GRAM + 1
    kept = let(
        _hashes(words, GRAM),
        lambda all_: F.transform(
            F.sequence(F.lit(1), F.size(all_) - (span - 1)), lambda i: F.array_min(F.slice(all_, i, span))
        ),
    )
    return F.when(F.size(words) >= window, F.array_distinct(kept)).otherwise(F.array().cast("array<bigint>"))


def item_fingerprints(items: DataFrame, window: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(print, gram, length, item, before, around)`` for each fingerprint of each item.

    ``around`` holds the words of all windows that contain the fingerprint's ``gram`` words,
    ``before`` how many of them precede it.
    """
    words = items.select(
        F.col(key).alias("item"), plain_words(F.col(text)).alias("words"), _loose_words(F.col(text)).alias("loose")
    ).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    gram = F.when(length < window, length).otherwise(GRAM)
    own = let(F.col("loose"), lambda w: _winnowed(w, window))
    kept = words.withColumns({"length": length, "gram": gram, "kept": own})
    at = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("gram") + 1)).alias("at")
    placed = kept.select("*", at).withColumn("print", F.xxhash64(F.slice("loose", F.col("at"), F.col("gram"))))
    placed = placed.where((F.col("length") < window) | F.array_contains("kept", F.col("print")))
    first = F.greatest(F.lit(1), F.col("at") + F.col("gram") - F.col("length"))
    around = F.slice("words", first, F.col("at") + F.col("length") - first)
    return placed.select("print", "gram", "length", "item", (F.col("at") - first).alias("before"), around.alias("around"))


def _hit_words(words: Column, loose: Column, found: Column) -> Column:
    """Numbers of the document's words in windows that the item has around this fingerprint."""
    starts = F.filter(
        F.sequence(F.lit(1), F.size(words) - found["gram"] + 1),
        lambda i: F.xxhash64(F.slice(loose, i, found["gram"])) == found["print"],
    )

    def extend(start: Column) -> Column:
        first = start - found["before"]
        same = F.transform(
            found["around"],
            lambda w, i: F.when((first + i >= 1) & F.get(words, first + i - 1).eqNullSafe(w), "1").otherwise("0"),
        )
        whole = let(F.array_join(same, ""), lambda marks: F.filter(
            F.sequence(F.lit(0), F.size(found["around"]) - found["length"]),
            lambda i: F.instr(F.substr(marks, i + 1, found["length"]), "0") == 0,
        ))
        return F.flatten(F.transform(whole, lambda i: F.sequence(first + i, first + i + found["length"] - 1)))

    return F.array_distinct(F.flatten(F.transform(starts, extend)))


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``, the sorted ids of the items found.

    A word is hit if it lies in any occurrence of ``window`` consecutive words of an item.
    Null and empty texts have no words and match nothing; items without words are ignored,
    as are items without id in ``items``. Repeated rows of either table change no other
    row's result, and either table may be empty. Columns of ``docs`` with these three names
    are replaced.
    """
    prints = item_fingerprints(items, window, item_key, item_text)
    sizes = F.sum(F.octet_length(F.array_join("around", " ")) + 64)
    seen = prints.agg(sizes.alias("bytes"), F.collect_set(F.when(F.col("length") < window, F.col("length"))).alias("short")).first()
    passes = max(1, math.ceil((seen.bytes or 0) / BROADCAST_BYTES))

    # Equal texts have one result, which goes by the text's digest.
    def prints_of(words: Column) -> Column:
        return F.concat(_winnowed(words, window), *[_hashes(words, n) for n in sorted(seen.short)])

    # Only digests and hashes meet the items. The outer form keeps the optimiser from computing
    # the fingerprints once more as a filter.
    own = docs.select(F.md5(text).alias("digest"), F.explode_outer(let(_loose_words(F.col(text)), prints_of)).alias("print"))
    found = None
    for n in range(passes):
        met = own.join(F.broadcast(prints.where(F.pmod("print", F.lit(passes)) == n)), "print")
        found = met if found is None else found.union(met)
    # Equal texts have one entry, with at most the fingerprints that the text holds.
    found = found.groupBy("digest").agg(F.collect_set(F.struct(*prints.columns)).alias("_met")).withColumnRenamed("digest", "_found")

    def extended(words: Column) -> Column:
        hits = F.transform("_met", lambda m: F.struct(
            m["item"].alias("item"), _hit_words(words["plain"], words["loose"], m).alias("hits")
        ))
        return F.filter(hits, lambda hit: F.size(hit["hits"]) > 0)

    rows = docs.drop("n_words", "n_hit", "items").join(found, F.md5(text) == F.col("_found"), "left")
    both = F.struct(plain_words(F.col(text)).alias("plain"), _loose_words(F.col(text)).alias("loose"))
    rows = rows.withColumn("_hits", F.when(F.col("_met").isNotNull(), let(both, extended)))
    n_words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), CASED_GAPS), ""))
    n_hit = F.size(F.array_distinct(F.flatten(F.col("_hits.hits"))))
    items_found = F.array_sort(F.array_distinct(F.array_compact(F.col("_hits.item"))))
    none = F.array().cast(f"array<{prints.schema['item'].dataType.simpleString()}>")
    return rows.withColumns({
        "n_words": n_words.cast("long"), "n_hit": F.coalesce(n_hit, F.lit(0)).cast("long"),
        "items": F.coalesce(items_found, none),
    }).drop("_found", "_met", "_hits")
