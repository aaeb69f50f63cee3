"""Years in which a word was in fashion, by a two-state automaton over the release years.

Every year of a word is either calm, at the word's share ``p`` of all tokens, or a burst,
at twice that share. Entering a burst costs ``ln(years)``, so that only lasting or strong
deviations pay. The cheapest sequence of states is found exactly: going forward it is
enough to know how much dearer it is to stand in a burst than in a calm year, and one pass
back over these differences reads off the states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.functions.text import book_tokens


def yearly_counts(books: DataFrame) -> DataFrame:
    """``(year, word, r)``: occurrences of each word in the books of each four-digit year."""
    dated = books.where(F.col("year").rlike(r"\A[0-9]{4}\z"))
    words = dated.select(F.col("year").cast("int").alias("year"), F.explode(book_tokens("body")).alias("word"))
    return words.groupBy("year", "word").agg(F.count("*").alias("r"))


def _extra_costs(years: Column, counts: Column, share: Column) -> Column:
    """For each year, what a burst costs more than a calm year, the entry left out."""
    miss = F.log(1 - share) - F.log(1 - 2 * share)

    def extra(year: Column) -> Column:
        r = F.coalesce(F.try_element_at(counts, year["year"]), F.lit(0))
        return F.struct(
            year["year"].alias("year"), r.alias("r"), ((year["d"] - r) * miss - r * F.log(F.lit(2.0))).alias("extra")
        )

    return F.transform(years, extra)


def _differences(costs: Column, entry: Column) -> Column:
    """After each year: the cheapest way to stand in a burst minus the cheapest way to be calm."""
    start = F.struct(entry.alias("last"), F.array().cast("array<double>").alias("all"))

    def step(state: Column, cost: Column) -> Column:
        now = F.greatest(F.lit(0.0), F.least(entry, state["last"])) + cost["extra"]
        return F.struct(now.alias("last"), F.array_append(state["all"], now).alias("all"))

    return F.aggregate(costs, start, step, lambda state: state["all"])


def _states(differences: Column, entry: Column) -> Column:
    """For each year, whether it is a burst in the cheapest sequence."""
    start = F.struct(F.lit(False).alias("last"), F.array().cast("array<boolean>").alias("all"))

    def step(state: Column, difference: Column) -> Column:
        # Before a burst year, staying in the burst competes with entering it anew.
        now = (difference < 0) | (state["last"] & (difference <= entry))
        return F.struct(now.alias("last"), F.array_append(state["all"], now).alias("all"))

    return F.reverse(F.aggregate(F.reverse(differences), start, step, lambda state: state["all"]))


def word_bursts(books: DataFrame) -> DataFrame:
    """``(word, first_year, last_year, occurrences, weight)``: one row per word and run of burst years.

    ``weight`` is what the run's years would cost more if calm. Words that make up half of all
    tokens or more have no row. A word's row holds one entry per release year, 10,000 at most.
    """
    counts = yearly_counts(books)
    totals = counts.groupBy("year").agg(F.sum("r").alias("d"))
    years = totals.agg(F.array_sort(F.collect_list(F.struct("year", "d")))).scalar()
    words = counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "r"))).alias("counts"), F.sum("r").alias("n")
    )
    share = F.col("n") / F.aggregate("years", F.lit(0).cast("long"), lambda s, y: s + y["d"])
    priced = (
        words.withColumn("years", years)
        .withColumn("share", share)
        .where(F.col("share") < 0.5)
        .withColumn("entry", F.log(F.size("years").cast("double")))
        .withColumn("costs", _extra_costs(F.col("years"), F.col("counts"), F.col("share")))
        .withColumn("differences", _differences(F.col("costs"), F.col("entry")))
        # Without one negative difference every year is calm.
        .where(F.exists("differences", lambda x: x < 0))
        .withColumn("states", _states(F.col("differences"), F.col("entry")))
    )
    marked = priced.select("word", F.posexplode(F.arrays_zip("costs", "states")).alias("pos", "at")).where("at.states")
    run = F.col("pos") - F.row_number().over(Window.partitionBy("word").orderBy("pos"))
    return (
        marked.select("word", run.alias("run"), "at.costs.*")
        .groupBy("word", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("r").alias("occurrences"),
            (-F.sum("extra")).alias("weight"),
        )
        .drop("run")
    )
