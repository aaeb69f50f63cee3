"""A training curriculum that mixes sources to target weights changing over time.

Each source has a weight and a ramp: at time ``t`` from 0 to 1 its documents are wanted at
the rate ``weight * (1 + ramp * (2 * t - 1))``. Integrated over time the rate is the weight,
which fixes the source's share of all words. Its documents, in a random but repeatable
order, follow each other along the source's demand, starting over when all are used; the
time at which the integrated demand reaches a document is its training position. Sorting
by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusgraph.llm.sizing import groups_for
from corpusgraph.operators.pagerank import global_place


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``(source, source_size, target, ramp)`` from ``(source, source_size)``.

    Targets are ``level * weight``, stopped at ``repeats`` times the source's size; the
    level makes them sum to ``share`` of all sizes. Sources sorted by how soon they stop
    show which level holds. One row a source is sorted here, never a document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    values = [F.array(*[F.lit(float(x)) for x in xs]) for xs in (weights, ramps)]
    ranked = sizes.withColumn("turn", turn).select(
        "source", "source_size", (F.col("source_size") * F.lit(float(repeats))).alias("cap"),
        *[F.get(v, (F.col("turn") % len(xs)).cast("int")).alias(n) for v, xs, n in zip(values, (weights, ramps), ("weight", "ramp"), strict=True)],
    ).withColumn("stop", F.col("cap") / F.col("weight"))
    soonest = Window.orderBy("stop", F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    going = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = ranked.withColumn("level", (wanted - stopped) / going)
    holds = F.when(F.col("level") <= F.col("stop"), F.struct("stop", "level"))
    level = F.min(holds).over(everything)["level"]
    target = F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap"))
    return levels.withColumn("target", target).select("source", "source_size", "target", "ramp")


def _when_reached(part: Column, ramp: Column) -> Column:
    """The time by which a source has met this part of its demand: the rate's integral, inverted."""
    rest = 1 - ramp
    return F.coalesce(F.try_divide(2 * part, rest + F.sqrt(rest * rest + 4 * ramp * part)), F.lit(0.0))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], ramps: Sequence[float] = (0.0,), share: float = 1.0,
    repeats: int = 2, key: str = "doc_id", source: str = "source", size: str = "size",
) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``turns``.

    Weights and ramps (between -1 and 1) go to the sources by name in turn, a null source
    last. ``taken`` is how much of the document the mix takes, repeats counted. ``turns``
    has an entry ``(position, words)`` for each time the document is used; where a target
    ends inside a document, that turn takes its first words only. The taken amounts of a
    source so add up to its target, rounded.

    The table may be empty; a null size counts as 0, and rows equal in key and size may
    change places. Columns of ``docs`` with these four names are replaced.
    """
    amount = F.coalesce(F.col(size).cast("long"), F.lit(0))
    spread = F.lit(groups_for(docs.count()))
    order = F.xxhash64(F.col(key), F.col(size))
    rows = docs.drop("source_size", "target", "taken", "turns").withColumns(
        {"_source": F.col(source), "_size": amount, "_order": order, "_group": F.pmod(order, spread)}
    )
    # A source may hold most documents: its groups are summed first, and each is put in order apart.
    groups = rows.groupBy("_source", "_group").agg(F.sum("_size").alias("_sum"))
    sizes = groups.groupBy(F.col("_source").alias("source")).agg(F.sum("_sum").alias("source_size"))
    before = Window.unboundedPreceding, -1
    ahead = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_group").rowsBetween(*before))
    targets = source_targets(sizes, weights, ramps, share, repeats).withColumnRenamed("source", "_named")
    groups = groups.withColumn("_ahead", F.coalesce(ahead, F.lit(0))).join(
        targets, F.col("_source").eqNullSafe(F.col("_named"))
    ).select(
        F.col("_source").alias("_of"), F.col("_group").alias("_in"), "_ahead", "source_size", "target", "ramp"
    )
    own = Window.partitionBy("_source", "_group").orderBy("_order", key).rowsBetween(*before)
    placed = rows.join(
        groups, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_group") == F.col("_in"))
    ).withColumn("_start", F.col("_ahead") + F.coalesce(F.sum("_size").over(own), F.lit(0)))

    end = F.round("target").cast("long")
    turns = []
    for n in range(repeats):
        start = F.col("_start") + n * F.col("source_size")
        words = F.greatest(F.least(end - start, F.col("_size")), F.lit(0))
        position = _when_reached(F.least(F.coalesce(F.try_divide(start, end), F.lit(0.0)), F.lit(1.0)), F.col("ramp"))
        used = (start < end) | ((F.col("_size") == 0) & (start <= end) & F.lit(n == 0))
        turns.append(F.when(used, F.struct(position.alias("position"), words.alias("words"))))
    placed = placed.withColumn("turns", F.array_compact(F.array(*turns)))
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda total, turn: total + turn["words"])
    return placed.withColumn("taken", taken).select(
        *[c for c in docs.columns if c not in ("source_size", "target", "taken", "turns")],
        "source_size", "target", "taken", "turns",
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each turn of a document, with ``position`` and ``words``, sorted by position."""
    turns = mixed.select(*[c for c in mixed.columns if c not in ("turns", "position", "words")], F.inline("turns"))
    return turns.repartitionByRange("position").sortWithinPartitions("position")


def placed_turns(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``mixed`` with the ``place`` of each turn in the training order, counted from 1.

    All turns are sorted by position, ties by ``key``, then gathered again by document. ``taken``
    sums the words of a document's turns. Documents without a turn, and repeated rows, stay.
    """
    # Rows are numbered before their turns are unfolded, so that repeated rows stay apart.
    rows = mixed.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[F.col(f"`{c}`") for c in mixed.columns]).alias("_doc"))
    turns = rows.select("_row", "_doc", F.inline_outer("_doc.turns"))
    order = [F.col("position").asc_nulls_last(), F.col(f"_doc.`{key}`"), F.col("words"), F.xxhash64("_doc")]
    turn = F.when(F.col("position").isNotNull(), F.struct("place", "position", "words"))
    found = global_place(turns, order).groupBy("_row").agg(
        F.first("_doc").alias("_doc"), F.array_sort(F.collect_list(turn)).alias("_turns"),
        F.coalesce(F.sum("words"), F.lit(0)).alias("_taken"),
    )
    new = {"turns": F.col("_turns"), "taken": F.col("_taken")}
    return found.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in mixed.columns])
