"""Strongly connected parts of the link graph, and how the rest of the graph hangs on the largest.

Rounds of joins settle the bulk of a graph: pages without links in or out are taken away, then
every page learns the least page that leads to it, and what leads back there with the same
answer is one component. What is left soon consists of long thin paths, which would need a
round a step. Once it fits a task, it is settled there in one go.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.session import run_folder

#: Links that one task settles on its own; a larger rest goes through further rounds.
REST_LINKS = 500_000


def _neighbours(pairs: Iterator[tuple[int, int]]) -> dict[int, list[int]]:
    out: defaultdict[int, list[int]] = defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    return out


def least_in_component(src: list[int], dst: list[int]) -> dict[int, int]:
    """For each page, the least one of those that it reaches and that reach it."""
    onward, back = _neighbours(zip(src, dst, strict=True)), _neighbours(zip(dst, src, strict=True))
    done, finished = set(), []
    for start in [*onward]:
        path = [] if start in done else [(start, iter(onward[start]))]
        done.add(start)
        while path:
            page, rest = path[-1]
            if (near := next((x for x in rest if x not in done), None)) is None:
                finished.append(page)
                path.pop()
            else:
                done.add(near)
                path.append((near, iter(onward.get(near, ()))))
    least: dict[int, int] = {}
    for start in reversed(finished):  # what leads to the page that finished last, and isn't placed yet, is its component
        members = [start] if start not in least else []
        least.setdefault(start, start)
        for page in members:
            for near in back.get(page, ()):
                if near not in least:
                    least[near] = start
                    members.append(near)
        if members:
            least |= dict.fromkeys(members, min(members))
    return least


def reached_from(src: list[int], dst: list[int], start: int) -> set[int]:
    """The pages that ``start`` leads to."""
    onward = _neighbours(zip(src, dst, strict=True))
    found, waiting = {start}, [start]
    while waiting:
        new = [x for x in onward.get(waiting.pop(), ()) if x not in found]
        found.update(new)
        waiting += new
    return found - {start}


class _Tables:
    """Numbered tables of one run in the shared folder, so that no plan grows with the rounds."""

    def __init__(self, like: DataFrame, name: str):
        self.spark, self.folder, self.n = like.sparkSession, run_folder(like.sparkSession, name), 0

    def save(self, table: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def add(self, table: DataFrame) -> DataFrame:
        """Save a part of the result and return that part."""
        self.n += 1
        path = f"{self.folder}/found/part={self.n}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def found(self, schema: str) -> DataFrame:
        none = self.spark.createDataFrame([], schema)
        self.add(none)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/found").select(none.columns)


def _in_one_task(links: DataFrame, settle: Callable[[list[int], list[int]], list[list[int]]], schema: str) -> DataFrame:
    """``settle(sources, destinations)`` over all links, whose number was checked before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for batch in batches:
            src += batch.column("src").to_pylist()
            dst += batch.column("dst").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in settle(src, dst)], names)

    names = [column.split()[0] for column in schema.split(", ")]
    return links.select("src", "dst").coalesce(1).mapInArrow(run, schema)


def strong_components(edges: DataFrame, rest_links: int = REST_LINKS) -> DataFrame:
    """``(page_id, component)`` for pages that some other page reaches and is reached from: the least such page.

    Pages alone in their component may be missing.
    """
    tables = _Tables(edges, "components")
    links = tables.save(edges.where("src != dst").select("src", "dst").distinct())
    schema = "page_id long, component long"
    while n_links := links.count():
        if n_links <= rest_links:
            def settle(src: list[int], dst: list[int]) -> list[list[int]]:
                found = least_in_component(src, dst)
                return [list(found), list(found.values())]

            tables.add(_in_one_task(links, settle, schema))
            break
        links = tables.save(
            links.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").join(
                links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi"
            ).select("src", "dst")
        )
        left = links.count()
        if left < 0.99 * n_links:
            continue
        # The least page that leads to each page; only pages that learned of a lesser one pass it on.
        ends = links.select(F.col("src").alias("page_id")).union(links.select("dst")).distinct()
        least = newest = tables.save(ends.withColumn("least", F.col("page_id")))
        while not newest.isEmpty():
            heard = links.join(newest.withColumnRenamed("page_id", "src"), "src").groupBy(
                F.col("dst").alias("page_id")
            ).agg(F.min("least").alias("heard"))
            both = tables.save(least.join(heard, "page_id", "left"))
            newest = both.where("heard < least").select("page_id", F.col("heard").alias("least"))
            least = both.select("page_id", F.least("least", "heard").alias("least"))
        least = tables.save(least)
        inner = links.join(least.toDF("src", "component"), "src").join(least.toDF("dst", "other"), "dst")
        inner = tables.save(inner.where("component = other").select("src", "dst", "component"))
        found = newest = tables.add(least.where("page_id = least").toDF("page_id", "component"))
        while not newest.isEmpty():
            before = inner.join(newest.select(F.col("page_id").alias("dst")), "dst")
            before = before.select(F.col("src").alias("page_id"), "component").distinct()
            newest = tables.add(before.join(found, "page_id", "left_anti"))
            found = tables.save(found.union(newest))
        gone = found.select("page_id")
        links = tables.save(
            inner.join(gone.withColumnRenamed("page_id", "src"), "src", "left_anti").join(
                gone.withColumnRenamed("page_id", "dst"), "dst", "left_anti"
            ).select("src", "dst")
        )
    return tables.found(schema)


def reachable(links: DataFrame, start: int, rest_links: int = REST_LINKS) -> DataFrame:
    """``(page_id)`` of all that ``start`` leads to over ``(src, dst)``, at any distance.

    After each round the pages found are merged into ``start``, so links among them vanish.
    """
    tables = _Tables(links, "reached")
    links = tables.save(links.select("src", "dst"))
    while n_links := links.count():
        if n_links <= rest_links:
            tables.add(_in_one_task(links, lambda src, dst: [list(reached_from(src, dst, start))], "page_id long"))
            break
        newest = tables.add(links.where(F.col("src") == start).select(F.col("dst").alias("page_id")).distinct())
        if newest.isEmpty():
            break
        onward = links.where(F.col("src") != start).join(newest.toDF("dst"), "dst", "left_anti")
        onward = onward.join(newest.select(F.col("page_id").alias("src"), F.lit(start).alias("merged")), "src", "left")
        links = tables.save(onward.select(F.coalesce("merged", "src").alias("src"), "dst").distinct())
    return tables.found("page_id long")


def bow_tie(edges: DataFrame, rest_links: int = REST_LINKS) -> DataFrame:
    """``(page_id, component, region)`` for every page with a link in or out, itself included.

    ``component`` is the least page of the strongly connected component. ``region`` is ``core``
    for the largest one (of equal ones, that with the least page), ``in`` for what leads there,
    ``out`` for what it leads to, and ``other``.
    """
    tables = _Tables(edges, "bow-tie")
    pages = edges.select(F.col("src").alias("page_id")).union(edges.select("dst")).distinct()
    placed = tables.save(pages.join(strong_components(edges, rest_links), "page_id", "left").select(
        "page_id", F.coalesce("component", "page_id").alias("component")
    ))
    largest = placed.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    if largest is None:
        return placed.withColumn("region", F.lit("other"))
    core = largest["component"]
    between = edges.where("src != dst").distinct().join(placed.toDF("src", "a"), "src").join(placed.toDF("dst", "b"), "dst")
    between = tables.save(between.where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    ahead = reachable(between, core, rest_links).select(F.col("page_id").alias("component"), F.lit("out").alias("region"))
    behind = reachable(between.toDF("dst", "src"), core, rest_links)
    behind = behind.select(F.col("page_id").alias("component"), F.lit("in").alias("region"))
    found = placed.join(ahead.union(behind), "component", "left")
    region = F.when(F.col("component") == core, "core").otherwise(F.coalesce("region", F.lit("other")))
    return found.select("page_id", "component", region.alias("region"))
