"""Link dump lines: ``src: d1 d2 ...`` with page ids in decimal.

A line is usable when it contains ``: `` and the text before the first ``: `` is
a decimal integer. The rest is split on runs of spaces; tokens made only of
digits are destinations, other tokens are dropped. Repeated destinations and
self-links are kept as separate edges. Copies of a delivered line share
``(source_file, line_no)`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_KEY = ["source_file", "line_no"]


def read_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Link dump files as lines ``(source_file, line_no, value)``, numbered from 1 per file."""
    from corpusgraph.sources.lines import numbered_lines

    return numbered_lines(spark, path).select(
        F.col("file_path").alias("source_file"), "line_no", "value"
    )


def _parts() -> tuple[Column, Column, Column]:
    value = F.col("value")
    at = F.instr(value, ": ")
    head = F.expr("substr(value, 1, instr(value, ': ') - 1)")
    rest = F.expr("substr(value, instr(value, ': ') + 2)")
    return at, head, rest


def line_source() -> Column:
    """The source page of a line, null when the line is unusable."""
    at, head, _ = _parts()
    return F.when((at > 0) & head.rlike(r"\A[0-9]+\z"), head.try_cast("bigint"))


def line_destinations() -> Column:
    """All destinations of a line in an array, repeats kept."""
    tokens = F.filter(F.split(_parts()[2], " +", -1), lambda token: token.rlike(r"\A[0-9]+\z"))
    return F.array_compact(F.transform(tokens, lambda token: token.try_cast("bigint")))


def parsed_link_lines(link_lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every distinct line with ``src`` (null when unusable), the text after ``: `` and
    ``has_dst``, whether that text holds at least one digit-only token."""
    extra = extra or []
    # Copies of a line are equal in every column, so a distinct over the selected
    # columns keeps one of each; it plans as a hash aggregate on all of them.
    lines = link_lines.select(*_LINE_KEY, "value", *extra).distinct()
    rest = _parts()[2]
    has_dst = rest.rlike(r"(\A| )[0-9]+( |\z)")
    return lines.select(
        *_LINE_KEY, "value", *extra, line_source().alias("src"), rest.alias("rest"), has_dst.alias("has_dst")
    )


def load_links(link_lines: DataFrame, keep_line: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Directed edges ``(src, dst)`` (plus the line key and ``extra`` when ``keep_line``)."""
    parsed = parsed_link_lines(link_lines, extra)
    cols = [*_LINE_KEY, *(extra or [])] if keep_line else []
    tokens = parsed.where(F.col("src").isNotNull() & F.col("has_dst")).select(
        *cols, "src", F.explode(F.split("rest", " +", -1)).alias("token")
    )
    return tokens.where(F.col("token").rlike(r"\A[0-9]+\z")).select(
        *cols, "src", F.col("token").try_cast("bigint").alias("dst")
    ).where(F.col("dst").isNotNull())


def quarantined_links(link_lines: DataFrame) -> DataFrame:
    """Lines that give no edge, with a reason: ``(source_file, line_no, value, reason)``."""
    parsed = parsed_link_lines(link_lines)
    at, head, _ = _parts()
    reason = (
        F.when(at == 0, F.lit("no ': ' separator"))
        .when(F.col("src").isNull(), F.lit("source is not a decimal integer"))
        .otherwise(F.lit("no destination"))
    )
    usable = F.col("src").isNotNull() & F.col("has_dst")
    return parsed.where(~usable).select(*_LINE_KEY, "value", reason.alias("reason"))
