"""Expressions and sizes shared by the operators that use DataFrame functions alone."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, between words.
BLANKS = r"[\x20\x09-\x0D]+"
#: Rows that are sorted together in one window at most, about.
GROUP_ROWS = 250_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The words of a text between runs of ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def groups_for(n_rows: int) -> int:
    """How many groups to deal a key's rows into so that none grows with the table."""
    return max(64, math.ceil(n_rows / GROUP_ROWS))
