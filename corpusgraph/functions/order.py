"""Ordering helpers for floating-point scores.

Sums of doubles depend on the order Spark adds them in, so scores that are
mathematically equal can differ in the last bits. Rankings therefore compare
scores rounded to a fixed number of places and break ties on a stable key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_desc(col: Column | str, places: int) -> Column:
    """Sort key: the value rounded to ``places`` decimals, descending."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places).desc()
