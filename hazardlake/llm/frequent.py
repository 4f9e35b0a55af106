"""Which values are frequent enough to be sent to all tasks, in a table of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_frequent(counts: DataFrame, limit: int) -> int:
    """The least power of two that the ``n`` of at most ``limit`` rows reach. Nothing is sorted or gathered but one row per power."""
    sizes = counts.groupBy(F.expr("length(bin(n))").alias("bits")).agg(F.count("*").alias("rows")).collect()
    total, least = 0, 1 << 62
    for bits, rows in sorted(sizes, reverse=True):
        if (total := total + rows) > limit:
            break
        least = 1 << bits - 1
    return least
