"""Running totals over a whole time-ordered table, without one task sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def running_totals(rows: DataFrame, at: str, tie: str, sums: dict[str, F.Column]) -> DataFrame:
    """Add, for every name in `sums`, its value summed over all rows up to each, by (`at`, `tie`).

    Hours are summed first, so only one row per hour passes through a single
    task; the rows of an hour are then ordered on their own.
    """
    rows = rows.withColumns({"_hour": F.expr(f"unix_micros({at}) DIV {_HOUR_MICROS}"),
                             **{f"_{name}": value for name, value in sums.items()}})
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("_hour").agg(*[F.sum(f"_{name}").alias(name) for name in sums])
    hours = hours.select("_hour", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])
    upto = Window.partitionBy("_hour").orderBy(at, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(hours, "_hour").withColumns(
        {name: F.col(name) + F.sum(f"_{name}").over(upto) for name in sums}).drop("_hour", *[f"_{n}" for n in sums])
