"""Seismic hotspot forecast from the quake history.

Quakes are binned into latitude-longitude cells. For each cell the forecast
uses the observed rate of quakes at or above a completeness magnitude `mc`
and the Gutenberg-Richter law log10 N(>=m) = a - b m to extrapolate the rate
of quakes at or above a target magnitude, then a Poisson model for the chance
of at least one such quake within the horizon:

    b    = log10(e) / (mean(M | M >= mc) - (mc - dm / 2))      (Aki-Utsu estimate)
    rate = n(M >= mc) / days * 10 ** (-b * (target - mc))
    p    = 1 - exp(-rate * horizon_days)

The b-value of a cell is shrunk towards the global b-value with weight
n / (n + prior_n), so sparse cells borrow strength from the whole catalog.
Cells are ranked twice: `hotspot_rank` by the rate of all quakes (where
quakes keep happening) and `risk_rank` by the probability of a target-size
quake (long-term risk). Each cell is one partial-aggregated group; only
three global scalars (time span and global b-value input) are read on the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG10_E = math.log10(math.e)


def hotspot_forecast(quakes: DataFrame, cell: float = 2.0, mc: float = 2.5, dm: float = 0.01,
                     target: float = 4.5, horizon_days: float = 30.0, prior_n: float = 20.0,
                     time_col: str = "time") -> DataFrame:
    """Per-cell rate, b-value and probability of a `target`+ quake in the horizon.

    `quakes` needs latitude, longitude, magnitude and epoch-millisecond `time`.
    """
    q = quakes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & F.col("magnitude").isNotNull() & ~F.isnan("magnitude") & F.col(time_col).isNotNull()
                     & (F.col(time_col) != 0))
    span = q.agg(F.min(time_col), F.max(time_col),
                 F.avg(F.when(F.col("magnitude") >= mc, F.col("magnitude"))).alias("mbar")).first()
    if span[0] is None:
        return q.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    days = max((span[1] - span[0]) / 86_400_000.0, 1.0)
    global_b = LOG10_E / max(span[2] - (mc - dm / 2), 1e-3) if span[2] is not None else 1.0
    cells = (q.groupBy(F.floor(F.col("latitude") / cell).alias("cell_lat"),
                       F.floor(F.col("longitude") / cell).alias("cell_lon"))
             .agg(F.count(F.lit(1)).alias("quakes"),
                  F.count(F.when(F.col("magnitude") >= mc, F.lit(1))).alias("n_complete"),
                  F.avg(F.when(F.col("magnitude") >= mc, F.col("magnitude"))).alias("mean_complete"),
                  F.max("magnitude").alias("max_magnitude")))
    n = F.col("n_complete").cast("double")
    cell_b = F.lit(LOG10_E) / F.greatest(F.col("mean_complete") - F.lit(mc - dm / 2), F.lit(1e-3))
    b = F.when(n > 0, (n * cell_b + F.lit(prior_n * global_b)) / (n + F.lit(prior_n))).otherwise(F.lit(global_b))
    rate = n / F.lit(days) * F.pow(F.lit(10.0), -b * F.lit(target - mc))
    out = cells.select(
        "cell_lat", "cell_lon", "quakes", "max_magnitude",
        (F.col("quakes") / F.lit(days)).alias("daily_rate"),
        b.alias("b_value"),
        rate.alias("target_daily_rate"),
        (1 - F.exp(-rate * F.lit(horizon_days))).alias("probability"))
    # One row per occupied cell: the ranking windows see at most the number
    # of grid cells (16,200 at 2 degrees), not the number of quakes.
    risk = F.row_number().over(Window.orderBy(F.col("probability").desc(), F.col("quakes").desc(),
                                              "cell_lat", "cell_lon"))
    hot = F.row_number().over(Window.orderBy(F.col("daily_rate").desc(), F.col("probability").desc(),
                                             "cell_lat", "cell_lon"))
    return out.withColumn("risk_rank", risk).withColumn("hotspot_rank", hot)


FORECAST_SCHEMA = ("cell_lat bigint, cell_lon bigint, quakes bigint, max_magnitude double, daily_rate double, "
                   "b_value double, target_daily_rate double, probability double, risk_rank int, hotspot_rank int")
