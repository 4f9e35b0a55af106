"""Chance of a fire detection per cell on the next day, from how recently and how often it burned.

A cell's state before a day is the number of days it burned among the last
1, 3, 7 and 30, capped where more days say little. The chance of a state is
the share of cells in that state that burned the next day, counted over the
preceding days as they were known before each; rare states lean on the share
of cells with as many burning days among the last seven.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.timefmt import utc_date

_STATE = ["d1", "d3", "d7", "d30"]
_PRIOR = 10.0


def _states(known: DataFrame, days: list[date]) -> DataFrame:
    """The state of every cell known before each of `days`."""
    age = F.datediff("day", "burned")
    recent = {f"d{n}": F.countDistinct(F.when(age <= n, F.col("burned"))) for n in (1, 3, 7, 30)}
    rows = known.withColumn("day", F.explode(F.array(*map(F.lit, days)))).where("burned < day AND fetched < day")
    return (rows.groupBy("day", "cell_lat", "cell_lon").agg(*[count.alias(name) for name, count in recent.items()])
            .withColumn("d30", F.ceil(F.col("d30") / 5)))


def fire_forecast(sightings: DataFrame, day: str, training_days: int = 14) -> DataFrame:
    """One row per cell of a whole degree with a known sighting: its chance to burn on `day`, and whether it did.

    `sightings` holds `acq_datetime`, `latitude`, `longitude` and `fetched_at`.
    Chances rest on sightings acquired and fetched before `day`. With nothing to
    learn from they are one half.
    """
    target = date.fromisoformat(day)
    # One row per cell, burning day and fetch day, however many detections a fire gives.
    cells = (sightings.where("acq_datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
                             "AND NOT isnan(latitude) AND NOT isnan(longitude)")
             .select(F.floor("latitude").alias("cell_lat"), F.floor("longitude").alias("cell_lon"),
                     utc_date("acq_datetime").alias("burned"), utc_date("fetched_at").alias("fetched"))
             .groupBy("cell_lat", "cell_lon", "burned").agg(F.min("fetched").alias("fetched")))
    known = cells.where((F.col("burned") < F.lit(target)) & (F.col("fetched") < F.lit(target)))
    states = _states(known, [target - timedelta(days=n) for n in range(training_days + 1)])
    burned = known.select("cell_lat", "cell_lon", F.col("burned").alias("day"), F.lit(1).alias("hit"))
    past = (states.where(F.col("day") < F.lit(target)).join(burned, ["cell_lat", "cell_lon", "day"], "left")
            .groupBy(*_STATE).agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits")))
    # A few hundred states at most, whatever the number of cells.
    overall = past.agg(F.sum("hits").alias("all_hits"), F.sum("n").alias("all_n")).select(
        ((F.coalesce("all_hits", F.lit(0)) + 1) / (F.coalesce("all_n", F.lit(0)) + 2)).alias("share"))
    weekly = past.groupBy("d7").agg(F.sum("hits").alias("week_hits"), F.sum("n").alias("week_n"))
    share = F.lit(overall.first().share)
    week = (F.coalesce("week_hits", F.lit(0)) + _PRIOR * share) / (F.coalesce("week_n", F.lit(0)) + _PRIOR)
    chance = (F.coalesce("hits", F.lit(0)) + _PRIOR * week) / (F.coalesce("n", F.lit(0)) + _PRIOR)
    outcome = cells.where(F.col("burned") == F.lit(target)).select("cell_lat", "cell_lon", F.lit(True).alias("seen"))
    return (states.where(F.col("day") == F.lit(target)).join(F.broadcast(past), _STATE, "left")
            .join(F.broadcast(weekly), "d7", "left").join(outcome, ["cell_lat", "cell_lon"], "left")
            .select("cell_lat", "cell_lon", chance.alias("probability"),
                    F.coalesce("seen", F.lit(False)).alias("observed")))
