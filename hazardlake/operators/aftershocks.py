"""Aftershocks: quakes that follow a stronger one within a distance and time that grow with its magnitude.

Quakes are looked up by the magnitude band of the stronger one. Each band has
its own lattice over the globe, twice as wide as the band reaches, and its own
spans of time. A possible mainshock is listed under the eight lattice points
around it, in its own and the next span, so a quake's nearest lattice point lists
every mainshock in reach, once. Quakes are numbered from the best mainshock on, so
only the least number per quake is kept while the join runs; pairs are never sorted or written.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM, haversine_km_sql, unit_vector
from hazardlake.session import materialize, work_dir

BANDS_PER_UNIT = 2
_DAY = 86_400_000_000


def reach_km(magnitude: str) -> str:
    """SQL for how far from a quake of this magnitude its aftershocks lie."""
    return f"power(10, 0.1238D * {magnitude} + 0.983D)"


def reach_days(magnitude: str) -> str:
    """SQL for how long after a quake of this magnitude its aftershocks come."""
    return f"if({magnitude} >= 6.5D, power(10, 0.032D * {magnitude} + 2.7389D), power(10, 0.5409D * {magnitude} - 0.547D))"


def mainshocks(quakes: DataFrame) -> DataFrame:
    """id, mainshock_id and days_after of every quake (id, magnitude, latitude, longitude, at).

    The mainshock is the strongest earlier and stronger quake in whose reach
    the quake lies, ties to the latest, then to the least id; it is null for an
    independent quake. Rows lacking a value or with a NaN are left out. Ids must be unique.
    """
    x, y, z = unit_vector("latitude", "longitude")
    filled = " and ".join(f"{c} is not null" for c in ("magnitude", "latitude", "longitude", "at"))
    rows = quakes.where(filled).where("not isnan(magnitude) and not isnan(latitude) and not isnan(longitude)").select(
        "id", "magnitude", "latitude", "longitude", F.unix_micros("at").alias("at"), x.alias("x"), y.alias("y"), z.alias("z"),
        F.floor(F.col("magnitude") * BANDS_PER_UNIT).alias("band"))
    # These numbers rise with the sorted order, with gaps between partitions.
    rows = rows.orderBy(F.desc("magnitude"), F.desc("at"), "id").withColumn("number", F.monotonically_increasing_id())
    rows = materialize(rows, f"{work_dir(quakes.sparkSession, 'aftershocks')}/quakes")
    # Magnitudes span a few units, so there are few bands.
    bands = sorted(r.band for r in rows.select("band").distinct().collect())
    if not bands:
        return rows.select("id", F.lit(None).cast("string").alias("mainshock_id"), F.lit(None).cast("double").alias("days_after"))
    sizes = F.create_map(*[F.lit(v) for band in bands for v in (band, _lattice(band))])
    span = F.create_map(*[F.lit(v) for band in bands for v in (band, _span(band))])

    strong = rows.withColumns({"side": sizes[F.col("band")], "span": span[F.col("band")], "k": F.explode(F.expr("sequence(0, 15)"))})
    corner = [f"floor({c} / side) + shiftright(k, {n}) % 2" for n, c in enumerate("xyz")]
    strong = strong.select(F.expr(f"xxhash64(band, {', '.join(corner)}, floor(at / span) + k div 8)").alias("place"),
                           F.struct("number", "magnitude", "latitude", "longitude", "at").alias("a"))
    weak = rows.withColumn("reach", F.explode(F.array(*map(F.lit, bands)).cast("array<bigint>"))).where("reach >= band")
    weak = weak.withColumns({"side": sizes[F.col("reach")], "span": span[F.col("reach")]})
    nearest = [f"floor({c} / side + 0.5D)" for c in "xyz"]
    weak = weak.select(F.expr(f"xxhash64(reach, {', '.join(nearest)}, floor(at / span))").alias("place"),
                       F.struct("number", "magnitude", "latitude", "longitude", "at").alias("b"))
    follows = (f"a.at < b.at and a.magnitude > b.magnitude and b.at - a.at <= {_DAY} * ({reach_days('a.magnitude')}) and "
               f"{haversine_km_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= {reach_km('a.magnitude')}")
    found = weak.join(strong, "place").where(F.expr(follows)).groupBy(F.col("b.number").alias("number")).agg(F.min("a.number").alias("best"))
    main = rows.select(F.col("number").alias("best"), F.col("id").alias("mainshock_id"), F.col("at").alias("main_at"))
    return (rows.join(found, "number", "left").join(main, "best", "left")
            .select("id", "mainshock_id", ((F.col("at") - F.col("main_at")) / _DAY).alias("days_after")))


def _upper(band: int) -> float:
    return (band + 1) / BANDS_PER_UNIT


def _lattice(band: int) -> float:
    """Spacing of a band's lattice on the unit sphere: twice the farthest reach of its quakes, as a chord."""
    angle = min(10 ** (0.1238 * _upper(band) + 0.983) / EARTH_RADIUS_KM, math.pi)
    return 4 * math.sin(angle / 2) * (1 + 1e-9) + 1e-9


def _span(band: int) -> float:
    """The longest wait for an aftershock of a band's quakes, in microseconds."""
    top = _upper(band)
    return _DAY * (10 ** (0.032 * top + 2.7389) if top > 6.5 else 10 ** (0.5409 * top - 0.547)) * (1 + 1e-9) + 1
