"""Every place within a distance of a point, by an equality join on lattice vertices."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector, vertex_key_sql


def places_within(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Pair each point (`latitude`, `longitude`) with the places at most `radius_km` from it.

    Adds `place_id`, `cc` and `distance_km`. Places are listed under the eight
    vertices around them on a lattice whose spacing is twice the radius, so
    the vertex nearest to a point lists every place in reach, once. Points
    and places without finite coordinates pair with nothing.
    """
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    spacing = 2 * chord * (1 + 1e-9) + 1e-9
    x, y, z = unit_vector("lat", "lon")
    vertices = ", ".join(vertex_key_sql("x", "y", "z", spacing, "", o) for o in product((0, 1), repeat=3))
    listed = (places.where("NOT isnan(lat) AND NOT isnan(lon)")
              .select("place_id", "cc", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
              .select("place_id", "cc", "lat", "lon", F.expr(f"explode(array({vertices}))").alias("vertex")))
    x, y, z = unit_vector("latitude", "longitude")
    located = points.where("NOT isnan(latitude) AND NOT isnan(longitude)").withColumns({"_x": x, "_y": y, "_z": z})
    located = located.withColumn("vertex", F.expr(vertex_key_sql("_x", "_y", "_z", spacing, " + 0.5D")))
    return (located.join(listed, "vertex")
            .withColumn("distance_km", haversine_km("latitude", "longitude", "lat", "lon"))
            .where(F.col("distance_km") <= radius_km).drop("vertex", "_x", "_y", "_z", "lat", "lon"))
