"""Exact nearest gazetteer place for every point, without an event shuffle.

Places and events become unit vectors. For a lattice of spacing h, every
place is listed under the 8 lattice vertices around its cube. An event looks
up the vertex nearest to it, so its list holds every place within chord
distance h/2 of it. The nearest place of the list is accepted when it lies
within h/2; otherwise the event retries on the next, coarser lattice. The
last level lists every place, so each event gets exactly one answer.

Vertex tables are built from the gazetteer only and can be stored for later
runs. Their size in bytes depends on the places, not on the events, and is checked
before they are broadcast; events then flow through hash lookups and one array expression
per level, with no shuffle. Distances are compared by chord length, which
orders points exactly as great-circle distance does; equal distances go to
the smallest place_id. The reported distance is the haversine great-circle
distance.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector, vertex_key_sql
from hazardlake.session import materialize, work_dir

# Lattice spacings in chord units of the unit sphere (about 100 km, 400 km,
# 1600 km and 6400 km); powers of two keep the cell arithmetic exact.
LEVEL_SPACINGS = (1 / 64, 1 / 16, 1 / 4, 1.0)
# Accept a level's answer only comfortably inside its guaranteed radius.
_ACCEPT_MARGIN = 1 - 1e-9
# Largest size of the vertex tables, as rows in memory, that is still broadcast.
MAX_BROADCAST_BYTES = 1 << 30
# About what a listed place and a list take there.
_PLACE_BYTES, _LIST_BYTES = 96, 64


class PlaceIndex:
    """Lattice tables over a gazetteer (`place_id`, `cc`, `lat`, `lon`), kept in the folder `path` or a fresh one.

    `PlaceIndex.stored` opens such a folder again, so that runs over the same gazetteer build it once.
    """

    def __init__(self, places: DataFrame, path: str | None = None, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        valid = F.expr("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
        x, y, z = unit_vector("lat", "lon")
        pts = places.where(valid).select(F.col("place_id").cast("long").alias("place_id"), "cc", "lat", "lon",
                                         x.alias("x"), y.alias("y"), z.alias("z"))
        entry = F.struct(*pts.columns)
        keyed = pts.select(F.lit(len(LEVEL_SPACINGS)).alias("level"), F.lit(0).cast("long").alias("vkey"), entry.alias("p"))
        for level, h in enumerate(LEVEL_SPACINGS):
            keys = ", ".join(vertex_key_sql("x", "y", "z", h, "", o) for o in product((0, 1), repeat=3))
            keyed = keyed.unionByName(pts.select(F.lit(level).alias("level"), F.expr(f"explode(array({keys}))").alias("vkey"),
                                                 entry.alias("p")))
        # Written once; each level's lookup is then a filtered scan of it.
        path = path or f"{work_dir(places.sparkSession, 'place_index')}/lattice"
        self._open(materialize(keyed.groupBy("level", "vkey").agg(F.collect_list("p").alias("cands")), path), max_broadcast_bytes)

    @classmethod
    def stored(cls, spark: SparkSession, path: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> PlaceIndex:
        """The index that an earlier run built in `path`."""
        index = cls.__new__(cls)
        index._open(spark.read.parquet(path), max_broadcast_bytes)
        return index

    def _open(self, table: DataFrame, max_broadcast_bytes: int) -> None:
        self.table = table
        self.levels = [*LEVEL_SPACINGS, None]
        size = table.agg(F.sum(F.size("cands") * F.lit(_PLACE_BYTES).cast("long") + _LIST_BYTES)).first()[0]
        self.broadcast = (size or 0) <= max_broadcast_bytes

    def _side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcast else df

    def nearest(self, df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
        """Add `place_id`, `cc` and `distance_km` of the nearest place.

        Rows with a null or NaN coordinate are dropped.
        """
        valid = F.expr(f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon})")
        x, y, z = unit_vector(lat, lon)
        cur = df.where(valid).withColumns({
            "_gx": x, "_gy": y, "_gz": z,
            "_best": F.lit(None).cast("struct<d2:double,place_id:bigint,cc:string,lat:double,lon:double>"), "_done": F.lit(False)})
        # Rows already answered look up a key that never matches; it is spread
        # over many values so a shuffle join fallback sees no single hot key.
        miss = "-1 - pmod(xxhash64(_gx, _gy, _gz), 4096)"
        for level, h in enumerate(self.levels):
            kcol, ccol, lcol = f"_k{level}", f"_c{level}", f"_l{level}"
            key = "0L" if h is None else vertex_key_sql("_gx", "_gy", "_gz", h, " + 0.5D")
            cur = cur.withColumns({kcol: F.expr(f"CASE WHEN NOT _done THEN {key} ELSE {miss} END"),
                                   lcol: F.lit(level)})
            t = self.table.select(F.col("level").alias(lcol), F.col("vkey").alias(kcol), F.col("cands").alias(ccol))
            cur = cur.join(self._side(t), [lcol, kcol], "left")
            found = (f"array_min(transform({ccol}, p -> named_struct("
                     f"'d2', (p.x - _gx) * (p.x - _gx) + (p.y - _gy) * (p.y - _gy) + (p.z - _gz) * (p.z - _gz), "
                     f"'place_id', p.place_id, 'cc', p.cc, 'lat', p.lat, 'lon', p.lon)))")
            cur = cur.withColumn("_best", F.expr(f"CASE WHEN _done THEN _best ELSE {found} END")).drop(kcol, ccol, lcol)
            if h is None:
                cur = cur.withColumn("_done", F.lit(True))
            else:
                limit = (h / 2) ** 2 * _ACCEPT_MARGIN
                cur = cur.withColumn("_done", F.expr(f"_done OR coalesce(_best.d2 <= {limit!r}D, false)"))
        return (cur.withColumns({
            "place_id": F.col("_best.place_id"),
            "cc": F.col("_best.cc"),
            "distance_km": haversine_km(lat, lon, "_best.lat", "_best.lon", EARTH_RADIUS_KM),
        }).drop("_gx", "_gy", "_gz", "_best", "_done"))
