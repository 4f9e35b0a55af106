"""The eight dashboard views as aggregations over the snapshots."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.timefmt import utc_minute

# Right-closed magnitude bins of the magnitude chart: (-1, 1], (1, 2], ... (4, 5].
MAGNITUDE_EDGES = (-1.0, 1.0, 2.0, 3.0, 4.0, 5.0)
# Depth histogram bin widths are 1, 2 or 5 times a power of ten.
NICE_STEPS = (1, 2, 5)


def heat_cells(df: DataFrame, cell: float = 1.0, weight: str | None = None) -> DataFrame:
    """Density on a latitude-longitude grid: rows per cell, optionally a weight sum."""
    grid = df.groupBy(F.floor(F.col("latitude") / cell).alias("cell_lat"),
                      F.floor(F.col("longitude") / cell).alias("cell_lon"))
    if weight:
        return grid.agg(F.count(F.lit(1)).alias("quakes"), F.sum(weight).alias("weight"))
    return grid.agg(F.count(F.lit(1)).alias("detections"))


def map_center(df: DataFrame) -> DataFrame:
    """Mean latitude and longitude (no antimeridian wrap); no row when empty."""
    return (df.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
                   F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 0))


def magnitude_histogram(df: DataFrame, edges=MAGNITUDE_EDGES, overflow: bool = False) -> DataFrame:
    """Counts in right-closed bins; every bin present.

    Out-of-range magnitudes are not counted, unless `overflow` adds the
    bins (-inf, first edge] (bin 0) and (last edge, inf) (the last bin).
    """
    spark = df.sparkSession
    labels = [(i + 1, f"({_label(lo)}, {_label(hi)}]", lo, hi)
              for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))]
    if overflow:
        labels = ([(0, f"(-inf, {_label(edges[0])}]", float("-inf"), edges[0])] + labels
                  + [(len(edges), f"({_label(edges[-1])}, inf)", edges[-1], float("inf"))])
    bins = spark.createDataFrame(labels, "bin int, magnitude_range string, lo double, hi double")
    m = F.col("magnitude")
    which = None
    for b, _, lo, hi in labels:
        cond = (m > lo) & (m <= hi)
        which = F.when(cond, F.lit(b)) if which is None else which.when(cond, F.lit(b))
    counts = df.select(which.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").count()
    return (F.broadcast(bins).join(counts, "bin", "left")
            .select("bin", "magnitude_range", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def _label(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def minute_timeline(df: DataFrame) -> DataFrame:
    """Rows per UTC minute of `time_str`, ascending, gaps not filled."""
    return (df.groupBy(utc_minute("time_str").alias("minute")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("minute"))


def top_k(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The k most frequent values; ties by value in code-point order."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(col).asc()).limit(k))


def nice_step(lo: float, hi: float, maxbins: int) -> float:
    """Smallest 1, 2 or 5 times a power of ten giving at most maxbins bins."""
    for exp in range(-12, 20):
        for m in NICE_STEPS:
            step = m * 10.0 ** exp if exp >= 0 else m / 10.0 ** (-exp)
            if math.ceil(hi / step) - math.floor(lo / step) <= maxbins:
                return step
    raise ValueError("depth range too wide")


def depth_histogram(df: DataFrame, maxbins: int = 30) -> DataFrame:
    """Equal-width depth bins of a round width over finite depths.

    The range is one global aggregate (a single row read on the driver);
    binning is a map-side-combined count.
    """
    depths = df.where(F.col("depth").isNotNull() & ~F.isnan("depth")).select("depth")
    lo, hi = depths.agg(F.min("depth"), F.max("depth")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin_start double, bin_end double, count bigint")
    if lo == hi:
        return depths.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(float(lo)).alias("bin_start"), F.lit(float(lo) + 1.0).alias("bin_end"), "count")
    step = nice_step(lo, hi, maxbins)
    q = F.col("depth") / F.lit(step)
    j = F.floor(q)
    on_top_edge = (F.col("depth") == F.lit(hi)) & (j == q)
    j = F.when(on_top_edge, j - 1).otherwise(j)
    start = j.cast("double") * F.lit(step)
    return (depths.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("count"))
            .select("bin_start", (F.col("bin_start") + F.lit(step)).alias("bin_end"), "count")
            .orderBy("bin_start"))


def magnitude_vs_depth(df: DataFrame) -> DataFrame:
    return df.select("depth", "magnitude", "region", "time_str")


def all_views(quakes: DataFrame, fires: DataFrame) -> DataFrame:
    """Every view of the two stored snapshots, as rows of (view, row JSON)."""
    panels = {
        "quake_heatmap": heat_cells(quakes, 1.0, weight="magnitude"),
        "quake_map_center": map_center(quakes),
        "fire_heatmap": heat_cells(fires, 1.0),
        "fire_map_center": map_center(fires),
        "magnitude_histogram": magnitude_histogram(quakes),
        "quake_minute_timeline": minute_timeline(quakes),
        "top_quake_regions": top_k(quakes, "region", 10),
        "top_fire_countries": top_k(fires, "country_code", 10),
        "depth_histogram": depth_histogram(quakes, 30),
        "magnitude_vs_depth": magnitude_vs_depth(quakes),
    }
    rows = [df.select(F.lit(name).alias("view"),
                      F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
            for name, df in panels.items()]
    return reduce(DataFrame.unionByName, rows)
