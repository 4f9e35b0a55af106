"""Dashboard views against plain rules applied to the snapshot rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from hazardlake.operators import dashboard as views
from hazardlake.plans import jobs
from tests import brute
from tests.compare import assert_same_rows

NOW = datetime(2024, 1, 31)


def snapshot(d):
    rows = brute.scan(d, "earthquake_stream/", brute.QUAKE_FIELDS, brute.QUAKE_TYPES)
    return brute.quake_snapshot(rows, NOW)


def test_quake_views(spark, sf01, odd):
    for d in (sf01, odd):
        snap = snapshot(d)
        cells = defaultdict(lambda: [0, 0.0])
        for r in snap:
            c = cells[(math.floor(r[5]), math.floor(r[6]))]
            c[0] += 1
            c[1] += r[4]
        assert_same_rows(jobs.quake_heatmap(spark, d), [(a, b, n, w) for (a, b), (n, w) in cells.items()], "heat")
        center = jobs.quake_map_center(spark, d).collect()
        if snap:
            assert math.isclose(center[0].center_lat, sum(r[5] for r in snap) / len(snap), rel_tol=1e-12)
            assert center[0].rows == len(snap)
        else:
            assert center == []
        minutes = Counter(r[8].replace(second=0, microsecond=0) for r in snap)
        got = [tuple(r) for r in jobs.quake_minute_timeline(spark, d).collect()]
        assert got == sorted(minutes.items())
        regions = sorted(Counter(r[9] for r in snap).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [tuple(r) for r in jobs.top_quake_regions(spark, d).collect()] == regions
        assert_same_rows(jobs.magnitude_vs_depth(spark, d), [(r[7], r[4], r[9], r[8]) for r in snap], "scatter")


def test_magnitude_histogram_example(spark):
    # Magnitudes -1, 1, 1.5, 5, 5.1 give counts 1, 1, 0, 0, 1 in the five bins.
    df = spark.createDataFrame([(m,) for m in (-1.0, 1.0, 1.5, 5.0, 5.1, 0.5)], "magnitude double")
    got = [tuple(r) for r in views.magnitude_histogram(df).collect()]
    assert got == [(1, "(-1, 1]", 2), (2, "(1, 2]", 1), (3, "(2, 3]", 0), (4, "(3, 4]", 0), (5, "(4, 5]", 1)]


def plain_depth_bins(depths, maxbins=30):
    depths = [x for x in depths if x is not None and not math.isnan(x)]
    if not depths:
        return []
    lo, hi = min(depths), max(depths)
    if lo == hi:
        return [(lo, lo + 1.0, len(depths))]
    step = views.nice_step(lo, hi, maxbins)
    c = Counter()
    for x in depths:
        j = math.floor(x / step)
        if x == hi and j == x / step:
            j -= 1
        c[j * step] += 1
    return sorted((s, s + step, n) for s, n in c.items())


def test_depth_histogram(spark, sf01, odd):
    for d in (sf01, odd):
        snap = snapshot(d)
        assert_same_rows(jobs.depth_histogram(spark, d), plain_depth_bins([r[7] for r in snap]), "depth")
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (None,), (float("nan"),)], "depth double")
    assert [tuple(r) for r in views.depth_histogram(df).collect()] == plain_depth_bins([0.0, 10.0, 10.0])
    one = spark.createDataFrame([(3.0,), (3.0,)], "depth double")
    assert [tuple(r) for r in views.depth_histogram(one).collect()] == [(3.0, 4.0, 2)]


def test_fire_snapshot_and_views(spark, sf01):
    rows = brute.scan(sf01, "wildfire_stream/", brute.FIRE_FIELDS, brute.FIRE_TYPES)
    places = brute.places(sf01)
    cutoff = datetime(2024, 1, 30, 12) - timedelta(hours=24)
    want = []
    for r in rows:
        lat, lon, day = r[2], r[3], brute.midnight(r[7])
        if brute.finite(lat) and brute.finite(lon) and day is not None and day > cutoff:
            want.append((r[0], r[1], lat, lon, r[4], r[10], day, brute.nearest_cc(lat, lon, places)))
    assert_same_rows(jobs.fire_snapshot_24h(spark, sf01), want, "fire snapshot")
    top = sorted(Counter(w[7] for w in want).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in jobs.top_fire_countries(spark, sf01).collect()] == top
    cells = Counter((math.floor(w[2]), math.floor(w[3])) for w in want)
    assert_same_rows(jobs.fire_heatmap(spark, sf01), [(a, b, n) for (a, b), n in cells.items()], "fire heat")


def test_magnitude_histogram_overflow_bins(spark):
    df = spark.createDataFrame([(m,) for m in (-3.0, -1.0, 1.0, 5.1, 9.0)], "magnitude double")
    got = [tuple(r) for r in views.magnitude_histogram(df, overflow=True).collect()]
    assert got[0] == (0, "(-inf, -1]", 2) and got[-1] == (6, "(5, inf)", 2) and sum(r[2] for r in got) == 5


def test_dashboard_refresh_equals_each_view(spark, sf01):
    from pyspark.sql import functions as F
    panels = jobs.dashboard_refresh(spark, sf01)
    names = {r.view for r in panels.select("view").distinct().collect()}
    single = {"quake_heatmap": jobs.quake_heatmap, "fire_heatmap": jobs.fire_heatmap,
              "magnitude_histogram": jobs.magnitude_histogram, "quake_minute_timeline": jobs.quake_minute_timeline,
              "top_quake_regions": jobs.top_quake_regions, "top_fire_countries": jobs.top_fire_countries,
              "depth_histogram": jobs.depth_histogram, "magnitude_vs_depth": jobs.magnitude_vs_depth,
              "quake_map_center": jobs.quake_map_center, "fire_map_center": jobs.fire_map_center}
    assert set(single) >= names and {"magnitude_histogram", "top_quake_regions"} <= names
    import json

    def values(rows):
        return [tuple(json.loads(r.row).values()) for r in rows]

    for name, job in single.items():
        df = job(spark, sf01)
        want = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")).collect()
        got = panels.where(F.col("view") == name).select("row").collect()
        assert_same_rows(values(got), values(want), name)


def test_fire_map_center(spark, sf01):
    rows = jobs.fire_snapshot_24h(spark, sf01).collect()
    got = jobs.fire_map_center(spark, sf01).collect()
    assert got[0].rows == len(rows)
    assert math.isclose(got[0].center_lon, sum(r.longitude for r in rows) / len(rows), rel_tol=1e-12)
