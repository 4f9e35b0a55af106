"""Nearest-place lookup against brute force, including wrap-around and poles."""

from __future__ import annotations

import math

from hazardlake.operators.geocode import PlaceIndex
from hazardlake.session import work_dir
from tests.compare import assert_same_rows


def brute(points, places):
    out = []
    for pid, lat, lon in points:
        best = None
        for place_id, cc, plat, plon in places:
            p1, p2 = math.radians(lat), math.radians(plat)
            a = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(plon - lon) / 2) ** 2)
            d = 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))
            if best is None or (d, place_id) < (best[0], best[1]):
                best = (d, place_id, cc)
        out.append((pid, best[1], best[2], best[0]))
    return out


# Made-up gazetteer: places either side of the antimeridian, near both
# poles, two places sharing coordinates, and one far from everything.
PLACES = [(10, "FJ", -17.0, 179.9), (11, "NZ", -17.0, 178.0), (12, "RU", 0.0, -179.9), (13, "AQ", -89.9, 10.0),
          (14, "GL", 89.5, -40.0), (15, "AA", 5.0, 5.0), (16, "BB", 5.0, 5.0), (17, "CL", -33.4, -70.6)]
POINTS = [(1, 0.0, 179.9), (2, -17.0, -179.95), (3, -89.99, -170.0), (4, 89.99, 140.0), (5, 5.0, 5.0),
          (6, 30.0, -150.0), (7, -60.0, 100.0), (8, 5.00001, 5.0), (9, 0.0, 0.0)]


def test_nearest_matches_brute_force_on_made_up_places(spark):
    places = spark.createDataFrame(PLACES, "place_id long, cc string, lat double, lon double")
    points = spark.createDataFrame(POINTS, "pid long, latitude double, longitude double")
    got = PlaceIndex(places).nearest(points).select("pid", "place_id", "cc", "distance_km")
    assert_same_rows(got, brute(POINTS, PLACES), "nearest")


def test_antimeridian_case(spark):
    places = spark.createDataFrame([(1, "E", 0.0, -179.9), (2, "W", 0.0, 178.0)],
                                   "place_id long, cc string, lat double, lon double")
    points = spark.createDataFrame([(0.0, 179.9)], "latitude double, longitude double")
    assert PlaceIndex(places).nearest(points).first().place_id == 1


def test_null_and_nan_points_give_no_row(spark):
    places = spark.createDataFrame(PLACES, "place_id long, cc string, lat double, lon double")
    points = spark.createDataFrame([(None, 1.0), (1.0, float("nan")), (1.0, 1.0)], "latitude double, longitude double")
    assert PlaceIndex(places).nearest(points).count() == 1


def test_broadcast_fallback_gives_same_answer(spark):
    places = spark.createDataFrame(PLACES, "place_id long, cc string, lat double, lon double")
    points = spark.createDataFrame(POINTS, "pid long, latitude double, longitude double")
    index = PlaceIndex(places, max_broadcast_bytes=1000)
    assert not index.broadcast
    got = index.nearest(points).select("pid", "place_id", "cc", "distance_km")
    assert_same_rows(got, brute(POINTS, PLACES), "shuffle join")


def test_stored_index_is_used_again(spark):
    places = spark.createDataFrame(PLACES, "place_id long, cc string, lat double, lon double")
    points = spark.createDataFrame(POINTS, "pid long, latitude double, longitude double")
    path = work_dir(spark, "test_places")
    PlaceIndex(places, path)
    got = PlaceIndex.stored(spark, path).nearest(points).select("pid", "place_id", "cc", "distance_km")
    assert_same_rows(got, brute(POINTS, PLACES), "stored")


def test_events_are_not_shuffled(spark, sf01):
    from hazardlake.plans import jobs
    jobs.fire_country_geocode(spark, sf01).createOrReplaceTempView("geocoded")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM geocoded").first()[0]
    main = plan.split("\n\n")[0]
    assert main.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan and "hashpartitioning(_k" not in plan
