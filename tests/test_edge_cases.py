"""Hand-made feed rows for the publisher, cutoff and validity rules."""

from __future__ import annotations

from datetime import datetime, timedelta

from hazardlake.operators import quakes
from hazardlake.operators.snapshot import fire_snapshot, quake_snapshot
from hazardlake.schemas import FIRE_FEED_ROW, QUAKE_POLL
from hazardlake.session import work_dir
from hazardlake.streaming.publish import published_fires, published_quakes, run_fire_publisher, run_quake_publisher

T0 = datetime(2024, 1, 10, 12, 0)


def fire_rows(spark, rows):
    names = [f.name for f in FIRE_FEED_ROW.fields]
    full = [{**dict.fromkeys(names), **r} for r in rows]
    schema = "fetch_id bigint, row_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FIRE_FEED_ROW.fields)
    return spark.createDataFrame([(r["fetch_id"], r["row_no"], *[r[n] for n in names]) for r in full], schema)


def test_sixty_unseen_rows_over_two_fetches(spark):
    # Made-up detections: the same 60 fresh rows delivered by two fetches.
    fetches = spark.createDataFrame([(1, T0, "VIIRS_NOAA20_NRT"), (2, T0 + timedelta(minutes=30), "VIIRS_NOAA20_NRT")],
                                    "fetch_id bigint, fetched_at timestamp, product string")
    base = [{"row_no": i + 1, "latitude": 10.0 + i / 1000, "longitude": 20.0, "bright_ti4": 330.0,
             "acq_date": "2024-01-10", "acq_time": 1130} for i in range(60)]
    det = fire_rows(spark, [{**r, "fetch_id": f} for f in (1, 2) for r in base])
    ck = work_dir(spark, "test_sixty")
    run_fire_publisher(spark, det, fetches, ck)
    counts = {r.fetch_id: r["count"] for r in published_fires(spark, ck).groupBy("fetch_id").count().collect()}
    assert counts == {1: 50, 2: 10}


def test_freshness_cutoff_is_inclusive(spark):
    fetches = spark.createDataFrame([(1, T0, "MODIS_NRT")], "fetch_id bigint, fetched_at timestamp, product string")
    det = fire_rows(spark, [
        {"fetch_id": 1, "row_no": 1, "latitude": 1.0, "longitude": 2.0, "acq_date": "2024-01-10", "acq_time": 1000},
        {"fetch_id": 1, "row_no": 2, "latitude": 1.5, "longitude": 2.0, "acq_date": "2024-01-10", "acq_time": 959},
        {"fetch_id": 1, "row_no": 3, "latitude": 1.7, "longitude": 2.0, "acq_date": "2024-01-10", "acq_time": 2460}])
    ck = work_dir(spark, "test_fresh")
    run_fire_publisher(spark, det, fetches, ck)
    assert [r.key for r in published_fires(spark, ck).collect()] == ["2024-01-10_1000_1.0_2.0"]


def feature(fid, mag, coords, tsunami=0, props=True):
    p = {"place": "1 km N of X, Y", "mag": mag, "magType": "ml", "time": 1704888000000, "updated": 1704888000000,
         "tsunami": tsunami, "sig": 1.0, "net": "xx", "type": "earthquake", "status": "automatic",
         "gap": None, "rms": None}
    return {"type": "Feature", "id": fid, "geometry": {"type": "Point", "coordinates": coords},
            "properties": p if props else None}


def test_first_valid_version_wins_and_invalid_features(spark):
    # Made-up polls: a revised magnitude later, a two-coordinate feature, a null tsunami.
    polls = [(1, T0, 200, [feature("a", 2.0, [1.0, 2.0, 3.0]), feature("b", 1.0, [1.0, 2.0])]),
             (2, T0 + timedelta(minutes=1), 200, [feature("a", 2.5, [1.0, 2.0, 3.0]),
                                                  feature("b", 1.1, [1.0, 2.0, 3.0, 9.0], tsunami=None)]),
             (3, T0 + timedelta(minutes=2), 503, None)]
    df = spark.createDataFrame(polls, QUAKE_POLL)
    ck = work_dir(spark, "test_first_valid")
    run_quake_publisher(spark, df, ck)
    got = {r.id: (r.magnitude, r.tsunami, r.depth) for r in published_quakes(spark, ck).collect()}
    assert got == {"a": (2.0, "0", 3.0), "b": (1.1, "None", 3.0)}
    reasons = {(r.poll_id, r.position): r.reason for r in quakes.quake_rejects(df).collect()}
    assert reasons == {(1, 2): "short_coordinates", (3, 0): "failed_poll"}


def test_snapshot_cutoffs(spark):
    now = datetime(2024, 1, 31)
    rows = [("p", 1, "q1", "a, B", 1.0, 10.0, 20.0, 5.0, "2024-01-30T00:00:00+00:00"),
            ("p", 2, "q2", "a, B", 1.0, 10.0, 20.0, 5.0, "2024-01-30T00:00:00.000001+00:00"),
            ("p", 3, "q3", "a, B", float("nan"), 10.0, 20.0, 5.0, "2024-01-30T12:00:00+00:00"),
            ("p", 4, "q4", "a, B", 1.0, 10.0, 20.0, 5.0, "2024-01-30T12:00:00.123+00:00")]
    df = spark.createDataFrame(rows, "path string, line_no int, id string, place string, magnitude double, "
                                     "latitude double, longitude double, depth double, time_str string")
    assert [r.line_no for r in quake_snapshot(df, now).collect()] == [2]
    places = spark.createDataFrame([(1, "AA", 0.0, 0.0)], "place_id long, cc string, lat double, lon double")
    fires = spark.createDataFrame([("f", 1, 1.0, 1.0, 300.0, "n", "2024-01-29"),
                                   ("f", 2, 1.0, 1.0, 300.0, "n", "2024-01-30"),
                                   ("f", 3, None, 1.0, 300.0, "n", "2024-01-30"),
                                   ("f", 4, 1.0, 1.0, 300.0, "n", "2024/01/30")],
                                  "path string, line_no int, latitude double, longitude double, brightness double, "
                                  "confidence string, acq_date string")
    got = fire_snapshot(fires, places, datetime(2024, 1, 30, 6)).collect()
    assert [(r.line_no, r.country_code) for r in got] == [(2, "AA")]
