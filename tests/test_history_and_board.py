"""Archive history, near-quake notices, the dashboard fed from topics, and the fire forecast."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from hazardlake.operators.fire_forecast import fire_forecast
from hazardlake.plans import jobs, streams
from hazardlake.session import work_dir
from hazardlake.sources.archive import bad_archive_lines, distinct_archive_records
from hazardlake.sources.tables import read_table
from hazardlake.sources.topics import read_topic
from hazardlake.streaming.alerts import quake_alerts
from hazardlake.streaming.archive import decoded_stream
from hazardlake.streaming.board import refresh_dashboard, shown_records
from hazardlake.streaming.notify import read_notifications, start_notifications
from tests.compare import assert_same_rows
from tests.conftest import DATA_ROOT

# Made-up archive lines: 14 fields each, but for the torn one.
FIRE = "1.5,2.5,300.0,1.0,1.0,2024-01-02,5,N21,n,2.0,,D,\"1.5,2.5\",2024-01-02T00:00:00.000Z"


def test_archive_history_keeps_good_lines_of_torn_files(spark):
    lines = spark.createDataFrame([
        ("wildfire_stream/b.csv", 1, FIRE), ("wildfire_stream/a.csv", 7, FIRE), ("wildfire_stream/a.csv", 9, FIRE),
        ("wildfire_stream/b.csv", 2, FIRE[:30]), ("wildfire_stream/b.csv", 3, FIRE.replace("300.0", "NaN")),
        ("earthquake_stream/c.csv", 1, FIRE)], "path string, line_no int, line string")
    got = distinct_archive_records(lines, "wildfire").select("path", "line_no", "copies", "latitude")
    assert_same_rows(got, [("wildfire_stream/a.csv", 7, 3, 1.5), ("wildfire_stream/b.csv", 3, 1, 1.5)])
    assert_same_rows(bad_archive_lines(lines, "wildfire").select("path", "line_no"), [("wildfire_stream/b.csv", 2)])
    assert bad_archive_lines(lines, "earthquake").count() == 1


def test_archive_history_accounts_for_every_line(spark, sf001, odd):
    for data_dir in (sf001, odd):
        lines = read_table(spark, data_dir, "archive_lines")
        bad = sum(bad_archive_lines(lines, hazard).count() for hazard in ("earthquake", "wildfire"))
        kept = jobs.archive_history(spark, data_dir).agg(F.sum("copies")).first()[0]
        assert kept + bad == lines.where("path LIKE 'earthquake_stream/%' OR path LIKE 'wildfire_stream/%'").count()


def km(lat1, lon1, lat2, lon2):
    p, q, d = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def in_parts(spark, data_dir, name):
    """The topic dump as a folder of files in offset order, so that a stream takes several batches."""
    folder = work_dir(spark, name)
    read_topic(spark, f"{data_dir}/topic_records.parquet").repartitionByRange(4, "offset").write.parquet(folder)
    return folder


def test_notices_equal_brute_force_and_are_sent_once(spark, sf01):
    places = read_table(spark, sf01, "places")
    first = {}
    for r in read_topic(spark, f"{sf01}/topic_records.parquet", "earthquakes").orderBy("offset", "partition").collect():
        try:
            v = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if None not in (v["id"], v["magnitude"], v["latitude"], v["longitude"]) and v["magnitude"] > 3.5:
            first.setdefault(v["id"], (r.offset, v))
    sites = places.select("place_id", "lat", "lon").collect()
    expected = [(i, p.place_id, offset, d) for i, (offset, v) in first.items() for p in sites
                if (d := km(v["latitude"], v["longitude"], p.lat, p.lon)) <= 100]
    columns = ["id", "place_id", "offset", "distance_km"]
    assert expected
    assert_same_rows(streams.quake_notifications(spark, sf01).select(*columns), expected, "one batch")
    source, folder = in_parts(spark, sf01, "test_notices"), work_dir(spark, "test_notices")
    for _ in range(2):
        alerts = quake_alerts(decoded_stream(spark, source, "earthquakes", max_files_per_trigger=1))
        start_notifications(alerts, places, folder).awaitTermination()
        assert_same_rows(read_notifications(spark, folder).select(*columns), expected, "several batches, restarted")


def test_board_from_topics_equals_decoded_records(spark, sf01):
    now, places = "2024-01-30T12:00:00+00:00", read_table(spark, sf01, "places")
    once = streams.topics_to_dashboard(spark, sf01, now)
    quakes = streams.quake_topic_archive(spark, sf01).where(
        "magnitude IS NOT NULL AND NOT isnan(magnitude) AND latitude IS NOT NULL AND longitude IS NOT NULL"
        " AND event_time > timestamp'2024-01-29 12:00:00+00:00'").select("offset", "magnitude")
    fires = streams.fire_topic_archive(spark, sf01).where(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND acq_date >= '2024-01-30'").select("offset", "latitude")
    assert quakes.count() and fires.count()
    assert_same_rows(once.where("hazard = 'earthquake'").select("offset", "magnitude"), quakes, "quakes")
    assert_same_rows(once.where("hazard = 'wildfire'").select("offset", "latitude"), fires, "fires")
    source, archive = in_parts(spark, sf01, "test_board"), work_dir(spark, "test_board_archive")
    board = refresh_dashboard(spark, source, places, archive, now)
    assert_same_rows(shown_records(board), once, "folder")
    assert_same_rows(shown_records(refresh_dashboard(spark, source, places, archive, now)), once, "refreshed again")
    assert board.views.select("view").distinct().count() == 10


def test_fire_forecast_beats_constant_and_ignores_later_rows(spark):
    data_dir = f"{DATA_ROOT}/sf0.1"
    fetched = read_table(spark, data_dir, "fire_fetches").select("fetch_id", "fetched_at")
    sightings = jobs.fire_first_sightings(spark, data_dir).join(fetched, "fetch_id")
    forecast = fire_forecast(sightings, "2024-01-29")
    error, share = forecast.agg(F.avg((F.col("probability") - F.col("observed").cast("int")) ** 2),
                                F.avg(F.col("observed").cast("int"))).first()
    assert error < 0.75 * share * (1 - share)
    known = sightings.where("acq_datetime < timestamp'2024-01-29 00:00:00+00:00'"
                            " AND fetched_at < timestamp'2024-01-29 00:00:00+00:00'")
    alone = fire_forecast(known, "2024-01-29")
    assert_same_rows(alone.drop("observed"), forecast.drop("observed"), "known rows only")
    assert alone.where("observed").isEmpty()
    assert fire_forecast(sightings.limit(0), "2024-01-29").isEmpty()
