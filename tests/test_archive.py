"""Archive scans and the quake snapshot against plain-Python versions."""

from __future__ import annotations

from datetime import datetime

from hazardlake.plans import jobs
from hazardlake.sources.archive import scan_archive
from hazardlake.schemas import FIRE_ARCHIVE_FIELDS
from tests import brute
from tests.compare import assert_same_rows


def test_quake_scan_matches_plain_parser(spark, sf01, odd):
    for d in (sf01, odd):
        want = brute.scan(d, "earthquake_stream/", brute.QUAKE_FIELDS, brute.QUAKE_TYPES)
        assert_same_rows(jobs.quake_archive_scan(spark, d), want, f"quake scan {d}")


def test_fire_scan_matches_plain_parser(spark, sf01, odd):
    for d in (sf01, odd):
        want = brute.scan(d, "wildfire_stream/", brute.FIRE_FIELDS, brute.FIRE_TYPES)
        assert_same_rows(jobs.fire_archive_scan(spark, d), want, f"fire scan {d}")


def test_scan_rules_on_made_up_lines(spark):
    # Made-up archive lines: a quoted comma and escaped quote, a quoted empty
    # field, a torn last line that makes its whole file unreadable, and junk.
    good = '1.5,2.5,NaN,0.4,0.5,2024-01-30,5,N21,"a\\"b,c","",,D,"1.5,2.5",2024-01-30T00:00:00.000Z'
    torn = '1.5,2.5,300.0,0.4,0.5,2024-01-30,5,N21,n,2.0NRT,,D,"1.5,2'
    lines = [("wildfire_stream/a.csv", 1, good), ("wildfire_stream/b.csv", 1, good),
             ("wildfire_stream/b.csv", 2, torn), ("wildfire_stream/c.csv", 1, "\x00\x01junk"),
             ("earthquake_stream/d.csv", 1, good)]
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    rows = scan_archive(df, "wildfire_stream/", FIRE_ARCHIVE_FIELDS).collect()
    assert [(r.path, r.line_no) for r in rows] == [("wildfire_stream/a.csv", 1)]
    r = rows[0]
    assert r.confidence == 'a"b,c' and r.version == "" and r.type is None and r.location == "1.5,2.5"
    assert r.brightness != r.brightness and r.event_time == datetime(2024, 1, 30)


def test_quake_snapshot_matches_plain_rules(spark, sf01, odd):
    now = datetime(2024, 1, 31)
    for d in (sf01, odd):
        rows = brute.scan(d, "earthquake_stream/", brute.QUAKE_FIELDS, brute.QUAKE_TYPES)
        want = brute.quake_snapshot(rows, now)
        got = jobs.quake_snapshot_24h(spark, d, now="2024-01-31T00:00:00+00:00")
        assert_same_rows(got, want, f"snapshot {d}")
