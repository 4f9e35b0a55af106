"""Stream jobs run to the end of the topic equal plain-Python decoding."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hazardlake.plans import streams
from tests import brute
from tests.compare import assert_same_rows


def test_quake_archive_is_every_decoded_record(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(streams.quake_topic_archive(spark, d), brute.decoded_quakes(d), f"quake archive {d}")


def test_fire_archive_is_every_decoded_record(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(streams.fire_topic_archive(spark, d), brute.decoded_fires(d), f"fire archive {d}")


def test_archive_by_day_partitions(spark, sf01):
    got = streams.quake_archive_by_day(spark, sf01)
    want = [(*r, r[-1].date() if r[-1] else None) for r in brute.decoded_quakes(sf01)]
    assert_same_rows(got, want, "by day")
    day = sorted({r[-1] for r in want if r[-1]})[3]
    from hazardlake.streaming.archive import read_archive_by_day
    path = got.inputFiles()[0].split("/event_date=")[0]
    one = read_archive_by_day(spark, path, "earthquakes", day.isoformat())
    assert_same_rows(one, [r for r in want if r[-1] == day], "one date")


def test_alerts(spark, sf01, odd):
    for d in (sf01, odd):
        q = [r for r in brute.decoded_quakes(d) if r[4] is not None and (r[4] != r[4] or r[4] > 3.5)]
        assert_same_rows(streams.quake_alert_stream(spark, d), q, "quake alerts")
        f = [r for r in brute.decoded_fires(d) if r[10] == "nominal"]
        assert_same_rows(streams.fire_alert_stream(spark, d), f, "fire alerts")
        assert_same_rows(streams.fire_alert_stream(spark, d, level="n"),
                         [r for r in brute.decoded_fires(d) if r[10] == "n"], "fire alerts n")


def test_minute_counts(spark, sf01, odd):
    for d in (sf01, odd):
        c = Counter(r[-1].replace(second=0, microsecond=0) for r in brute.decoded_quakes(d) if r[-1])
        want = [(m, m + timedelta(minutes=1), n) for m, n in c.items()]
        assert_same_rows(streams.quake_minute_counts_stream(spark, d), want, "minute counts")


def test_region_counts(spark, sf01, odd):
    for d in (sf01, odd):
        c = Counter(brute.region(r[3]) for r in brute.decoded_quakes(d) if r[2] is not None)
        assert_same_rows(streams.region_counts_stream(spark, d), list(c.items()), "region counts")


def test_fire_country_counts(spark, sf01):
    places = brute.places(sf01)
    c = Counter(brute.nearest_cc(r[2], r[3], places) for r in brute.decoded_fires(sf01)
                if brute.finite(r[2]) and brute.finite(r[3]))
    assert_same_rows(streams.fire_country_counts_stream(spark, sf01), list(c.items()), "country counts")


def test_monitor_archives_everything(spark, sf01):
    got = {r.stream: r.rows for r in streams.hazard_stream_monitor(spark, sf01).collect()}
    assert got == {"earthquake_stream": len(brute.decoded_quakes(sf01)),
                   "wildfire_stream": len(brute.decoded_fires(sf01))}


def test_confidence_class_alerts(spark, sf01, odd):
    classes = {"l": "low", "n": "nominal", "h": "high"}

    def level(c):
        if c is None:
            return None
        t = c.strip().lower()
        if t in classes:
            return classes[t]
        if t in ("low", "nominal", "high"):
            return t
        try:
            v = float(t)
        except ValueError:
            return None
        if 80 <= v <= 100:
            return "high"
        if 30 <= v < 80:
            return "nominal"
        return "low" if 0 <= v < 30 else None

    for d in (sf01, odd):
        want = [(*r, "nominal") for r in brute.decoded_fires(d) if level(r[10]) == "nominal"]
        got = streams.fire_confidence_alerts(spark, d)
        assert got.count() > 0
        assert_same_rows(got, want, "confidence classes")


def test_snapshot_from_daily_archive_prunes_and_matches(spark, sf01):
    from datetime import datetime
    now = datetime(2024, 1, 31)
    got = streams.quake_snapshot_by_day(spark, sf01)
    want = []
    for r in brute.decoded_quakes(sf01):
        t = brute.parse_iso(r[7])
        if brute.finite(r[4]) and brute.finite(r[9]) and brute.finite(r[8]) and t and t > now - timedelta(hours=24):
            want.append((r[0], r[1], r[2], r[3], r[4], r[9], r[8], r[10], t, brute.region(r[3])))
    assert_same_rows(got, want, "daily snapshot")
    got.createOrReplaceTempView("daily_snapshot")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM daily_snapshot").first()[0]
    assert "PartitionFilters: [isnotnull(event_date" in plan and "(event_date#" in plan and ">= 2024-01-30)" in plan


def test_dedup_stream_equals_batch_first_record(spark, sf01, odd):
    from hazardlake.operators.topics import first_per_key
    from hazardlake.sources.topics import read_topic
    for d in (sf01, odd):
        for topic, job in (("earthquakes", streams.quake_topic_dedup_stream), ("wildfires", streams.fire_topic_dedup_stream)):
            batch = first_per_key(read_topic(spark, f"{d}/topic_records.parquet", topic))
            assert_same_rows(job(spark, d), batch, f"dedup {topic}")


def test_archive_files_are_headerless_and_positional(spark, sf01):
    import re
    got = streams.quake_topic_archive(spark, sf01)
    paths = [re.sub(r"^file:/*", "/", f) for f in got.inputFiles()]
    first_lines = [open(p).readline() for p in paths]
    assert all(not line.startswith("partition") and line.count(",") >= 17 for line in first_lines)
    row = got.where("offset = 0").first()
    assert any(line.startswith(f"{row.partition},{row.offset},{row.id},") for line in first_lines)
