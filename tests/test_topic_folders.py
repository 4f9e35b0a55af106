"""Topics stored as several part files, and streams of records given by the caller, read like a single file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hazardlake.operators.snapshot import fire_snapshot, quake_snapshot
from hazardlake.plans import jobs, streams
from hazardlake.session import work_dir
from hazardlake.sources.feeds import read_fire_feed
from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC, stream_topic
from hazardlake.streaming.archive import read_topic_archive, start_topic_archive
from hazardlake.streaming.monitor import MonitorPaths, run_until_any_stops, start_monitor
from tests import brute
from tests.compare import assert_same_rows

JOBS = [
    "quake_topic_archive", "fire_topic_archive", "quake_archive_by_day", "fire_archive_by_day", "quake_snapshot_by_day",
    "quake_alert_stream", "fire_alert_stream", "fire_confidence_alerts", "quake_minute_counts_stream", "region_counts_stream",
    "fire_country_counts_stream", "quake_topic_dedup_stream", "fire_topic_dedup_stream", "hazard_stream_monitor",
]


@pytest.fixture(scope="module")
def parted(spark, sf001) -> str:
    """The smallest tables with the topic cut into three part files."""
    folder = work_dir(spark, "parted")
    spark.read.parquet(f"{sf001}/topic_records.parquet").repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    spark.read.parquet(f"{sf001}/places.parquet").write.parquet(f"{folder}/places.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_part_files_give_the_same_rows(spark, sf001, parted, name):
    job = getattr(streams, name)
    assert_same_rows(job(spark, parted), job(spark, sf001), name)


def test_confidence_alerts_of_an_empty_topic(spark, sf001):
    folder = work_dir(spark, "empty-topic")
    spark.read.parquet(f"{sf001}/topic_records.parquet").limit(0).write.parquet(f"{folder}/topic_records.parquet")
    assert streams.fire_confidence_alerts(spark, folder).count() == 0


def test_topic_to_archive_to_snapshots(spark, sf001, parted):
    """The dashboard's tables come out of the archive that the streams write, from a stream of the caller's own."""
    folder = work_dir(spark, "to-dashboard")
    archives = {}
    for topic in (QUAKE_TOPIC, FIRE_TOPIC):
        records = stream_topic(spark, f"{parted}/topic_records.parquet")
        start_topic_archive(spark, records, topic, f"{folder}/{topic}", f"{folder}/checkpoint-{topic}").awaitTermination()
        archives[topic] = read_topic_archive(spark, f"{folder}/{topic}", topic)
    assert_same_rows(quake_snapshot(archives[QUAKE_TOPIC], jobs.QUAKE_REPLAY_NOW), streams.quake_snapshot_by_day(spark, sf001), "quakes")
    places = spark.read.parquet(f"{sf001}/places.parquet")
    now = "2024-01-20T12:00:00+00:00"
    want = [(r[0], r[1], brute.nearest_cc(r[2], r[3], brute.places(sf001))) for r in brute.decoded_fires(sf001)
            if brute.finite(r[2]) and brute.finite(r[3]) and r[-1] and r[-1].date().isoformat() >= "2024-01-20"]
    assert want
    assert_same_rows(fire_snapshot(archives[FIRE_TOPIC], places, now).select("partition", "offset", "country_code"), want, "fires")


def _monitor(spark, source, trigger):
    folder = work_dir(spark, "monitor")
    paths = MonitorPaths(*(f"{folder}/{name}" for name in ("quakes", "fires", "quake-alerts", "fire-alerts", "checkpoints")))
    return start_monitor(spark, source, paths, trigger), paths


def test_monitor_outlives_other_streams_and_stops_together(spark, sf001, parted):
    streams.quake_alert_stream(spark, sf001)  # a stream of this session that has ended
    queries, _ = _monitor(spark, f"{parted}/topic_records.parquet", "1 second")
    for q in queries:
        q.processAllAvailable()
    assert all(q.isActive for q in queries)
    queries[2].stop()
    run_until_any_stops(queries)
    assert not any(q.isActive for q in queries)


def test_monitor_keeps_every_alert(spark):
    """One batch of 1,500 made-up strong quakes."""
    folder = work_dir(spark, "many-alerts")
    spark.range(1500).select(
        F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(F.col("id").cast("string").alias("id"), F.lit(5.0).alias("magnitude"))).cast("binary").alias("value"),
        F.lit(QUAKE_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2024-01-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType")).write.parquet(f"{folder}/records")
    queries, paths = _monitor(spark, f"{folder}/records", None)
    run_until_any_stops(queries, drain=True)
    assert spark.read.parquet(paths.quake_alerts).count() == 1500


def test_fire_feed_of_any_width(spark, tmp_path):
    names = [f"extra{k}" for k in range(33)] + ["latitude", "longitude"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["x"] * 33 + ["1.5", "2.5"]) + "\n")
    row = read_fire_feed(spark, str(tmp_path)).first()
    assert (row.latitude, row.longitude) == (1.5, 2.5)
