"""Delivery of messages to sinks that fail, and the backfill of fires that weren't published."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from hazardlake.operators.publish import unpublished_fires
from hazardlake.plans import jobs
from hazardlake.schemas import FIRE_MESSAGE_NAMES, QUAKE_MESSAGE_NAMES
from hazardlake.session import work_dir
from hazardlake.sources.tables import read_table
from hazardlake.streaming.delivery import MESSAGE, carry_feeds, folder_sink, read_delivered
from hazardlake.streaming.publish import backfilled_fires, run_fire_backfill, run_fire_publisher
from tests.compare import assert_same_rows
from tests.test_publish import acq_instant, replay_fire_publisher


def test_messages_hold_the_published_fields(spark, odd):
    rows = jobs.feeds_to_topics(spark, odd).collect()
    fires = {r.key: r for r in rows if r.topic == "wildfires"}
    assert_same_rows([(r.source_id, r.key, json.loads(r.value)["location"], json.loads(r.value)["acq_time"]) for r in fires.values()],
                     replay_fire_publisher(odd), "fires")
    assert all(set(json.loads(r.value)) == set(FIRE_MESSAGE_NAMES) for r in fires.values())
    quakes = {r.key: json.loads(r.value) for r in rows if r.topic == "earthquakes"}
    published = {r.id: r.asDict() for r in jobs.quake_feed_publish(spark, odd).collect()}
    assert quakes == published and all(list(v) == QUAKE_MESSAGE_NAMES for v in quakes.values())


def test_failing_sink_loses_nothing(spark, sf001):
    feeds = [read_table(spark, sf001, t) for t in ("quake_polls", "fire_detections", "fire_fetches")]
    root = work_dir(spark, "test_delivery")
    store, calls = folder_sink(f"{root}/topics"), []

    def unsteady(messages):
        """Fails before it stores the first delivery, and after it stored the third."""
        calls.append(len(calls))
        if calls[-1] == 0:
            raise ConnectionError("before")
        store(messages)
        if calls[-1] == 2:
            raise ConnectionError("after")

    for _ in range(2):
        with pytest.raises(ConnectionError):
            carry_feeds(spark, *feeds, f"{root}/publishers", unsteady, max_polls=2, max_fetches=2)
    carry_feeds(spark, *feeds, f"{root}/publishers", unsteady)
    delivered = len(calls)
    carry_feeds(spark, *feeds, f"{root}/publishers", unsteady)
    assert len(calls) == delivered
    assert_same_rows(read_delivered(spark, f"{root}/topics"), jobs.feeds_to_topics(spark, sf001), "delivered")


def test_backfill_takes_every_other_key_once(spark, odd):
    fetches = {r["fetch_id"]: r["fetched_at"].replace(tzinfo=None) for r in pq.read_table(f"{odd}/fire_fetches.parquet").to_pylist()}
    published = {r[1] for r in replay_fire_publisher(odd)}
    want = {}
    rows = pq.read_table(f"{odd}/fire_detections.parquet").to_pylist()
    for r in sorted(rows, key=lambda r: (fetches[r["fetch_id"]], r["fetch_id"], r["row_no"])):
        at = acq_instant(r["acq_date"], r["acq_time"])
        lat, lon = ("nan" if r[c] is None else repr(r[c]) for c in ("latitude", "longitude"))
        key = f"{r['acq_date']}_{r['acq_time']}_{lat}_{lon}"
        if at is None or key in published:
            continue
        row = want.setdefault(key, [key, "stale", r["fetch_id"], r["row_no"], at, r["latitude"], r["longitude"]])
        if (fetches[r["fetch_id"]] - at).total_seconds() <= 7200:
            row[1] = "capped"
    assert_same_rows(jobs.fire_topic_backfill(spark, odd), [tuple(r) for r in want.values()], "backfill")

    feed = read_table(spark, odd, "fire_detections"), read_table(spark, odd, "fire_fetches")
    root = work_dir(spark, "test_backfill")
    run_fire_publisher(spark, *feed, f"{root}/publisher")
    for _ in range(2):
        run_fire_backfill(spark, *feed, f"{root}/publisher", f"{root}/backfill")
    sent = backfilled_fires(spark, f"{root}/backfill")
    assert sent.count() == len(want)
    landed = jobs.fire_feed_landing(spark, odd).withColumnRenamed("event_key", "key").dropDuplicates(["fetch_id", "row_no"])
    fields = ["fetch_id", "row_no", "key", "acq_datetime", *FIRE_MESSAGE_NAMES]
    assert_same_rows(sent.select(fields), landed.join(sent, ["fetch_id", "row_no"], "left_semi").select(fields), "message fields")


def test_delivered_files_are_packed(spark):
    path = f"{work_dir(spark, 'test_packed')}/topics"
    folder_sink(path)(spark.createDataFrame([("wildfires", "k", 1, "{}")], MESSAGE))
    assert [f for f in read_delivered(spark, path).inputFiles() if not f.endswith(".zstd.parquet")] == []
