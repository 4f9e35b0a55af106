"""Publishers against a plain-Python replay, and restart equivalence."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from hazardlake.operators import publish as operators_publish
from hazardlake.operators.publish import fire_message_rows, fresh_candidates, within_reach
from hazardlake.plans import jobs
from hazardlake.session import work_dir
from hazardlake.sources.tables import read_table
from hazardlake.streaming import publish as streaming_publish
from hazardlake.streaming.publish import published_fires, published_quakes, run_fire_publisher, run_quake_publisher
from tests.compare import assert_same_rows
from tests.conftest import duck
from hazardlake.plans.reference import reference_sql


def acq_instant(date, t):
    if date is None or t is None or t < 0 or t > 9999 or t // 100 > 23 or t % 100 > 59:
        return None
    try:
        d = datetime.strptime(date, "%Y-%m-%d")
    except ValueError:
        return None
    if len(date) != 10:
        return None
    return d + timedelta(hours=t // 100, minutes=t % 100)


def replay_fire_publisher(data_dir: str, cap: int = 50):
    """One fetch at a time, as the publisher loop does."""
    fetches = {r["fetch_id"]: r for r in pq.read_table(f"{data_dir}/fire_fetches.parquet").to_pylist()}
    rows = pq.read_table(f"{data_dir}/fire_detections.parquet").to_pylist()
    by_fetch = {}
    for r in rows:
        by_fetch.setdefault(r["fetch_id"], []).append(r)
    order = sorted(by_fetch, key=lambda f: (fetches[f]["fetched_at"], f))
    seen, out = set(), []
    for f in order:
        fetched = fetches[f]["fetched_at"].astimezone(timezone.utc).replace(tzinfo=None)
        sent = 0
        for r in sorted(by_fetch[f], key=lambda r: r["row_no"]):
            acq = acq_instant(r["acq_date"], r["acq_time"])
            if acq is None or acq < fetched - timedelta(hours=2):
                continue
            if sent >= cap:
                break
            lat = "nan" if r["latitude"] is None else repr(r["latitude"])
            lon = "nan" if r["longitude"] is None else repr(r["longitude"])
            key = f"{r['acq_date']}_{r['acq_time']}_{lat}_{lon}"
            if key in seen:
                continue
            seen.add(key)
            sent += 1
            out.append((f, key, f"{lat},{lon}", str(r["acq_time"])))
    return out


def test_fire_publish_equals_replay(spark, sf01, odd):
    for d in (sf01, odd):
        got = jobs.fire_feed_publish(spark, d).select("fetch_id", "key", "location", "acq_time")
        assert_same_rows(got, replay_fire_publisher(d), f"fire publish {d}")


def test_fire_publish_cap_binds(spark, odd):
    got = replay_fire_publisher(odd, cap=3)
    ck = work_dir(spark, "test_fire_cap")
    run_fire_publisher(spark, read_table(spark, odd, "fire_detections"), read_table(spark, odd, "fire_fetches"),
                       ck, cap=3)
    assert_same_rows(published_fires(spark, ck).select("fetch_id", "key", "location", "acq_time"), got, "cap 3")


def test_candidates_beyond_the_cap_are_left_out_early(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(f"{'old' if n <= 3 else fetch}_{n}", fetch, at + timedelta(hours=fetch), n) for fetch in (1, 2) for n in range(1, 500)]
    feed = spark.createDataFrame(rows, "event_key string, fetch_id bigint, fetched_at timestamp, row_no int").withColumn("acq_datetime", F.col("fetched_at"))
    kept = within_reach(fresh_candidates(feed), cap=5)
    assert sorted((r.fetch_id, r.row_no, r.again) for r in kept.collect()) == [
        (fetch, n, n <= 3) for fetch, last in ((1, 5), (2, 8)) for n in range(1, last + 1)]


def test_fire_publisher_resumes_after_each_stop(spark, sf01):
    det, fet = read_table(spark, sf01, "fire_detections"), read_table(spark, sf01, "fire_fetches")
    ck = work_dir(spark, "test_fire_restart")
    for n in (1, 4, 9):
        run_fire_publisher(spark, det, fet, ck, max_fetches=n)
    run_fire_publisher(spark, det, fet, ck)
    assert run_fire_publisher(spark, det, fet, ck) is None
    got = published_fires(spark, ck).select("fetch_id", "key", "location", "acq_time")
    assert_same_rows(got, replay_fire_publisher(sf01), "resumed")


def test_large_backlog_is_published_without_storing_it_first(spark, sf01, monkeypatch):
    for module in (operators_publish, streaming_publish):
        monkeypatch.setattr(module, "DEFAULT_BROADCAST_ROWS", 0)
    det, fet = read_table(spark, sf01, "fire_detections"), read_table(spark, sf01, "fire_fetches")
    ck = work_dir(spark, "test_fire_backlog")
    run_fire_publisher(spark, det, fet, ck, max_fetches=3)
    run_fire_publisher(spark, det, fet, ck)
    assert_same_rows(published_fires(spark, ck).select("fetch_id", "key", "location", "acq_time"), replay_fire_publisher(sf01), "backlog")
    assert not os.path.exists(f"{ck.removeprefix('file://')}/staged")


def test_quake_publisher_resumes_after_each_stop(spark, sf01):
    polls = read_table(spark, sf01, "quake_polls")
    ck = work_dir(spark, "test_quake_restart")
    for n in (1, 2, 13):
        run_quake_publisher(spark, polls, ck, max_polls=n)
    run_quake_publisher(spark, polls, ck)
    got = published_quakes(spark, ck).select(*jobs.QUAKE_FIELDS)
    assert_same_rows(got, duck(sf01).sql(reference_sql()["quake_feed_publish"]), "resumed")


def test_uncommitted_attempt_leaves_no_trace(spark, sf01):
    from hazardlake.streaming.publish import PublisherCheckpoint
    polls = read_table(spark, sf01, "quake_polls")
    ck_path = work_dir(spark, "test_uncommitted")
    run_quake_publisher(spark, polls, ck_path, max_polls=3)
    # An attempt of run 1 that wrote its files and stopped before committing.
    crashed = PublisherCheckpoint(spark, ck_path)
    junk = published_quakes(spark, ck_path).limit(5)
    crashed.write("messages", 1, junk.selectExpr("*"))
    crashed.write("seen", 1, junk.selectExpr("id AS key"))
    run_quake_publisher(spark, polls, ck_path)
    got = published_quakes(spark, ck_path).select(*jobs.QUAKE_FIELDS)
    assert_same_rows(got, duck(sf01).sql(reference_sql()["quake_feed_publish"]), "after a crashed attempt")
