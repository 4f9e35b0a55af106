"""The stored quake catalog and the revision history against a plain-Python replay of the polls."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hazardlake.operators.quakes import CATALOG_FIELDS, land_quake_features
from hazardlake.plans import jobs
from hazardlake.session import work_dir
from hazardlake.sources.tables import read_table
from hazardlake.streaming.catalog import merge_polls, read_catalog, read_versions
from tests.compare import assert_same_rows

ORDER = ["fetched_at", "poll_id", "position"]


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def replay(spark, data_dir):
    """The version report, and the catalog after each version."""
    polls = read_table(spark, data_dir, "quake_polls")
    merged = polls.where("http_status = 200 AND features IS NOT NULL").select("poll_id", "fetched_at")
    landed = land_quake_features(polls).orderBy(*ORDER).collect()
    catalog, report, after = {}, [], []
    for version, (poll_id, fetched_at) in enumerate(merged.orderBy("fetched_at", "poll_id").collect(), 1):
        before, seen = dict(catalog), {}
        for row in landed:
            if row.poll_id == poll_id:
                _, first, _, times = catalog.get(row.id, (None, poll_id, None, 0))
                catalog[row.id] = ([row[f] for f in CATALOG_FIELDS], first, poll_id, times + 1)
                seen[row.id] = True
        added = sum(i not in before for i in seen)
        same = sum(i in before and [*map(plain, before[i][0])] == [*map(plain, catalog[i][0])] for i in seen)
        report.append((poll_id, fetched_at, version, added, len(seen) - added - same, same, len(catalog)))
        after.append([(i, *fields, *rest) for i, (fields, *rest) in catalog.items()])
    return report, after


def test_catalog_versions_equal_replay(spark, sf001, odd):
    for data_dir in (sf001, odd):
        report, after = replay(spark, data_dir)
        assert_same_rows(jobs.quake_catalog_store(spark, data_dir), report, data_dir)
        assert_same_rows(jobs.quake_catalog_merge(spark, data_dir), after[-1], data_dir)


def test_catalog_continues_and_keeps_versions(spark, sf001):
    polls, store = read_table(spark, sf001, "quake_polls"), work_dir(spark, "test_catalog")
    report, after = replay(spark, sf001)
    assert read_catalog(spark, store).isEmpty()
    step = polls.count() // 3 + 1
    while merge_polls(spark, polls, store, max_polls=step):
        pass
    assert_same_rows(read_versions(spark, store), report, "three runs")
    for version in (1, step, step + 2, len(after)):
        assert_same_rows(read_catalog(spark, store, version), after[version - 1], f"version {version}")
    assert merge_polls(spark, polls, store) is None
    assert_same_rows(read_catalog(spark, store), after[-1], "merged again")


def test_revision_history_equals_replay(spark, sf001, odd):
    for data_dir in (sf001, odd):
        last, number, expected = {}, {}, []
        for r in land_quake_features(read_table(spark, data_dir, "quake_polls")).orderBy(*ORDER).collect():
            now = [plain(r[f]) for f in ("magnitude", "status", "longitude", "latitude", "depth")]
            old = last.get(r.id, now)
            changed = now[0] != old[0], now[1] != old[1], now[2:] != old[2:]
            if r.id not in last or any(changed):
                number[r.id] = number.get(r.id, 0) + 1
                expected.append((r.id, number[r.id], r.poll_id, r.position, r.fetched_at, r.magnitude, r.status,
                                 r.longitude, r.latitude, r.depth, r.updated, *changed))
            last[r.id] = now
        assert_same_rows(jobs.quake_revision_history(spark, data_dir), expected, data_dir)


def test_revision_history_equates_nulls_and_nan(spark):
    rows = [(n, m, d) for n, (m, d) in enumerate([(None, float("nan")), (None, float("nan")), (1.0, None), (None, None)])]
    landed = spark.createDataFrame(rows, "poll_id long, magnitude double, depth double").select(
        "*", F.lit("q").alias("id"), F.lit(1).alias("position"), F.lit(0).cast("timestamp").alias("fetched_at"),
        F.lit("automatic").alias("status"), F.lit(1.0).alias("longitude"), F.lit(1.0).alias("latitude"),
        F.lit(0).cast("long").alias("updated"))
    from hazardlake.operators.quakes import revision_history
    got = revision_history(landed).select("revision", "poll_id", "magnitude_changed", "location_changed")
    assert_same_rows(got, [(1, 0, False, False), (2, 2, True, True), (3, 3, True, False)])
