"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from hazardlake.plans import jobs, streams
from tests.compare import assert_same_rows

TIME_JOBS = [jobs.quake_snapshot_24h, jobs.quake_minute_timeline, jobs.hazard_daily_counts,
             jobs.fire_feed_landing, jobs.fire_snapshot_24h, jobs.quake_feed_publish, streams.quake_topic_archive,
             streams.quake_archive_by_day, streams.quake_minute_counts_stream]


@pytest.mark.parametrize("job", TIME_JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_another_session_zone(spark, sf01, job):
    utc = [tuple(r) for r in job(spark, sf01).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [tuple(r) for r in job(spark, sf01).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc, job.__name__)
