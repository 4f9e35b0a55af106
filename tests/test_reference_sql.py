"""Jobs whose result SQL can state equal their DuckDB reference statements."""

from __future__ import annotations

import pytest

from hazardlake.plans import jobs, streams
from hazardlake.plans.reference import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck

JOBS = {**{n: getattr(jobs, n) for n in dir(jobs)}, **{n: getattr(streams, n) for n in dir(streams)}}
CASES = sorted(n for n in reference_sql() if n in JOBS)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf01, name):
    got = JOBS[name](spark, sf01)
    expected = duck(sf01).sql(reference_sql()[name])
    assert_same_rows(got, expected, name)


@pytest.mark.parametrize("name", ["quake_feed_rejects", "quake_feed_publish", "fire_first_sightings",
                                  "fire_country_geocode", "quake_topic_compaction", "fire_topic_dedup_stream",
                                  "region_magnitude_summary", "fire_feed_rejects", "fire_feed_landing",
                                  "quake_country_counts", "hazard_daily_counts", "quake_catalog_merge"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = JOBS[name](spark, odd)
    expected = duck(odd).sql(reference_sql()[name])
    assert_same_rows(got, expected, name)
