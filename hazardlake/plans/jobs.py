"""Batch jobs over the stored tables of one data folder.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame. Clock parameters default to the replay clock of an
archive recorded through January 2024; pass `now` for live use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.timefmt import iso_instant, utc_date
from hazardlake.operators import dashboard as views
from hazardlake.operators import fires, quakes, summaries, topics
from hazardlake.operators.aftershocks import mainshocks
from hazardlake.operators.fire_forecast import fire_forecast
from hazardlake.operators.geocode import PlaceIndex
from hazardlake.operators.incidents import assign_incidents, summarize_incidents
from hazardlake.operators.snapshot import fire_snapshot, quake_snapshot, recent_fires
from hazardlake.schemas import FIRE_DETECTION, QUAKE_POLL
from hazardlake.session import materialize, work_dir
from hazardlake.sources.archive import (
    bad_archive_lines, distinct_archive_records, scan_fire_archive, scan_quake_archive,
)
from hazardlake.sources.tables import read_table
from hazardlake.sources.topics import QUAKE_TOPIC, read_topic
from hazardlake.streaming import catalog

# Replay clocks: the quake archive view at the end of January 2024, and a
# fire view during January 30 (the fire view keeps the current UTC date).
QUAKE_REPLAY_NOW = "2024-01-31T00:00:00+00:00"
FIRE_REPLAY_NOW = "2024-01-30T12:00:00+00:00"


# Feed tables are read with the fixed feed schemas.
_FIXED = {"quake_polls": QUAKE_POLL, "fire_detections": FIRE_DETECTION}


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name, _FIXED.get(name))


# Archive scans and snapshots.

def quake_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable quake archive file (16 fields per line)."""
    return scan_quake_archive(_t(spark, data_dir, "archive_lines"))


def fire_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable fire archive file (14 fields per line)."""
    return scan_fire_archive(_t(spark, data_dir, "archive_lines"))


def quake_snapshot_24h(spark: SparkSession, data_dir: str, now=QUAKE_REPLAY_NOW) -> DataFrame:
    """Archived quakes of the 24 hours before `now`, each with its region."""
    return quake_snapshot(quake_archive_scan(spark, data_dir), now)


def fire_snapshot_24h(spark: SparkSession, data_dir: str, now=FIRE_REPLAY_NOW) -> DataFrame:
    """Archived fires of the current UTC day of `now`, each with its country."""
    return fire_snapshot(fire_archive_scan(spark, data_dir), _t(spark, data_dir, "places"), now)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive's many files as one table per hazard by event day, each record once.

    Lines that don't parse go to a quarantine table; the rest of their file
    stays. Returns where each record was first archived and its number of copies.
    """
    lines, folder = _t(spark, data_dir, "archive_lines"), work_dir(spark, "archive_history")
    out = []
    for hazard in ("earthquake", "wildfire"):
        bad_archive_lines(lines, hazard).write.parquet(f"{folder}/quarantine/{hazard}")
        records = distinct_archive_records(lines, hazard).withColumn("event_date", utc_date("event_time"))
        # Rebalancing fills whole files per day and splits the days that hold much.
        records.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{folder}/{hazard}")
        out.append(spark.read.schema(records.schema).parquet(f"{folder}/{hazard}").select(
            F.lit(hazard).alias("hazard"), "path", "line_no", "copies", "latitude", "longitude", "event_time"))
    return out[0].unionByName(out[1])


# Dashboard views.

def quake_heatmap(spark, data_dir, now=QUAKE_REPLAY_NOW, cell: float = 1.0):
    """Quakes and summed magnitude per latitude-longitude cell of the snapshot."""
    return views.heat_cells(quake_snapshot_24h(spark, data_dir, now), cell, weight="magnitude")


def fire_heatmap(spark, data_dir, now=FIRE_REPLAY_NOW, cell: float = 1.0):
    """Fire detections per latitude-longitude cell of the snapshot."""
    return views.heat_cells(recent_fires(fire_archive_scan(spark, data_dir), now), cell)


def quake_map_center(spark, data_dir, now=QUAKE_REPLAY_NOW):
    """Mean latitude and longitude of the quake snapshot (no row when empty)."""
    return views.map_center(quake_snapshot_24h(spark, data_dir, now))


def fire_map_center(spark, data_dir, now=FIRE_REPLAY_NOW):
    """Mean latitude and longitude of the fire snapshot (no row when empty)."""
    return views.map_center(recent_fires(fire_archive_scan(spark, data_dir), now))


def magnitude_histogram(spark, data_dir, now=QUAKE_REPLAY_NOW):
    """Snapshot quakes in the five right-closed magnitude bins, all bins present."""
    return views.magnitude_histogram(quake_snapshot_24h(spark, data_dir, now))


def quake_minute_timeline(spark, data_dir, now=QUAKE_REPLAY_NOW):
    """Snapshot quakes per UTC minute, ascending, without gap filling."""
    return views.minute_timeline(quake_snapshot_24h(spark, data_dir, now))


def top_quake_regions(spark, data_dir, now=QUAKE_REPLAY_NOW, k: int = 10):
    """The k regions with most snapshot quakes; ties by region text."""
    return views.top_k(quake_snapshot_24h(spark, data_dir, now), "region", k)


def top_fire_countries(spark, data_dir, now=FIRE_REPLAY_NOW, k: int = 10):
    """The k country codes with most snapshot fires; ties by code."""
    return views.top_k(fire_snapshot_24h(spark, data_dir, now), "country_code", k)


def depth_histogram(spark, data_dir, now=QUAKE_REPLAY_NOW, maxbins: int = 30):
    """Snapshot depths in at most `maxbins` equal bins of a 1/2/5 x 10^n width."""
    return views.depth_histogram(quake_snapshot_24h(spark, data_dir, now), maxbins)


def magnitude_vs_depth(spark, data_dir, now=QUAKE_REPLAY_NOW):
    """Depth, magnitude, region and time of every snapshot quake."""
    return views.magnitude_vs_depth(quake_snapshot_24h(spark, data_dir, now))


# Quake feed.

def quake_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid feature appearances as a Parquet table and return it."""
    landed = quakes.land_quake_features(_t(spark, data_dir, "quake_polls"))
    return materialize(landed, f"{work_dir(spark, 'quake_feed_landing')}/landed")


def quake_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed polls and invalid feature appearances, each with its reason."""
    return quakes.quake_rejects(_t(spark, data_dir, "quake_polls"))


def first_valid_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid version of every quake id, in poll order."""
    return quakes.first_valid_quakes(quakes.land_quake_features(_t(spark, data_dir, "quake_polls")))


def region_magnitude_summary(spark, data_dir, min_mag: float = 3.5):
    """Published quakes per region: counts, alerts and magnitude statistics."""
    return summaries.region_magnitude_summary(first_valid_quakes(spark, data_dir), min_mag)


def quake_country_counts(spark, data_dir):
    """Published quakes per country of the nearest place, with the largest magnitude."""
    return summaries.country_counts(first_valid_quakes(spark, data_dir), _t(spark, data_dir, "places"))


def quake_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quake's first appearance and the later ones that changed its magnitude, status or location."""
    return quakes.revision_history(quakes.land_quake_features(_t(spark, data_dir, "quake_polls")))


def _merged_catalog(spark, data_dir) -> str:
    store = work_dir(spark, "quake_catalog")
    catalog.merge_polls(spark, _t(spark, data_dir, "quake_polls"), store)
    return store


def quake_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog after merging every poll into a new one."""
    return catalog.read_catalog(spark, _merged_catalog(spark, data_dir))


def quake_catalog_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every poll merged into a new catalog added, revised and left unchanged."""
    return catalog.read_versions(spark, _merged_catalog(spark, data_dir))


def quake_aftershocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quake of the catalog with the stronger, earlier quake that it follows, null for independent ones."""
    return mainshocks(quake_catalog_merge(spark, data_dir).withColumn("at", iso_instant("time_str")))


# Fire feed.

def fire_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every feed row as a typed Parquet table and return it."""
    landed = fires.land_fire_rows(_t(spark, data_dir, "fire_detections"), _t(spark, data_dir, "fire_fetches"))
    return materialize(landed, f"{work_dir(spark, 'fire_feed_landing')}/landed")


def fire_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose acquisition date and time form no valid instant."""
    return fires.fire_rejects(_t(spark, data_dir, "fire_detections"))


def fire_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every detection across fetches, with its delivery count."""
    return fires.first_sightings(_t(spark, data_dir, "fire_detections"), _t(spark, data_dir, "fire_fetches"))


def fire_country_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest gazetteer place, its country and distance for every detection."""
    index = PlaceIndex(_t(spark, data_dir, "places"))
    rows = _t(spark, data_dir, "fire_detections").select("fetch_id", "row_no", "latitude", "longitude")
    return index.nearest(rows).select("fetch_id", "row_no", "place_id", "cc", "distance_km")


def fire_activity_forecast(spark: SparkSession, data_dir: str, day: str = "2024-01-29") -> DataFrame:
    """Chance of a fire detection on `day` per whole-degree cell, with what was then observed."""
    fetched = _t(spark, data_dir, "fire_fetches").select("fetch_id", "fetched_at")
    return fire_forecast(fire_first_sightings(spark, data_dir).join(fetched, "fetch_id"), day)


def fire_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires instead of pixels: detections joined over 1 km and 24 hours. Which incident each belongs to is kept as a table."""
    members = assign_incidents(fire_first_sightings(spark, data_dir))
    return summarize_incidents(materialize(members, f"{work_dir(spark, 'fire_incidents')}/members"))


def fire_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: delivery lag of first sightings and the fresh share."""
    return summaries.delivery_lag(_t(spark, data_dir, "fire_detections"), _t(spark, data_dir, "fire_fetches"))


def hazard_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published quakes per origin day and first fire sightings per acquisition day."""
    return summaries.daily_counts(first_valid_quakes(spark, data_dir), fire_first_sightings(spark, data_dir))


# Topics.

def quake_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per key of the quake topic; tombstoned keys disappear."""
    return topics.compact(read_topic(spark, f"{data_dir.rstrip('/')}/topic_records.parquet", QUAKE_TOPIC))


# Publishers.

def quake_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every poll once through a fresh checkpoint; return the messages."""
    from hazardlake.streaming.publish import published_quakes, run_quake_publisher
    ck = work_dir(spark, "quake_feed_publish")
    run_quake_publisher(spark, _t(spark, data_dir, "quake_polls"), ck)
    return published_quakes(spark, ck).select(*QUAKE_FIELDS)


def fire_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every fetch once through a fresh checkpoint; return the messages."""
    from hazardlake.streaming.publish import published_fires, run_fire_publisher
    ck = work_dir(spark, "fire_feed_publish")
    run_fire_publisher(spark, _t(spark, data_dir, "fire_detections"), _t(spark, data_dir, "fire_fetches"), ck)
    return published_fires(spark, ck).select("fetch_id", "key", *FIRE_FIELDS)


def feeds_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds, deliver the messages to a folder that stands for the broker, and return what arrived there."""
    from hazardlake.streaming.delivery import carry_feeds, folder_sink, read_delivered
    root = work_dir(spark, "feeds_to_topics")
    carry_feeds(spark, _t(spark, data_dir, "quake_polls"), _t(spark, data_dir, "fire_detections"),
                _t(spark, data_dir, "fire_fetches"), f"{root}/publishers", folder_sink(f"{root}/topics"))
    return read_delivered(spark, f"{root}/topics")


def fire_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for the detections that the fire publisher left out as too old or over its cap, delivered to a folder."""
    from hazardlake.streaming.delivery import deliver_fires, folder_sink
    from hazardlake.streaming.publish import backfilled_fires, run_fire_backfill, run_fire_publisher
    root = work_dir(spark, "fire_topic_backfill")
    feed = _t(spark, data_dir, "fire_detections"), _t(spark, data_dir, "fire_fetches")
    run_fire_publisher(spark, *feed, f"{root}/publisher")
    run_fire_backfill(spark, *feed, f"{root}/publisher", f"{root}/backfill")
    deliver_fires(spark, f"{root}/backfill", folder_sink(f"{root}/topics"))
    return backfilled_fires(spark, f"{root}/backfill").select(
        "key", "reason", "fetch_id", "row_no", "acq_datetime", "latitude", "longitude")


QUAKE_FIELDS = ["id", "place", "magnitude", "magType", "time", "time_str", "longitude", "latitude", "depth",
                "tsunami", "sig", "type", "status", "gap", "rms"]
FIRE_FIELDS = ["latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time", "satellite",
               "confidence", "version", "type", "daynight", "location"]


def seismic_hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells ranked by the chance of an M4.5+ quake within 30 days."""
    from hazardlake.operators.forecast import hotspot_forecast
    return hotspot_forecast(first_valid_quakes(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, quake_now=QUAKE_REPLAY_NOW,
                      fire_now=FIRE_REPLAY_NOW) -> DataFrame:
    """Load both snapshots once and return every view as (view, row JSON)."""
    wd = work_dir(spark, "dashboard_refresh")
    qs = materialize(quake_snapshot_24h(spark, data_dir, quake_now), f"{wd}/quake_snapshot")
    fs = materialize(fire_snapshot_24h(spark, data_dir, fire_now), f"{wd}/fire_snapshot")
    return views.all_views(qs, fs)
