"""The dashboard's recent tables, built from the archive scans."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.text import region_of
from hazardlake.functions.timefmt import iso_instant, midnight_of_date
from hazardlake.operators.geocode import PlaceIndex

LOOKBACK = timedelta(hours=24)


def as_instant(now) -> datetime:
    """An aware UTC datetime from a datetime or ISO text."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def _finite(*cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def _position(archive: DataFrame) -> list[str]:
    """What identifies an archive row: its line in a file, or its record in the topic."""
    return ["path", "line_no"] if "path" in archive.columns else ["partition", "offset"]


def quake_snapshot(archive: DataFrame, now) -> DataFrame:
    """Quakes of the last 24 hours before `now` (no upper bound), with a region.

    Rows lacking a finite magnitude, latitude or longitude, or a parseable
    `time_str`, are dropped; duplicates stay.
    """
    cutoff = as_instant(now) - LOOKBACK
    return (archive.where(_finite("magnitude", "latitude", "longitude"))
            .withColumn("time_str", iso_instant("time_str"))
            .where(F.col("time_str") > F.lit(cutoff))
            .select(*_position(archive), "id", "place", "magnitude", "latitude", "longitude",
                    "depth", "time_str", region_of("place").alias("region")))


def recent_fires(archive: DataFrame, now) -> DataFrame:
    """Fires whose acquisition day (midnight UTC) is after `now` minus 24 hours.

    So only the current UTC date onward survives.
    """
    cutoff = as_instant(now) - LOOKBACK
    return (archive.where(_finite("latitude", "longitude"))
            .withColumn("acq_day", midnight_of_date("acq_date"))
            .where(F.col("acq_day") > F.lit(cutoff))
            .select(*_position(archive), "latitude", "longitude", "brightness", "confidence", "acq_day"))


def fire_snapshot(archive: DataFrame, places: DataFrame | PlaceIndex, now) -> DataFrame:
    """The recent fires, each with the country of its nearest gazetteer place."""
    index = places if isinstance(places, PlaceIndex) else PlaceIndex(places)
    return index.nearest(recent_fires(archive, now)).select(
        *_position(archive), "latitude", "longitude", "brightness", "confidence", "acq_day",
        F.col("cc").alias("country_code"))


def quake_snapshot_from_daily(daily: DataFrame, now) -> DataFrame:
    """The 24-hour quake table from the date-partitioned archive.

    Only the partitions of the UTC dates from `now - 24h` onward are read: the
    partition filter is a superset of the time filter, which is then applied
    exactly as for the CSV archive. Rows carry partition and offset in place
    of path and line number.
    """
    cutoff = as_instant(now) - LOOKBACK
    return quake_snapshot(daily.where(F.col("event_date") >= F.lit(cutoff.date())), now)


def fire_snapshot_from_daily(daily: DataFrame, places: DataFrame | PlaceIndex, now) -> DataFrame:
    """The recent fires from the date-partitioned archive, reading only the dates they can have."""
    cutoff = as_instant(now) - LOOKBACK
    return fire_snapshot(daily.where(F.col("event_date") >= F.lit(cutoff.date())), places, now)
