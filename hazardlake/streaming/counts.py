"""Running counts over the decoded topic streams.

No watermark is set, so no record is dropped for lateness; state holds one
row per group (a minute, a region or a country), which is bounded by the
groups, not by the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.text import region_of
from hazardlake.operators.geocode import PlaceIndex


def minute_counts(decoded: DataFrame) -> DataFrame:
    """Records per tumbling one-minute event-time window (UTC-aligned)."""
    w = F.window("event_time", "1 minute")
    return (decoded.where(F.col("event_time").isNotNull()).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"))


def region_counts(decoded: DataFrame) -> DataFrame:
    """Records per region of `place`; records without an id are ignored."""
    return (decoded.where(F.col("id").isNotNull()).groupBy(region_of("place").alias("region"))
            .agg(F.count(F.lit(1)).alias("records")))


def country_counts(decoded: DataFrame, index: PlaceIndex) -> DataFrame:
    """Records per country of the nearest place; stream-static lookups only."""
    located = index.nearest(decoded.select("latitude", "longitude"))
    return located.groupBy("cc").agg(F.count(F.lit(1)).alias("records"))
