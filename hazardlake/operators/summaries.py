"""Per-region, per-country and per-day summaries of published events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.text import region_of
from hazardlake.functions.timefmt import iso_instant_sql, utc_date
from hazardlake.operators.geocode import PlaceIndex


def _finite_or_null(c: str) -> F.Column:
    return F.when(~F.isnan(c), F.col(c))


def region_magnitude_summary(quakes: DataFrame, min_mag: float = 3.5) -> DataFrame:
    """Counts, alerts (NaN counts as above) and magnitude statistics per region."""
    mag = F.col("magnitude")
    return (quakes.withColumn("region", region_of("place")).groupBy("region").agg(
        F.count(F.lit(1)).alias("quakes"),
        F.count(F.when(mag > F.lit(min_mag), F.lit(1))).alias("alerts"),
        F.avg(_finite_or_null("magnitude")).alias("mean_magnitude"),
        F.max(_finite_or_null("magnitude")).alias("max_magnitude")))


def country_counts(quakes: DataFrame, places: DataFrame | PlaceIndex) -> DataFrame:
    """Quakes per country of the nearest place, with the largest finite magnitude."""
    index = places if isinstance(places, PlaceIndex) else PlaceIndex(places)
    return (index.nearest(quakes.select("latitude", "longitude", "magnitude")).groupBy("cc").agg(
        F.count(F.lit(1)).alias("quakes"), F.max(_finite_or_null("magnitude")).alias("max_magnitude")))


def daily_counts(quakes: DataFrame, sightings: DataFrame) -> DataFrame:
    """Events per UTC day and hazard: quakes by origin day, fires by acquisition day."""
    q = (quakes.select(utc_date(iso_instant_sql("time_str")).alias("day"))
         .where(F.col("day").isNotNull()).withColumn("hazard", F.lit("earthquake")))
    f = (sightings.where(F.col("acq_datetime").isNotNull())
         .select(utc_date("acq_datetime").alias("day")).withColumn("hazard", F.lit("wildfire")))
    return q.unionByName(f).groupBy("day", "hazard").agg(F.count(F.lit(1)).alias("events"))


def delivery_lag(detections: DataFrame, fetches: DataFrame, fresh_hours: int = 2,
                 accuracy: int = 10_000) -> DataFrame:
    """How late detections reach their first delivery, per product and UTC day.

    Lag = `fetched_at` of the first delivery minus the acquisition instant, in
    minutes, over first sightings with a valid time. `fresh_share` is the
    share delivered within `fresh_hours` (what the publisher can still send).
    Quantiles are approximate with bounded memory per group (relative rank
    error about 1 / accuracy), so a day holding most detections is not
    collected into one place.
    """
    from hazardlake.operators.fires import delivery_order, normalize_fires, with_fetch
    rows = normalize_fires(with_fetch(detections, fetches))
    first = (rows.groupBy("event_key")
             .agg(F.min_by(F.struct("product", "fetched_at", "acq_datetime"), delivery_order()).alias("m"))
             .select("m.*").where(F.col("acq_datetime").isNotNull()))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("acq_datetime")) / 60_000_000.0
    return (first.select("product", utc_date("acq_datetime").alias("day"), lag.alias("lag_min"))
            .groupBy("product", "day").agg(
                F.count(F.lit(1)).alias("detections"),
                F.percentile_approx("lag_min", 0.5, accuracy).alias("median_lag_min"),
                F.percentile_approx("lag_min", 0.9, accuracy).alias("p90_lag_min"),
                F.max("lag_min").alias("max_lag_min"),
                F.avg(F.when(F.col("lag_min") <= fresh_hours * 60, 1.0).otherwise(0.0)).alias("fresh_share")))
