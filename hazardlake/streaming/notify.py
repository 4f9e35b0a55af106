"""Notices to the places near strong quakes, one per quake and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardlake.operators.nearby import places_within
from hazardlake.sources.tables import anti_join_seen
from hazardlake.streaming.publish import PublisherCheckpoint
from hazardlake.streaming.sinks import trigger_kwargs

NOTICE = ("id string, place_id bigint, partition int, offset bigint, magnitude double, event_time timestamp, "
          "cc string, distance_km double")


def start_notifications(alerts: DataFrame, places: DataFrame, folder: str, radius_km: float = 100.0,
                        trigger: str | None = None) -> StreamingQuery:
    """Notify every place within `radius_km` of an alert's quake, on the quake's first alert only.

    The ids that have notified are kept with the notices and committed with
    them under the number of their micro-batch. A batch that runs again after
    a restart finds its commit and sends nothing.
    """
    spark = alerts.sparkSession

    def send(batch: DataFrame, number: int) -> None:
        done = PublisherCheckpoint(spark, folder)
        last = done.last()
        if last is not None and last["run"] >= number:
            return
        first = done.write("staged", number, batch.groupBy("id").agg(
            F.min_by(F.struct("partition", "offset", "magnitude", "event_time", "latitude", "longitude"),
                     F.struct("offset", "partition")).alias("alert")).select("id", "alert.*"))
        if last is not None:
            first = anti_join_seen(first, done.seen(last).withColumnRenamed("key", "id"), "id")
        done.write("notices", number, places_within(first, places, radius_km)
                   .select(*[column.split()[0] for column in NOTICE.split(", ")]))
        done.write("seen", number, first.select(F.col("id").alias("key")))
        done.commit(number, {})

    usable = alerts.where("id IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
                          " AND latitude IS NOT NULL AND longitude IS NOT NULL")
    return (usable.writeStream.foreachBatch(send).option("checkpointLocation", f"{folder}/stream")
            .queryName("quake_notifications").trigger(**trigger_kwargs(trigger)).start())


def read_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """All notices sent so far."""
    return PublisherCheckpoint(spark, folder).rows("notices", NOTICE)
