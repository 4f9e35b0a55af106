"""Stream jobs over the stored topic dump of one data folder.

Each job streams the topic from the earliest offset to its current end
(an available-now trigger), with its checkpoint and output in a fresh
folder under the session's checkpoint root, and returns the committed
output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.geocode import PlaceIndex
from hazardlake.session import work_dir
from hazardlake.sources.tables import read_table
from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC, stream_topic
from hazardlake.streaming import counts
from hazardlake.streaming.alerts import fire_alerts, fire_level_alerts, quake_alerts
from hazardlake.streaming.archive import (
    DECODERS, decoded_stream, read_archive_by_day, read_topic_archive, start_archive_by_day,
    start_topic_archive,
)
from hazardlake.streaming.dedup import FIRST_RECORD, first_record_per_key
from hazardlake.streaming.board import refresh_dashboard, shown_records
from hazardlake.streaming.monitor import MonitorPaths, run_until_any_stops, start_monitor
from hazardlake.streaming.notify import read_notifications, start_notifications
from hazardlake.streaming.sinks import read_change_log, start_change_log, start_parquet


def topic_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/topic_records.parquet"


def _archive(spark, data_dir, topic, name):
    wd = work_dir(spark, name)
    q = start_topic_archive(spark, topic_path(data_dir), topic, f"{wd}/archive", f"{wd}/checkpoint")
    q.awaitTermination()
    return read_topic_archive(spark, f"{wd}/archive", topic)


def quake_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the quake topic, decoded and archived once to CSV."""
    return _archive(spark, data_dir, QUAKE_TOPIC, "quake_topic_archive")


def fire_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the fire topic, decoded and archived once to CSV."""
    return _archive(spark, data_dir, FIRE_TOPIC, "fire_topic_archive")


def _by_day(spark, data_dir, topic, name):
    wd = work_dir(spark, name)
    q = start_archive_by_day(spark, topic_path(data_dir), topic, f"{wd}/table", f"{wd}/checkpoint")
    q.awaitTermination()
    return read_archive_by_day(spark, f"{wd}/table", topic)


def quake_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quake archive as Parquet partitioned by UTC event date."""
    return _by_day(spark, data_dir, QUAKE_TOPIC, "quake_archive_by_day")


def fire_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fire archive as Parquet partitioned by acquisition date."""
    return _by_day(spark, data_dir, FIRE_TOPIC, "fire_archive_by_day")


def quake_snapshot_by_day(spark: SparkSession, data_dir: str, now="2024-01-31T00:00:00+00:00") -> DataFrame:
    """The 24-hour quake table read from the date-partitioned archive, which
    prunes every partition older than the previous UTC date."""
    from hazardlake.operators.snapshot import quake_snapshot_from_daily
    wd = work_dir(spark, "quake_snapshot_by_day")
    q = start_archive_by_day(spark, topic_path(data_dir), QUAKE_TOPIC, f"{wd}/table", f"{wd}/checkpoint")
    q.awaitTermination()
    return quake_snapshot_from_daily(read_archive_by_day(spark, f"{wd}/table", QUAKE_TOPIC), now)


def _alerts(spark, data_dir, topic, alerts, name):
    wd = work_dir(spark, name)
    df = alerts(decoded_stream(spark, topic_path(data_dir), topic))
    start_parquet(df, f"{wd}/alerts", f"{wd}/checkpoint", name=name).awaitTermination()
    return spark.read.schema(DECODERS[topic][1]).parquet(f"{wd}/alerts")


def quake_alert_stream(spark: SparkSession, data_dir: str, min_mag: float = 3.5) -> DataFrame:
    """Quake records above `min_mag` (NaN included), streamed to an alert table."""
    return _alerts(spark, data_dir, QUAKE_TOPIC, lambda d: quake_alerts(d, min_mag), "quake_alert_stream")


def fire_alert_stream(spark: SparkSession, data_dir: str, level: str = "nominal") -> DataFrame:
    """Fire records whose confidence text equals `level`, streamed to an alert table."""
    return _alerts(spark, data_dir, FIRE_TOPIC, lambda d: fire_alerts(d, level), "fire_alert_stream")


def fire_confidence_alerts(spark: SparkSession, data_dir: str, level: str = "nominal") -> DataFrame:
    """Fire records whose confidence class (from VIIRS codes or MODIS
    percentages) equals `level`, streamed to an alert table."""
    wd = work_dir(spark, "fire_confidence_alerts")
    df = fire_level_alerts(decoded_stream(spark, topic_path(data_dir), FIRE_TOPIC), level)
    start_parquet(df, f"{wd}/alerts", f"{wd}/checkpoint", name="fire_confidence_alerts").awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{wd}/alerts")


def _counted(spark, df, keys, schema, name):
    wd = work_dir(spark, name)
    start_change_log(df, f"{wd}/log", f"{wd}/checkpoint", name=name).awaitTermination()
    return read_change_log(spark, f"{wd}/log", keys, schema)


def quake_minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quake records per one-minute event-time window, no record dropped as late."""
    df = counts.minute_counts(decoded_stream(spark, topic_path(data_dir), QUAKE_TOPIC))
    return _counted(spark, df, ["window_start", "window_end"],
                    "window_start timestamp, window_end timestamp, records bigint", "quake_minute_counts")


def region_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of quake records per region."""
    df = counts.region_counts(decoded_stream(spark, topic_path(data_dir), QUAKE_TOPIC))
    return _counted(spark, df, ["region"], "region string, records bigint", "region_counts")


def fire_country_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of fire records per country of the nearest place."""
    index = PlaceIndex(read_table(spark, data_dir, "places"))
    df = counts.country_counts(decoded_stream(spark, topic_path(data_dir), FIRE_TOPIC), index)
    return _counted(spark, df, ["cc"], "cc string, records bigint", "fire_country_counts")


def _dedup(spark, data_dir, topic, name):
    df = first_record_per_key(stream_topic(spark, topic_path(data_dir), topic))
    return _counted(spark, df, ["key"], FIRST_RECORD, name)


def quake_topic_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First (lowest-offset) record of every key of the quake topic."""
    return _dedup(spark, data_dir, QUAKE_TOPIC, "quake_topic_dedup")


def fire_topic_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First (lowest-offset) record of every key of the fire topic."""
    return _dedup(spark, data_dir, FIRE_TOPIC, "fire_topic_dedup")


def quake_notifications(spark: SparkSession, data_dir: str, min_mag: float = 3.5,
                        radius_km: float = 100.0) -> DataFrame:
    """Notices to every place within `radius_km` of a quake above `min_mag`, on its first alert only."""
    folder = work_dir(spark, "quake_notifications")
    alerts = quake_alerts(decoded_stream(spark, topic_path(data_dir), QUAKE_TOPIC), min_mag)
    start_notifications(alerts, read_table(spark, data_dir, "places"), folder, radius_km).awaitTermination()
    return read_notifications(spark, folder)


def topics_to_dashboard(spark: SparkSession, data_dir: str, now="2024-01-30T12:00:00+00:00") -> DataFrame:
    """Archive both topics by day and return the records that the dashboard built from them shows."""
    board = refresh_dashboard(spark, topic_path(data_dir), read_table(spark, data_dir, "places"),
                              work_dir(spark, "topics_to_dashboard"), now)
    return shown_records(board)


def hazard_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four streams to the end of the topic; report rows archived."""
    wd = work_dir(spark, "hazard_stream_monitor")
    paths = MonitorPaths(f"{wd}/earthquake_stream", f"{wd}/wildfire_stream", f"{wd}/quake_alerts", f"{wd}/fire_alerts",
                         f"{wd}/checkpoints")
    queries = start_monitor(spark, topic_path(data_dir), paths)
    run_until_any_stops(queries, drain=True)
    q = read_topic_archive(spark, paths.quake_archive, QUAKE_TOPIC).select(F.lit("earthquake_stream").alias("stream"))
    f = read_topic_archive(spark, paths.fire_archive, FIRE_TOPIC).select(F.lit("wildfire_stream").alias("stream"))
    return q.unionByName(f).groupBy("stream").agg(F.count(F.lit(1)).alias("rows"))
