"""Run both topic archives and both alert streams together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC
from hazardlake.streaming.alerts import fire_alerts, quake_alerts
from hazardlake.streaming.archive import decoded_stream, start_topic_archive
from hazardlake.streaming.sinks import start_parquet


@dataclass
class MonitorPaths:
    quake_archive: str
    fire_archive: str
    quake_alerts: str
    fire_alerts: str
    checkpoints: str


def start_monitor(spark: SparkSession, source: str | DataFrame, paths: MonitorPaths, trigger: str | None = None,
                  min_mag: float = 3.5, level: str = "nominal") -> list[StreamingQuery]:
    """Start the two archives and the two alert streams, which append every alert to a table."""
    ck = paths.checkpoints.rstrip("/")
    return [
        start_topic_archive(spark, source, QUAKE_TOPIC, paths.quake_archive, f"{ck}/quake_archive", trigger),
        start_topic_archive(spark, source, FIRE_TOPIC, paths.fire_archive, f"{ck}/fire_archive", trigger),
        start_parquet(quake_alerts(decoded_stream(spark, source, QUAKE_TOPIC), min_mag),
                      paths.quake_alerts, f"{ck}/quake_alerts", trigger=trigger, name="quake_alerts"),
        start_parquet(fire_alerts(decoded_stream(spark, source, FIRE_TOPIC), level),
                      paths.fire_alerts, f"{ck}/fire_alerts", trigger=trigger, name="fire_alerts"),
    ]


def run_until_any_stops(queries: list[StreamingQuery], drain: bool = False) -> None:
    """Block until one of `queries` ends, then stop the rest; if one failed, raise its error.

    With `drain`, queries that end on their own (available-now triggers) are
    first allowed to finish. Other streams of the session don't matter.
    """
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
        for q in queries:
            if drain or not q.isActive:
                q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
