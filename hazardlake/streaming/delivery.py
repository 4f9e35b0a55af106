"""Delivery of published messages to a topic, at least once.

The committed runs of a publisher are its outbox. A delivery hands the
messages of all runs not delivered yet to a sink and only then records the
last of them. When the sink fails, or the job stops before that record, the
next delivery hands over the same messages again, with the same keys and
values. So none is lost, and a reader that keeps one message per key sees each once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlake.streaming import publish

#: Takes messages as rows of topic, key, source_id (the poll or fetch that brought it) and value; returns once they are stored.
Sink = Callable[[DataFrame], None]
MESSAGE = "topic string, key string, source_id bigint, value string"


def broker_sink(**options: str) -> Sink:
    """Write to the topics of a Kafka broker; `options` are those of Spark's Kafka writer, such as `kafka.bootstrap.servers`."""
    return lambda messages: messages.select("topic", "key", "value").write.format("kafka").options(**options).save()


def folder_sink(path: str) -> Sink:
    """Append to a folder of Parquet files, which `read_delivered` reads."""
    return lambda messages: messages.write.mode("append").parquet(path, compression="zstd")


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Every message that reached a folder, once even if it was delivered again."""
    try:
        found = spark.read.schema(MESSAGE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MESSAGE)
    return found.dropDuplicates(["topic", "key"])


def _deliver(spark: SparkSession, checkpoint: str, schema: str, source: str, sink: Sink) -> bool:
    outbox = publish.PublisherCheckpoint(spark, checkpoint)
    last, delivered = outbox.last(), outbox.last("deliveries")
    done = -1 if delivered is None else delivered["run"]
    if last is None or last["run"] <= done:
        return False
    sink(outbox.rows("messages", schema, last, done).select(
        "topic", F.col("key").cast("string").alias("key"), F.col(source).alias("source_id"), F.col("value").cast("string").alias("value")))
    outbox.commit(last["run"], {}, "deliveries")
    return True


def deliver_quakes(spark: SparkSession, checkpoint: str, sink: Sink) -> bool:
    """Deliver what the quake publisher with this checkpoint committed since the last delivery; false if there was nothing."""
    return _deliver(spark, checkpoint, publish.QUAKE_MESSAGE_SCHEMA, "poll_id", sink)


def deliver_fires(spark: SparkSession, checkpoint: str, sink: Sink) -> bool:
    """The same for a fire publisher or a fire backfill."""
    return _deliver(spark, checkpoint, publish.FIRE_MESSAGE_SCHEMA, "fetch_id", sink)


def carry_feeds(spark: SparkSession, polls: DataFrame, detections: DataFrame, fetches: DataFrame, checkpoint: str, sink: Sink,
                max_polls: int | None = None, max_fetches: int | None = None) -> None:
    """Publish the next polls and fetches (all pending by default) and deliver them, with whatever an earlier run left undelivered."""
    publish.run_quake_publisher(spark, polls, f"{checkpoint}/quakes", max_polls)
    deliver_quakes(spark, f"{checkpoint}/quakes", sink)
    publish.run_fire_publisher(spark, detections, fetches, f"{checkpoint}/fires", max_fetches)
    deliver_fires(spark, f"{checkpoint}/fires", sink)
