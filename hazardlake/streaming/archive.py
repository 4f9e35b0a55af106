"""Topic archives: decode each topic as a stream and append every record.

The CSV archive keeps the record's partition and offset ahead of the message
fields and its event time, so an archive can be checked for exactly-once
content; the Parquet archive is partitioned by event date so a reader of
one date touches only that date's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hazardlake.functions.timefmt import utc_date
from hazardlake.schemas import FIRE_ARCHIVE_FIELDS, QUAKE_ARCHIVE_FIELDS
from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC, decode_fires, decode_quakes, stream_topic
from hazardlake.streaming.sinks import read_csv_archive, start_csv_archive, start_parquet

_POSITION = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
QUAKE_ARCHIVE_ROW = T.StructType(_POSITION + [T.StructField(n, t) for n, t in QUAKE_ARCHIVE_FIELDS])
FIRE_ARCHIVE_ROW = T.StructType(_POSITION + [T.StructField(n, t) for n, t in FIRE_ARCHIVE_FIELDS])

DECODERS = {QUAKE_TOPIC: (decode_quakes, QUAKE_ARCHIVE_ROW), FIRE_TOPIC: (decode_fires, FIRE_ARCHIVE_ROW)}


def decoded_stream(spark: SparkSession, source: str | DataFrame, topic: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The decoded records of one topic, as a stream from the earliest offset."""
    decode, _ = DECODERS[topic]
    return decode(stream_topic(spark, source, topic, max_files_per_trigger))


def start_topic_archive(spark: SparkSession, source: str | DataFrame, topic: str, archive_path: str,
                        checkpoint: str, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every decoded record of a topic to a headerless CSV archive."""
    df = decoded_stream(spark, source, topic, max_files_per_trigger)
    return start_csv_archive(df, archive_path, checkpoint, trigger, name=f"{topic}_archive")


def read_topic_archive(spark: SparkSession, archive_path: str, topic: str) -> DataFrame:
    """Committed content of a CSV archive written by `start_topic_archive`."""
    _, schema = DECODERS[topic]
    return read_csv_archive(spark, archive_path, schema)


def start_archive_by_day(spark: SparkSession, source: str | DataFrame, topic: str, table_path: str,
                         checkpoint: str, trigger: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append decoded records to a Parquet table partitioned by `event_date`."""
    df = decoded_stream(spark, source, topic, max_files_per_trigger)
    df = df.withColumn("event_date", utc_date("event_time"))
    return start_parquet(df, table_path, checkpoint, ["event_date"], trigger, name=f"{topic}_by_day")


def read_archive_by_day(spark: SparkSession, table_path: str, topic: str,
                        event_date: str | None = None) -> DataFrame:
    _, schema = DECODERS[topic]
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("event_date", T.DateType())])) \
        .parquet(table_path)
    if event_date is not None:
        df = df.where(F.col("event_date") == F.lit(event_date).cast("date"))
    return df
