"""Broker topic records: batch and stream readers, and message decoding.

Records have the source row layout of a topic reader (`key`, `value` bytes,
`topic`, `partition`, `offset`, `timestamp`, `timestampType`). A topic dump
is a Parquet file or a folder of Parquet files; streams read it with the file
source, which checkpoints which files each micro-batch consumed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from hazardlake.functions.timefmt import iso_instant, midnight_of_date
from hazardlake.schemas import FIRE_MESSAGE, QUAKE_MESSAGE, TOPIC_RECORD

QUAKE_TOPIC = "earthquakes"
FIRE_TOPIC = "wildfires"


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of topic records, optionally of one topic."""
    df = spark.read.schema(TOPIC_RECORD).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def stream_topic(spark: SparkSession, source: str | DataFrame, topic: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of topic records from the earliest offset.

    `source` is a streaming DataFrame in the record layout, such as that of a
    broker, or the path of a topic dump. A dump that is a single file is read
    as its folder filtered to that file name, since a stream watches a folder.
    """
    if isinstance(source, DataFrame):
        df = source
    else:
        reader = spark.readStream.schema(TOPIC_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if not _is_folder(spark, source):
            source, name = posixpath.split(source)
            reader = reader.option("pathGlobFilter", name)
        df = reader.parquet(source)
    return df.where(F.col("topic") == topic) if topic else df


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


# A number as JSON writes it.
_NUMBER = r"-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"


def _decode(records: DataFrame, fields: StructType) -> DataFrame:
    """The fields of each message, all null unless its value is one complete JSON object.

    The value is parsed as the only element of an array, which text after the
    object breaks. Where a text field holds a JSON number, the parser writes
    that number anew, so its own text is taken from the value.
    """
    text = F.col("value").cast("string")
    parsed = records.select("partition", "offset", text.alias("text"), F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(fields)).alias("m"))
    parsed = parsed.select("partition", "offset", "text", F.when(F.size("m") == 1, F.get("m", F.lit(0))).alias("m"))

    def field(name: str, kind: DataType) -> F.Column:
        value = F.col("m")[name]
        if not isinstance(kind, StringType):
            return value
        written = F.regexp_extract("text", rf'[{{,]\s*"{name}"\s*:\s*({_NUMBER})', 1)
        same = written.try_cast("double") == value.try_cast("double")
        return F.when(value.rlike(f"^{_NUMBER}$") & same, written).otherwise(value)
    return parsed.select("partition", "offset", *[field(f.name, f.dataType).alias(f.name) for f in fields])


def decode_quakes(records: DataFrame) -> DataFrame:
    """Quake messages as typed rows with `event_time` parsed from `time_str`.

    A missing field is null; a JSON number in a text field keeps its text; a
    null or malformed value gives all fields null.
    """
    return _decode(records, QUAKE_MESSAGE).withColumn("event_time", iso_instant("time_str"))


def decode_fires(records: DataFrame) -> DataFrame:
    """Fire messages as typed rows; `event_time` is midnight UTC of `acq_date`."""
    return _decode(records, FIRE_MESSAGE).withColumn("event_time", midnight_of_date("acq_date"))
