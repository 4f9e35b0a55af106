"""Batch operations on topic records: compaction and first-record-per-key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact(records: DataFrame) -> DataFrame:
    """Latest record of every (partition, key); a tombstone winner removes the key."""
    keyed = records.where(F.col("key").isNotNull()).select(
        "partition", F.col("key").cast("string").alias("key"), "offset",
        F.col("value").cast("string").alias("value"))
    return (keyed.groupBy("partition", "key")
            .agg(F.max_by(F.struct("offset", "value"), "offset").alias("w"))
            .where(F.col("w.value").isNotNull())
            .select("partition", "key", "w.offset", "w.value"))


def first_per_key(records: DataFrame) -> DataFrame:
    """The lowest-offset record of every key, whatever its value."""
    keyed = records.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"), "offset", F.col("value").cast("string").alias("value"))
    return (keyed.groupBy("key").agg(F.min_by(F.struct("offset", "value"), "offset").alias("w"))
            .select("key", "w.offset", "w.value"))
