"""First record of every key of a topic, kept in checkpointed state.

A streaming aggregation keeps, per key, the record with the lowest offset
(`min_by` on the offset). Records of one key are combined map-side before the
shuffle, so a key that holds a large share of the topic never lands whole
in one task, and the answer does not depend on the order in which records
arrive. No watermark is set: a record is never dropped for lateness.

State also keeps when the first record and the last one came, by the clock of
their micro-batches. Only keys whose first record came with the current batch
are passed on, so a key is given once, however often it recurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_RECORD = "key string, offset bigint, value string"


def first_record_per_key(records: DataFrame) -> DataFrame:
    """Per key: (key, offset, value) of its lowest-offset record.

    In a stream in update mode, a key comes again only if a record of a still
    lower offset arrives later.
    """
    keyed = records.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"), "offset", F.col("value").cast("string").alias("value"),
        F.current_timestamp().alias("came"))  # the same for all rows of a micro-batch
    return (keyed.groupBy("key").agg(F.min_by(F.struct("offset", "value", "came"), "offset").alias("first"), F.max("came").alias("latest"))
            .where("first.came = latest")
            .select("key", F.col("first.offset").alias("offset"), F.col("first.value").alias("value")))
