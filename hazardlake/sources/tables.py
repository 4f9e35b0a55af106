"""Stored tables and the size-checked broadcast used for dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One Parquet table `<data_dir>/<name>.parquet`, optionally with a fixed schema.

    With a schema, columns and nested fields are matched by name and typed as
    declared; fields the files lack read as null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_few(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast if it has at most `max_rows` rows.

    The planner's own threshold is in bytes and soon passed by a narrow table;
    then the join would shuffle the large side. `df` must be cheap to count.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def anti_join_seen(new: DataFrame, seen: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of `new` whose `key` is not in the (large, growing) `seen` table.

    `new` must be a stored table or otherwise cheap to recount. When it has
    at most `max_broadcast_rows` distinct keys, its keys are broadcast and
    probed against `seen` map-side (a scan, no shuffle of `seen`); only the
    few hits come back to anti-join `new`. Larger inputs, such as a first
    backfill, use the plain shuffle anti-join. The range of the new keys goes
    to the scan of `seen` as literals: where keys begin with a date, it skips the files of other days.
    """
    keys = new.select(key).distinct()
    n, least, most = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    seen = seen.where(F.col(key).between(least, most))
    if n > max_broadcast_rows:
        return new.join(seen.select(key), key, "left_anti")
    hits = seen.select(key).join(F.broadcast(keys), key, "left_semi").distinct()
    return new.join(F.broadcast(hits), key, "left_anti")
