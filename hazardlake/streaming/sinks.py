"""Sinks and runners shared by the streaming jobs.

Append streams use the built-in file sinks, which commit each micro-batch
in the sink's metadata log; a batch read of the sink folder sees committed
files only. Aggregations run in update mode into a change log: each
micro-batch writes its updated rows to a fresh folder named by batch id and
attempt (nothing is overwritten; a replayed batch writes the same rows
again), and the current result is the last logged row of every key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# CSV archive dialect: backslash escapes, unquoted empty field = null,
# quoted empty field = empty string, microsecond timestamps.
_NULL_TOKEN = "\u0001"
CSV_WRITE_OPTIONS = {"header": "false", "escape": "\\", "quote": '"',
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "false", "escape": "\\", "quote": '"', "nullValue": _NULL_TOKEN,
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "mode": "PERMISSIVE"}


def trigger_kwargs(trigger: str | None) -> dict:
    """`available` drains what is there now; otherwise a processing interval."""
    if trigger in (None, "available"):
        return {"availableNow": True}
    return {"processingTime": trigger}


def start_csv_archive(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Append rows to a headerless CSV folder, exactly once per record."""
    w = (df.writeStream.format("csv").options(**CSV_WRITE_OPTIONS).option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger_kwargs(trigger)))
    return (w.queryName(name) if name else w).start()


def read_csv_archive(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def start_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder, optionally partitioned, exactly once."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger_kwargs(trigger)))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return (w.queryName(name) if name else w).start()


def start_console(df: DataFrame, checkpoint: str, trigger: str | None = None,
                  name: str | None = None, rows: int = 20) -> StreamingQuery:
    """A preview on the console: the first `rows` rows of each micro-batch, untruncated."""
    w = (df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger_kwargs(trigger)))
    return (w.queryName(name) if name else w).start()


def start_change_log(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Run an aggregation in update mode, logging each batch's changed rows."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.parquet(f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"))

    w = (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .outputMode("update").trigger(**trigger_kwargs(trigger)))
    return (w.queryName(name) if name else w).start()


def read_change_log(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest logged row of every key."""
    from pyspark.sql.utils import AnalysisException
    try:
        log = spark.read.option("basePath", path).parquet(f"{path}/batch=*/attempt=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c not in ("_batch", "batch", "attempt")]
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, "_v.*")
