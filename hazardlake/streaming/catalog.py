"""The quake catalog as a stored table with one version per merged poll.

A merge takes the polls after the last one merged and writes three tables:
what each poll did to the catalog (`versions`), the rows it touched as they
were afterwards (`changes`), and the whole catalog after the last poll
(`catalog`). Runs are committed like those of the feed publishers, so an
interrupted merge leaves no trace. The catalog as of any version is the
catalog before that version's run plus the run's changes up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.operators.quakes import CATALOG_FIELDS, land_quake_features, succeeded
from hazardlake.operators.totals import running_totals
from hazardlake.streaming.publish import PublisherCheckpoint, next_chunk

CATALOG = ("id string, place string, magnitude double, magType string, time_str string, longitude double, "
           "latitude double, depth double, status string, updated bigint, first_poll_id bigint, "
           "last_poll_id bigint, appearances bigint")
VERSION = ("poll_id bigint, fetched_at timestamp, version bigint, added bigint, revised bigint, "
           "unchanged bigint, catalog_size bigint")
_COLUMNS = [column.split()[0] for column in CATALOG.split(", ")]


def merge_polls(spark: SparkSession, polls: DataFrame, store: str, max_polls: int | None = None) -> dict | None:
    """Merge the next `max_polls` polls (all pending when None) into the catalog at `store`.

    The last valid appearance of an id wins. Polls up to the last merged one
    are skipped, so merging a poll again changes nothing. Returns the marker
    of the run, or None when no poll was pending.
    """
    checkpoint = PublisherCheckpoint(spark, store)
    last = checkpoint.last()
    chunk, marker = next_chunk(polls.select("poll_id", "fetched_at", "http_status", "features"),
                               "fetched_at", "poll_id", last, max_polls)
    if marker is None:
        return None
    run = 0 if last is None else last["run"] + 1
    seen = checkpoint.write("seen", run, land_quake_features(chunk).groupBy("id", "fetched_at", "poll_id").agg(
        F.max_by(F.struct(*CATALOG_FIELDS), "position").alias("now"), F.count(F.lit(1)).alias("n")))
    catalog = read_catalog(spark, store)
    changes = checkpoint.write("changes", run, _changes(catalog, seen))
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*_COLUMNS[1:]), F.struct("fetched_at", "poll_id")).alias("row"))
    checkpoint.write("catalog", run, catalog.join(changes.select("id").distinct(), "id", "left_anti")
                     .unionByName(latest.select("id", "row.*")))

    counts = changes.groupBy("poll_id").agg(*[F.count_if(F.col("change") == kind).alias(kind)
                                              for kind in ("added", "revised", "unchanged")])
    merged = chunk.where(succeeded()).select("poll_id", "fetched_at").join(counts, "poll_id", "left").fillna(0)
    merged = running_totals(merged, "fetched_at", "poll_id", {"version": F.lit(1), "catalog_size": F.col("added")})
    before = last or {"version": 0, "size": 0}
    versions = checkpoint.write("versions", run, merged.withColumns({
        "version": F.col("version") + before["version"], "catalog_size": F.col("catalog_size") + before["size"]}))
    top = versions.agg(F.max("version"), F.max("catalog_size")).first()
    marker |= {"version": top[0] or before["version"], "size": top[1] or before["size"]}
    checkpoint.commit(run, marker)
    return marker


def _changes(catalog: DataFrame, seen: DataFrame) -> DataFrame:
    """The catalog row of every id after each poll that held it, and whether the poll added or revised it."""
    known = catalog.join(seen.select("id").distinct(), "id", "left_semi").select(
        "id", F.lit(None).cast("timestamp").alias("fetched_at"), F.col("last_poll_id").alias("poll_id"),
        F.struct(*CATALOG_FIELDS).alias("now"), F.col("appearances").alias("n"), "first_poll_id")
    # Stored rows have no fetch time here, which sorts them first.
    by_id = Window.partitionBy("id").orderBy("fetched_at", "poll_id")
    upto = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = seen.withColumn("first_poll_id", F.col("poll_id")).unionByName(known).withColumns({
        "before": F.lag("now").over(by_id), "first_poll_id": F.first("first_poll_id").over(upto),
        "appearances": F.sum("n").over(upto)})
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").eqNullSafe(F.col("before")), "unchanged")
              .otherwise("revised"))
    return (rows.where("fetched_at IS NOT NULL").withColumn("last_poll_id", F.col("poll_id"))
            .select("fetched_at", "poll_id", change.alias("change"), "id", "now.*", *_COLUMNS[-3:]))


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """One row per merged poll: its version, and how many ids it added, revised and left as they were."""
    return PublisherCheckpoint(spark, store).rows("versions", VERSION)


def read_catalog(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The stored catalog, as of its latest or an earlier version; empty before the first merge."""
    checkpoint = PublisherCheckpoint(spark, store)
    last = checkpoint.last()
    empty = spark.createDataFrame([], CATALOG)
    if last is None or version == 0:
        return empty
    if version is None or version >= last["version"]:
        return spark.read.schema(CATALOG).parquet(checkpoint.path("catalog", last))
    poll = F.struct("fetched_at", "poll_id")
    at = read_versions(spark, store).where(F.col("version") == version).select(poll.alias("at"))
    commit = checkpoint.first_commit("version", version)
    earlier = checkpoint.first_commit("run", commit["run"] - 1) if commit["run"] else None
    base = empty if earlier is None else spark.read.schema(CATALOG).parquet(checkpoint.path("catalog", earlier))
    changes = spark.read.parquet(checkpoint.path("changes", commit)).join(F.broadcast(at), poll <= F.col("at"))
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*_COLUMNS[1:]), poll).alias("row"))
    return base.join(latest, "id", "left_anti").unionByName(latest.select("id", "row.*"))
