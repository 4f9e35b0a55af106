"""Checkpointed feed publishers: resume after the last processed poll or fetch.

A publisher run takes the next polls (or fetches) after the checkpoint's
marker, writes its messages and the keys it marked seen into fresh folders
named by run number and attempt, and then commits the run with its new
marker and attempt. Readers take committed attempts only, so a run
interrupted before its commit leaves no trace: the next run reuses its
number with a new attempt, and nothing is ever overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlake.operators import fires, publish, quakes
from hazardlake.schemas import FIRE_MESSAGE_NAMES, QUAKE_MESSAGE_NAMES
from hazardlake.sources.tables import DEFAULT_BROADCAST_ROWS, anti_join_seen, broadcast_if_few
from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC


class PublisherCheckpoint:
    """Committed runs of one publisher under a checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.attempt = f"a{uuid.uuid4().hex}"

    def last(self, kind: str = "commits") -> dict | None:
        """Marker of the last committed run (one row read on the driver), or of the last recorded delivery."""
        try:
            commits = self.spark.read.text(f"{self.root}/{kind}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = commits.agg(F.max_by("value", F.get_json_object("value", "$.run").cast("int")).alias("v")).first()
        return json.loads(row.v) if row and row.v else None

    def first_commit(self, field: str, least: int) -> dict:
        """The earliest committed run whose marker holds at least `least` in `field`."""
        value = F.get_json_object("value", f"$.{field}").cast("long")
        run = F.get_json_object("value", "$.run").cast("int")
        commits = self.spark.read.text(f"{self.root}/commits").where(value >= least)
        return json.loads(commits.agg(F.min_by("value", run)).first()[0])

    def path(self, kind: str, commit: dict) -> str:
        """Where a committed run keeps its rows of one kind."""
        return f"{self.root}/{kind}/run={commit['run']}/attempt={commit['attempt']}"

    def rows(self, kind: str, schema: str, last: dict | None = None, after: int = -1) -> DataFrame:
        """Rows of committed runs after run `after`. Runs commit in order and a
        run number is reused only by the replay of an uncommitted run, so the
        committed runs are exactly those up to the last marker: a partition filter."""
        last = self.last() if last is None else last
        if last is None:
            return self.spark.createDataFrame([], schema)
        commits = (self.spark.read.text(f"{self.root}/commits")
                   .select(F.get_json_object("value", "$.run").cast("int").alias("run"),
                           F.get_json_object("value", "$.attempt").alias("attempt")))
        return (self.spark.read.schema(schema + ", run int, attempt string").parquet(f"{self.root}/{kind}")
                .where((F.col("run") <= last["run"]) & (F.col("run") > after)).join(commits, ["run", "attempt"], "left_semi")
                .drop("run", "attempt"))

    def seen(self, last: dict | None) -> DataFrame:
        """Keys published by committed runs up to `last` (none when None)."""
        if last is None:
            return self.spark.createDataFrame([], "key string")
        return self.rows("seen", "key string", last)

    def messages(self, schema: str) -> DataFrame:
        return self.rows("messages", schema)

    def write(self, kind: str, run: int, df: DataFrame) -> DataFrame:
        """Write one run attempt's rows to a fresh folder and read them back. Messages repeat their field names, which zstd packs well."""
        path = f"{self.root}/{kind}/run={run}/attempt={self.attempt}"
        df.write.parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def scratch(self, run: int, name: str) -> str:
        """A fresh folder for this attempt's intermediate tables."""
        return f"{self.root}/rounds/run={run}/attempt={self.attempt}/{name}"

    def commit(self, run: int, marker: dict, kind: str = "commits") -> None:
        record = json.dumps({"run": run, "attempt": self.attempt, **marker})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1) \
            .write.text(f"{self.root}/{kind}/run={run}/attempt={self.attempt}")


def _after(at_col: str, id_col: str, marker: dict | None) -> F.Column:
    """Order (at, id) strictly after the marker; `at` compares as an instant."""
    if marker is None:
        return F.lit(True)
    at = F.timestamp_micros(F.lit(marker["at_micros"]))
    return (F.col(at_col) > at) | ((F.col(at_col) == at) & (F.col(id_col) > F.lit(marker["id"])))


def next_chunk(df: DataFrame, at_col: str, id_col: str, marker: dict | None,
                limit: int | None) -> tuple[DataFrame, dict | None]:
    """Rows of the next `limit` polls or fetches after the marker, and the new marker."""
    pending = df.where(_after(at_col, id_col, marker))
    units = pending.select(F.unix_micros(at_col).alias("at"), F.col(id_col).alias("id")).distinct()
    if limit is not None:
        units = units.orderBy("at", "id").limit(limit)
    top = units.agg(F.max(F.struct("at", "id")).alias("m")).first().m
    if top is None:
        return pending.limit(0), None
    new_marker = {"at_micros": int(top["at"]), "id": int(top["id"])}
    at = F.timestamp_micros(F.lit(new_marker["at_micros"]))
    upto = (F.col(at_col) < at) | ((F.col(at_col) == at) & (F.col(id_col) <= F.lit(new_marker["id"])))
    return pending.where(upto), new_marker


QUAKE_MESSAGE_SCHEMA = ("id string, place string, magnitude double, magType string, time bigint, "
                        "time_str string, longitude double, latitude double, depth double, tsunami string, "
                        "sig double, type string, status string, gap double, rms double, "
                        "poll_id bigint, key binary, value binary, topic string")


def run_quake_publisher(spark: SparkSession, polls: DataFrame, checkpoint: str,
                        max_polls: int | None = None) -> dict | None:
    """Publish the next `max_polls` polls (all pending when None).

    Returns the new marker, or None when no poll was pending.
    """
    ck = PublisherCheckpoint(spark, checkpoint)
    last = ck.last()
    chunk, marker = next_chunk(polls.select("poll_id", "fetched_at", "http_status", "features"),
                                "fetched_at", "poll_id", last, max_polls)
    if marker is None:
        return None
    run = 0 if last is None else last["run"] + 1
    first = quakes.first_valid_quakes(quakes.land_quake_features(chunk), "poll_id")
    if last is None:
        fresh = first
    else:
        first = ck.write("staged", run, first)
        fresh = anti_join_seen(first, ck.seen(last).withColumnRenamed("key", "id"), "id")
    value = F.to_json(F.struct(*QUAKE_MESSAGE_NAMES), {"ignoreNullFields": "false"}).cast("binary")
    out = fresh.withColumns({"key": F.col("id").cast("binary"), "value": value, "topic": F.lit(QUAKE_TOPIC)})
    written = ck.write("messages", run, out.select(*QUAKE_MESSAGE_SCHEMA_COLS))
    ck.write("seen", run, written.select(F.col("id").alias("key")))
    ck.commit(run, marker)
    return marker


QUAKE_MESSAGE_SCHEMA_COLS = [c.split()[0] for c in QUAKE_MESSAGE_SCHEMA.split(", ")]


def published_quakes(spark: SparkSession, checkpoint: str) -> DataFrame:
    return PublisherCheckpoint(spark, checkpoint).messages(QUAKE_MESSAGE_SCHEMA)


FIRE_MESSAGE_SCHEMA = ("fetch_id bigint, key string, latitude double, longitude double, brightness double, "
                       "scan double, track double, acq_date string, acq_time string, satellite string, "
                       "confidence string, version string, type string, daynight string, location string, "
                       "value binary, topic string")
FIRE_MESSAGE_SCHEMA_COLS = [c.split()[0] for c in FIRE_MESSAGE_SCHEMA.split(", ")]


def _fire_messages(rows: DataFrame, *more: str) -> DataFrame:
    value = F.to_json(F.struct(*FIRE_MESSAGE_NAMES), {"ignoreNullFields": "false"}).cast("binary")
    return rows.withColumns({"value": value, "topic": F.lit(FIRE_TOPIC)}).select(*FIRE_MESSAGE_SCHEMA_COLS, *more)


def run_fire_publisher(spark: SparkSession, detections: DataFrame, fetches: DataFrame, checkpoint: str,
                       max_fetches: int | None = None, cap: int = publish.FIRE_CAP) -> dict | None:
    """Publish the next `max_fetches` fetches (all pending when None).

    Returns the new marker, or None when no fetch was pending.
    """
    ck = PublisherCheckpoint(spark, checkpoint)
    last = ck.last()
    # The next fetches come from the fetch table, not from a pass over the rows.
    units, marker = next_chunk(fetches.select("fetch_id", "fetched_at", "product"), "fetched_at", "fetch_id",
                                last, max_fetches)
    if marker is None:
        return None
    run = 0 if last is None else last["run"] + 1
    if last is not None or max_fetches is not None:
        # As literals, the range of fetches lets the scan skip files of older ones.
        least, most = units.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        detections = detections.where(F.col("fetch_id").between(least, most))
    units = broadcast_if_few(units)
    pending = detections.join(units, "fetch_id", "inner")
    cands = publish.fresh_candidates(fires.normalize_fires(pending))
    if last is not None and pending.count() > DEFAULT_BROADCAST_ROWS:
        # A large backlog is dealt out by key already, so only the seen keys have to move.
        cands = cands.join(ck.seen(last), "key", "left_anti")
    elif last is not None:
        cands = anti_join_seen(ck.write("staged", run, cands), ck.seen(last), "key")

    def stash(df: DataFrame, name) -> DataFrame:
        path = ck.scratch(run, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    picks = publish.fire_publications(stash(publish.within_reach(cands, cap), "candidates"), cap, stash)
    # Rows after a fetch's last message are left behind before the join.
    ends = stash(units.join(picks.groupBy("fetch_id").agg(F.max("row_no").alias("end")), "fetch_id"), "ends")
    ends = broadcast_if_few(ends)
    msgs = publish.fire_message_rows(fires.normalize_fires(detections.join(ends, "fetch_id").where("row_no <= end")), picks)
    written = ck.write("messages", run, _fire_messages(msgs))
    ck.write("seen", run, written.select("key"))
    ck.commit(run, marker)
    return marker


def published_fires(spark: SparkSession, checkpoint: str) -> DataFrame:
    return PublisherCheckpoint(spark, checkpoint).messages(FIRE_MESSAGE_SCHEMA)


BACKFILL_SCHEMA = FIRE_MESSAGE_SCHEMA + ", reason string, row_no int, acq_datetime timestamp"


def run_fire_backfill(spark: SparkSession, detections: DataFrame, fetches: DataFrame, publisher: str,
                      checkpoint: str) -> None:
    """Write a message for every detection that the publisher with checkpoint `publisher` left out.

    Each event key with a valid time gives one message, from its first delivery, unless the publisher or an earlier
    backfill wrote one. Run it once the publisher has taken all of `fetches`:
    a key that is still waiting there would get two messages.
    """
    ck = PublisherCheckpoint(spark, checkpoint)
    last = ck.last()
    run = 0 if last is None else last["run"] + 1
    missed = publish.unpublished_fires(fires.normalize_fires(fires.with_fetch(detections, fetches)),
                                       PublisherCheckpoint(spark, publisher).rows("seen", "key string"))
    if last is not None:
        missed = anti_join_seen(ck.write("staged", run, missed), ck.seen(last), "key")
    written = ck.write("messages", run, _fire_messages(missed, "reason", "row_no", "acq_datetime"))
    ck.write("seen", run, written.select("key"))
    ck.commit(run, {})


def backfilled_fires(spark: SparkSession, checkpoint: str) -> DataFrame:
    return PublisherCheckpoint(spark, checkpoint).messages(BACKFILL_SCHEMA)
