"""From the two topics to the dashboard: archive by day, snapshots, views."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.dashboard import all_views
from hazardlake.operators.geocode import PlaceIndex
from hazardlake.operators.snapshot import fire_snapshot_from_daily, quake_snapshot_from_daily
from hazardlake.session import materialize, work_dir
from hazardlake.sources.topics import FIRE_TOPIC, QUAKE_TOPIC
from hazardlake.streaming.archive import read_archive_by_day, start_archive_by_day


class Board(NamedTuple):
    """The stored snapshots of both hazards and the views built from them."""

    quakes: DataFrame
    fires: DataFrame
    views: DataFrame


def refresh_dashboard(spark: SparkSession, source: str | DataFrame, places: DataFrame | PlaceIndex, archive: str,
                      now) -> Board:
    """Archive the records that arrived since the last refresh, then rebuild the dashboard from the archive.

    `source` is a stream of topic records or the path of a topic dump. Both
    archives and their stream checkpoints stay under `archive`; call again
    with the same folder to continue them.
    """
    running = [start_archive_by_day(spark, source, topic, f"{archive}/{topic}", f"{archive}/checkpoints/{topic}")
               for topic in (QUAKE_TOPIC, FIRE_TOPIC)]
    for query in running:
        query.awaitTermination()
    folder = work_dir(spark, "board")
    quakes = quake_snapshot_from_daily(read_archive_by_day(spark, f"{archive}/{QUAKE_TOPIC}", QUAKE_TOPIC), now)
    fires = fire_snapshot_from_daily(read_archive_by_day(spark, f"{archive}/{FIRE_TOPIC}", FIRE_TOPIC), places, now)
    quakes, fires = materialize(quakes, f"{folder}/quakes"), materialize(fires, f"{folder}/fires")
    return Board(quakes, fires, materialize(all_views(quakes, fires), f"{folder}/views"))


def shown_records(board: Board) -> DataFrame:
    """The records of both snapshots in one layout; `area` is a quake's region or a fire's country."""
    quakes = board.quakes.select(F.lit("earthquake").alias("hazard"), "partition", "offset", "latitude", "longitude",
                                 "magnitude", F.col("time_str").alias("time"), F.col("region").alias("area"))
    fires = board.fires.select(F.lit("wildfire").alias("hazard"), "partition", "offset", "latitude", "longitude",
                               F.lit(None).cast("double").alias("magnitude"), F.col("acq_day").alias("time"),
                               F.col("country_code").alias("area"))
    return quakes.unionByName(fires)
