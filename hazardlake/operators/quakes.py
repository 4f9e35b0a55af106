"""Quake feed polls: flattening, validation, first-wins publishing and revisions.

A poll is one fetch of the GeoJSON feed. A feature is valid when it has an
id, properties and a geometry with at least three coordinates (longitude,
latitude, depth). Poll order is (`fetched_at`, `poll_id`), features keep
their 1-based list position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.timefmt import iso_from_epoch_millis
from hazardlake.schemas import QUAKE_MESSAGE_NAMES

FAILED_POLL = "failed_poll"


def explode_features(polls: DataFrame) -> DataFrame:
    """One row per feature appearance of every poll with a feature list."""
    return (polls.where(F.col("features").isNotNull())
            .select("poll_id", "fetched_at", "http_status",
                    F.posexplode("features").alias("_pos", "f"))
            .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def reject_reason() -> F.Column:
    """First failing validity check of feature `f`, or null when it is valid."""
    f = F.col("f")
    coords = f["geometry"]["coordinates"]
    return (F.when(f["properties"].isNull(), F.lit("no_properties"))
            .when(f["geometry"].isNull() | coords.isNull(), F.lit("no_geometry"))
            .when(F.size(coords) < 3, F.lit("short_coordinates"))
            .when(f["id"].isNull(), F.lit("no_id")))


def succeeded() -> F.Column:
    """Whether a poll delivered a feature list."""
    return (F.col("http_status") == 200) & F.col("features").isNotNull()


def flatten_features(features: DataFrame) -> DataFrame:
    """The 15 message fields (plus `updated`) of each valid feature appearance.

    `time_str` is the UTC text of `time`; `tsunami` is the integer as text,
    `None` when null; text passes unchanged.
    """
    f = F.col("f")
    p = f["properties"]
    coords = f["geometry"]["coordinates"]
    fields = {
        "id": f["id"], "place": p["place"], "magnitude": p["mag"], "magType": p["magType"],
        "time": p["time"], "time_str": iso_from_epoch_millis("f.properties.time"),
        "longitude": F.get(coords, 0), "latitude": F.get(coords, 1), "depth": F.get(coords, 2),
        "tsunami": F.coalesce(p["tsunami"].cast("string"), F.lit("None")),
        "sig": p["sig"], "type": p["type"], "status": p["status"], "gap": p["gap"], "rms": p["rms"],
    }
    keep = [c for c in features.columns if c != "f"]
    return (features.where(reject_reason().isNull())
            .select(*keep, *[v.alias(k) for k, v in fields.items()], p["updated"].alias("updated")))


def land_quake_features(polls: DataFrame) -> DataFrame:
    """Every valid feature appearance as one flat row, with no deduplication."""
    feats = explode_features(polls.where(succeeded()))
    cols = ["poll_id", "fetched_at", "position", *QUAKE_MESSAGE_NAMES, "updated"]
    return flatten_features(feats).select(*cols)


def quake_rejects(polls: DataFrame) -> DataFrame:
    """Failed polls (position 0) and invalid feature appearances, with the reason."""
    failed = polls.where(~succeeded() | F.col("http_status").isNull()).select(
        "poll_id", F.lit(0).alias("position"), F.lit(None).cast("string").alias("id"),
        F.lit(FAILED_POLL).alias("reason"))
    feats = explode_features(polls.where(succeeded()))
    invalid = feats.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()).select(
        "poll_id", "position", F.col("f")["id"].alias("id"), "reason")
    return failed.unionByName(invalid)


def _appearance_order() -> F.Column:
    return F.struct("fetched_at", "poll_id", "position")


def first_valid_quakes(landed: DataFrame, *more: str) -> DataFrame:
    """The first valid appearance of every quake id, as its message fields and the columns named in `more`.

    `min_by` on the appearance order aggregates map-side, so each task ships
    one row per id it saw before the shuffle.
    """
    msg = F.struct(*QUAKE_MESSAGE_NAMES, *more)
    return (landed.groupBy("id").agg(F.min_by(msg, _appearance_order()).alias("m"))
            .select("m.*"))


CATALOG_FIELDS = ["place", "magnitude", "magType", "time_str", "longitude", "latitude",
                  "depth", "status", "updated"]


_REVISED = {"magnitude_changed": ["magnitude"], "status_changed": ["status"],
            "location_changed": ["longitude", "latitude", "depth"]}


def revision_history(landed: DataFrame) -> DataFrame:
    """The first appearance of every quake id and each later one that changed it.

    An appearance is a revision when its magnitude, status or location differs
    from the appearance just before it; nulls equal nulls and NaN equals NaN.
    Both windows use one shuffle and sort by id, and stream over an id's rows.
    """
    by_id = Window.partitionBy("id").orderBy("fetched_at", "poll_id", "position")
    compared = [field for fields in _REVISED.values() for field in fields]
    rows = landed.select("id", "poll_id", "position", "fetched_at", *compared, "updated",
                         F.lag(F.struct(*compared)).over(by_id).alias("before"))
    rows = rows.withColumns({
        name: F.col("before").isNotNull() & ~F.struct(*fields).eqNullSafe(F.struct(*[f"before.{f}" for f in fields]))
        for name, fields in _REVISED.items()})
    return (rows.where(F.col("before").isNull() | F.greatest(*_REVISED))
            .select("id", F.row_number().over(by_id).cast("long").alias("revision"), "poll_id", "position",
                    "fetched_at", *compared, "updated", *_REVISED))
