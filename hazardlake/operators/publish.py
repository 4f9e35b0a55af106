"""Which feed rows the publishers send, as set-based DataFrame plans.

Quakes: the first valid appearance of every id not published before.

Fires: fetches are taken in order of (`fetched_at`, `fetch_id`), rows in
`row_no` order. A row is a candidate when its acquisition time is valid and
at most two hours older than its fetch. In each fetch, candidates whose key
was published by an earlier fetch are skipped without using the cap; the
first `cap` remaining distinct keys are published. Since each fetch depends
only on earlier fetches, the publication map is the unique fixed point of
"publish the first `cap` keys not published earlier". It is reached by
repeating that set-based step until the map stops changing; the number of
rounds follows the longest chain of fetches whose caps interact, not the
number of fetches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from hazardlake.functions.timefmt import fire_acq_datetime
from hazardlake.operators.fires import FRESH_HOURS
from hazardlake.schemas import FIRE_MESSAGE_NAMES
from hazardlake.sources.tables import DEFAULT_BROADCAST_ROWS

FIRE_CAP = 50


def _is_fresh(fresh_hours: int) -> F.Column:
    return F.expr(f"coalesce(acq_datetime >= fetched_at - INTERVAL {fresh_hours} HOURS, false)")


def fresh_candidates(rows: DataFrame, fresh_hours: int = FRESH_HOURS) -> DataFrame:
    """First occurrence of each event key in each fetch, among fresh rows: where it is, without its message fields."""
    fresh = rows.where(_is_fresh(fresh_hours)).select(F.col("event_key").alias("key"), "fetch_id", "fetched_at", "row_no")
    return (fresh.repartition("key").groupBy("key", "fetch_id", "fetched_at").agg(F.min("row_no").alias("row_no"))
            .select("key", "fetch_id", "row_no", F.struct("fetched_at", "fetch_id").alias("fo")))


def within_reach(cands: DataFrame, cap: int) -> DataFrame:
    """Candidates that the cap may let through.

    A key's first candidate is never skipped, so whatever comes after `cap` of
    those in a fetch is never published. `again` marks keys that are candidates of several fetches.
    """
    of_key = Window.partitionBy("key")
    before = Window.partitionBy("fetch_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    marked = cands.withColumns({"_first": F.min("fo").over(of_key), "_last": F.max("fo").over(of_key)})
    marked = marked.select("key", "fetch_id", "row_no", "fo", (F.col("_first") != F.col("_last")).alias("again"),
                           (F.col("fo") == F.col("_first")).cast("int").alias("_new"))
    return marked.withColumn("_n", F.coalesce(F.sum("_new").over(before), F.lit(0))).where(F.col("_n") < cap).drop("_n", "_new")


def _publish_step(cands: DataFrame, published: DataFrame | None, cap: int) -> DataFrame:
    """Per fetch, the first `cap` candidates not published by an earlier fetch."""
    if published is not None:
        p = published.select("key", F.col("fo").alias("pub_fo"))
        eligible = (cands.where("again").join(p, "key", "left")
                    .where(F.col("pub_fo").isNull() | (F.col("pub_fo") >= F.col("fo"))).select(*cands.columns))
        cands = cands.where("not again").union(eligible)
    rank = F.row_number().over(Window.partitionBy("fetch_id").orderBy("row_no"))
    return cands.withColumn("_r", rank).where(F.col("_r") <= cap).drop("_r")


def fire_publications(cands: DataFrame, cap: int, stash: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Published (fetch_id, key, row_no) rows: the fixed point of `_publish_step`.

    The first round decides every fetch. A fetch's outcome depends only on
    the map entries (key -> earliest publishing fetch) of its own candidate
    keys, so each later round re-decides only the fetches holding a key
    whose entry changed in the previous round; rounds stop when no entry
    changes. Only keys that several fetches hold have entries. The changed keys are a stored set, counted while it is
    written. They and the fetches to decide again are broadcast up to a fixed
    number, so that a round moves only the rows that it decides. `stash(df, name)` materializes each round so rounds do not
    stack lineage; a round costs two jobs.
    """
    few_fetches = cands.select("fetch_id").distinct().count() <= DEFAULT_BROADCAST_ROWS
    step = stash(_publish_step(cands, None, cap), "step_1")
    old_map = None
    rnd = 1
    while True:
        new_map = step.where("again").groupBy("key").agg(F.min("fo").alias("fo"))
        diff = new_map.select("key") if old_map is None else (
            new_map.join(old_map.withColumnRenamed("fo", "old"), "key", "full_outer")
            .where(~F.col("fo").eqNullSafe(F.col("old"))).select("key"))
        count = Observation(f"changed_keys_{rnd}_{uuid.uuid4().hex}")
        changed = stash(diff.observe(count, F.count(F.lit(1)).alias("n")), f"changed_{rnd}")
        n = count.get["n"]
        if n == 0:
            return step.select("fetch_id", "key", "row_no")
        rnd += 1
        changed = F.broadcast(changed) if n <= DEFAULT_BROADCAST_ROWS else changed
        affected = cands.where("again").join(changed, "key", "left_semi").select("fetch_id").distinct()
        affected = F.broadcast(affected) if few_fetches else affected
        redo = _publish_step(cands.join(affected, "fetch_id", "left_semi"), new_map, cap)
        kept = step.join(affected, "fetch_id", "left_anti")
        # The map is an aggregate over the stored step, so keeping it lazy
        # adds no lineage.
        old_map = new_map
        step = stash(kept.unionByName(redo), f"step_{rnd}")


def fire_message_rows(rows: DataFrame, picks: DataFrame, fresh_hours: int = FRESH_HOURS) -> DataFrame:
    """Message fields of the published candidates (at most `cap` per fetch), once each.

    Only fresh rows are candidates, so the others are left behind before the
    join. Copies of a row are dropped by the columns of the join, in the same shuffle.
    """
    place = ["fetch_id", "key", "row_no"]
    return (rows.where(_is_fresh(fresh_hours)).withColumnRenamed("event_key", "key")
            .select(*place, *FIRE_MESSAGE_NAMES).join(picks, place, "left_semi")
            .dropDuplicates(place).drop("row_no"))


def unpublished_fires(rows: DataFrame, published: DataFrame, fresh_hours: int = FRESH_HOURS) -> DataFrame:
    """First delivery of every event key with a valid time that isn't among the `published` keys.

    `reason` is `capped` if any delivery was fresh, so that only the cap kept it out, else `stale`.
    What the key tells (the date, time and place as text) isn't moved beside it, but read from it afterwards.
    """
    told = {"acq_date": F.substring_index("key", "_", 1),
            "acq_time": F.substring_index(F.substring_index("key", "_", -3), "_", 1),
            "location": F.translate(F.substring_index("key", "_", -2), "_", ",")}
    # The delivery order comes first, so the least struct is the first delivery.
    first = F.struct("fetched_at", "fetch_id", "row_no", *[name for name in FIRE_MESSAGE_NAMES if name not in told])
    return (rows.where("acq_datetime IS NOT NULL").groupBy(F.col("event_key").alias("key"))
            .agg(F.min(first).alias("m"), F.max(_is_fresh(fresh_hours)).alias("fresh"))
            .join(published, "key", "left_anti")
            .select("key", "m.*", F.expr("if(fresh, 'capped', 'stale')").alias("reason")).withColumns(told)
            .withColumn("acq_datetime", fire_acq_datetime("acq_date", "CAST(acq_time AS INT)")))
