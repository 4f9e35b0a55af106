"""Fire incidents: detections joined by a chain of links that are short in space and in time.

Space is cut into cubes whose diagonal is the longest link, time into spans of
the longest wait. All detections in one cube and span are linked, however many they are.

1. Blocks of cubes and spans are grouped apart from each other. A block also
   takes the detections just before its lower edges, so that every link lies within a block.
2. Groups of neighbouring blocks that share a detection are joined.

A detection is in little more than one block, and no step lists the pairs within
a dense cluster. The cubes lie in space, so the antimeridian and the poles are like any other place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM, unit_vector
from hazardlake.operators.components import connected_components
from hazardlake.session import materialize, work_dir

#: Edge of a block in cubes, and its length in spans.
CUBES, SPANS = 48, 16
#: Pairs of detections compared at once, and detections from which whole blocks are worked on.
_BATCH, _ENOUGH = 1 << 20, 50_000
#: For time and each axis: cells in a block, and how many cells far links reach.
_CELL = {"span": (SPANS, 1), "cx": (CUBES, 2), "cy": (CUBES, 2), "cz": (CUBES, 2)}
_BLOCK = [f"{name}_block" for name in _CELL]


def assign_incidents(sightings: DataFrame, reach_km: float = 1.0, hours: int = 24) -> DataFrame:
    """Add ``incident_id`` to detections (event_key, acq_datetime, latitude, longitude; other columns are dropped).

    Two detections are linked when they are at most ``reach_km`` and ``hours``
    apart; an incident is everything joined by links, named by its least
    event_key. Rows without a time or position are left out. Event keys must be unique.
    """
    wait = hours * 3_600_000_000
    rows = in_blocks(sightings, reach_km, wait).repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_blocks(batches):
            part = part.sort_by("event_key")
            first = pa.array(_least_members(part, reach_km, wait))
            found = part.select(["event_key", "acq_datetime", "latitude", "longitude", "home", "edge"])
            yield from found.append_column("found", part["event_key"].take(first)).to_batches()

    schema = "event_key string, acq_datetime timestamp, latitude double, longitude double, home boolean, edge boolean, found string"
    found = materialize(rows.mapInArrow(grouped, schema), f"{work_dir(sightings.sparkSession, 'incidents')}/blocks")
    shared = found.where("edge").groupBy("event_key").agg(F.min("found").alias("a"), F.collect_set("found").alias("b"))
    groups = connected_components(shared.select("a", F.explode("b").alias("b")))
    return (found.where("home").join(groups, found.found == groups.node, "left")
            .select("event_key", "acq_datetime", "latitude", "longitude", F.coalesce("component", "found").alias("incident_id")))


def in_blocks(sightings: DataFrame, reach_km: float, wait: int) -> DataFrame:
    """Detections with each block that they are in; ``home`` marks their own one, ``edge`` those in several."""
    side = reach_km / EARTH_RADIUS_KM / math.sqrt(3) * (1 - 1e-9)
    x, y, z = unit_vector("latitude", "longitude")
    rows = sightings.select("event_key", "acq_datetime", "latitude", "longitude").where(
        "acq_datetime is not null and latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
    rows = rows.withColumns({"cx": F.floor(x / side), "cy": F.floor(y / side), "cz": F.floor(z / side),
                             "span": F.floor(F.unix_micros("acq_datetime") / wait)})
    # Of a link's two ends, the later one's block along each axis holds both.
    for name, (size, far) in _CELL.items():
        rows = rows.withColumn(f"{name}_block", F.explode(F.expr(f"sequence(floor({name} / {size}), floor(({name} + {far}) / {size}))")))
    home = " and ".join(f"{name}_block = floor({name} / {size})" for name, (size, _) in _CELL.items())
    edge = " or ".join(f"floor({name} / {size}) <> floor(({name} + {far}) / {size})" for name, (size, far) in _CELL.items())
    return rows.withColumns({"home": F.expr(home), "edge": F.expr(edge)})


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, in tables that end where a block ends."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ENOUGH:
            rows = pa.Table.from_batches(held)
            last = np.all([rows[name].to_numpy() == rows[name][-1].as_py() for name in _BLOCK], axis=0)
            whole = len(rows) - int(last.sum())
            if whole:
                yield rows.slice(0, whole)
                held = rows.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _least_members(rows: pa.Table, reach_km: float, wait: int) -> np.ndarray:
    """For each detection the number of the first one in its group; blocks stay apart."""
    p, q = (np.radians(rows[name].to_numpy()) for name in ("latitude", "longitude"))
    at = rows["acq_datetime"].cast(pa.int64()).to_numpy()

    def linked(a, b):
        h = np.sin((p[b] - p[a]) / 2) ** 2 + np.cos(p[a]) * np.cos(p[b]) * np.sin((q[b] - q[a]) / 2) ** 2
        return (2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0))) <= reach_km) & (np.abs(at[a] - at[b]) <= wait)

    wide = CUBES + 8
    step = [wide ** 3, wide ** 2, wide, 1]
    places = [rows[name].to_numpy() for name in _BLOCK]
    by_block = np.lexsort(places)
    new = np.any([np.diff(place[by_block]) != 0 for place in places], axis=0)
    number = np.empty(len(rows), dtype=np.int64)
    number[by_block] = np.concatenate([[0], np.cumsum(new)]) * (SPANS + 8) * wide ** 3
    for (name, (size, _)), place, n in zip(_CELL.items(), places, step):
        number += (rows[name].to_numpy() - place * size + 4) * n
    order = np.argsort(number, kind="stable")
    spots, start, spot, size = np.unique(number[order], return_index=True, return_inverse=True, return_counts=True)
    # Spots that may hold a link, each pair once; those that differ in z only are next to each other.
    near = [(np.arange(len(spots)), np.arange(1, len(spots) + 1), np.searchsorted(spots, spots + 2, "right"))]
    for shift in product((0, 1), range(-2, 3), range(-2, 3)):
        if shift > (0, 0, 0):
            middle = spots + sum(k * n for k, n in zip(shift, step))
            near.append((np.arange(len(spots)), np.searchsorted(spots, middle - 2), np.searchsorted(spots, middle + 2, "right")))
    a, low, high = map(np.concatenate, zip(*near))
    a, b = _spread(a, low, high - low)
    close = linked(order[start[a]], order[start[b]])
    group = _joined(np.arange(len(spots)), a[close], b[close])
    # Where the first detections of two spots are too far apart, others may be linked.
    more = (group[a] != group[b]) & (size[a] * size[b] > 1)
    a, b = a[more], b[more]
    pair, one = _spread(np.arange(len(a)), start[a], size[a])
    ends = np.cumsum(size[b[pair]])
    at_row = 0
    while at_row < len(pair):
        stop = max(at_row + 1, np.searchsorted(ends, (ends[at_row - 1] if at_row else 0) + _BATCH, "right"))
        part = np.arange(at_row, stop)
        part = part[group[a[pair[part]]] != group[b[pair[part]]]]
        k, other = _spread(part, start[b[pair[part]]], size[b[pair[part]]])
        close = linked(order[one[k]], order[other])
        group = _joined(group, a[pair[k[close]]], b[pair[k[close]]])
        at_row = stop
    mine = np.empty(len(order), dtype=np.int64)
    mine[order] = group[spot]
    _, first, back = np.unique(mine, return_index=True, return_inverse=True)
    return first[back]


def _spread(rows: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row with every number of its range."""
    before = np.cumsum(size) - size
    return np.repeat(rows, size), np.arange(size.sum()) + np.repeat(start - before, size)


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its least member, after linking members a and b."""
    while (group[a] != group[b]).any():
        x, y = group[a], group[b]
        group = group.copy()
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group = group[group]
    return group


def summarize_incidents(members: DataFrame) -> DataFrame:
    """One row per incident: its size, first and last time seen, and where it was seen first."""
    start = F.min_by(F.struct("latitude", "longitude"), F.struct("acq_datetime", "event_key"))
    return members.groupBy("incident_id").agg(
        F.count("*").alias("detections"), F.min("acq_datetime").alias("first_seen"), F.max("acq_datetime").alias("last_seen"), start.alias("start")
    ).select("incident_id", "detections", "first_seen", "last_seen", F.col("start.latitude").alias("start_latitude"),
             F.col("start.longitude").alias("start_longitude"))
