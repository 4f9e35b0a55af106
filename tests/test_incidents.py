"""Fire incidents and aftershocks against a comparison of all pairs, on events made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from hazardlake.operators.aftershocks import mainshocks
from hazardlake.operators.incidents import assign_incidents, in_blocks, summarize_incidents

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _km(a_lat, a_lon, b_lat, b_lon):
    p, q = math.radians(a_lat), math.radians(b_lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _detections():
    """A dense overpass, a line of far reach, fires on the antimeridian and at a pole, and one that comes back after more than a day."""
    draw, rows = random.Random(4), []
    for lat, lon, spread, n in ((-14.6, 26.1, 0.05, 500), (0.0, 180.0, 0.03, 120), (89.99, 0.0, 0.02, 60), (40.0, 10.0, 0.004, 150)):
        for _ in range(n):
            at = START + timedelta(minutes=draw.choice([906, draw.randint(0, 9000)]))
            wide = spread if lat < 80 else 180
            rows.append((at, max(-90.0, min(90.0, draw.gauss(lat, spread))), (draw.gauss(lon, wide) + 180) % 360 - 180))
    rows += [(START + timedelta(hours=23 * k), 10 + 0.0089 * k, 20.0) for k in range(30)]
    rows += [(START + timedelta(hours=h), 50.0, 50.0) for h in (0, 24, 48.1, 72.1, 96.2)]
    return [(f"k{draw.randrange(10 ** 9)}_{k}", *row) for k, row in enumerate(rows)]


def _groups(rows, linked):
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k
    for a in range(len(rows)):
        for b in range(a):
            if linked(rows[a], rows[b]):
                root[top(a)] = top(b)
    return [top(k) for k in range(len(rows))]


def test_incidents_equal_a_comparison_of_all_pairs(spark):
    rows = _detections()
    odd = [("x1", None, 1.0, 1.0), ("x2", START, None, 1.0), ("x3", START, 1.0, float("nan"))]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "event_key string, acq_datetime timestamp, latitude double, longitude double, span int")
    groups = _groups(rows, lambda a, b: abs(a[1] - b[1]) <= timedelta(hours=24) and _km(*a[2:], *b[2:]) <= 1.0)
    members = {}
    for row, group in zip(rows, groups):
        members.setdefault(group, []).append(row)
    want = set()
    for found in members.values():
        first = min(found, key=lambda r: (r[1], r[0]))
        want.add((min(r[0] for r in found), len(found), first[1].replace(tzinfo=None), max(r[1] for r in found).replace(tzinfo=None), *first[2:]))
    assigned = assign_incidents(table)
    assert assigned.count() == len(rows) and 20 < len(want) < len(rows) / 2
    assert {tuple(r) for r in summarize_incidents(assigned).collect()} == want
    assert assign_incidents(table.limit(0)).count() == 0


def test_scattered_detections_are_hardly_copied(spark):
    draw = random.Random(8)
    rows = [(f"k{k}", START + timedelta(minutes=draw.randint(0, 40000)), draw.uniform(-60, 60), draw.uniform(-180, 180)) for k in range(3000)]
    listed = in_blocks(spark.createDataFrame(rows, "event_key string, acq_datetime timestamp, latitude double, longitude double"), 1.0, 86_400_000_000)
    assert listed.where("home").count() == len(rows) and listed.count() < 1.4 * len(rows)


def _quakes():
    draw, rows = random.Random(6), []
    for k in range(700):
        lat, lon = draw.choice([(36.0, -118.0), (60.0, 179.9), (-89.0, 0.0), (draw.uniform(-90, 90), draw.uniform(-180, 180))])
        magnitude = round(draw.choice([draw.expovariate(0.8), draw.uniform(-1, 9)]), 1)
        at = START + timedelta(days=draw.choice([draw.uniform(0, 40), draw.uniform(0, 2000)]))
        rows.append((f"q{k}", magnitude, max(-90.0, draw.gauss(lat, 0.3)), (draw.gauss(lon, 0.3) + 180) % 360 - 180, at))
    return rows + [("tie1", 8.0, 10.0, 10.0, START), ("tie0", 8.0, 10.0, 10.0, START), ("late", 7.9, 10.0, 10.0, START + timedelta(days=1))]


def test_mainshocks_equal_a_comparison_of_all_pairs(spark):
    rows = _quakes()
    odd = [("n1", None, 1.0, 1.0, START), ("n2", float("nan"), 1.0, 1.0, START), ("n3", 5.0, 1.0, 1.0, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id string, magnitude double, latitude double, longitude double, at timestamp, place string")
    want = {}
    for b in rows:
        found = []
        for a in rows:
            days = (b[4] - a[4]) / timedelta(days=1)
            longest = 10 ** (0.032 * a[1] + 2.7389) if a[1] >= 6.5 else 10 ** (0.5409 * a[1] - 0.547)
            if a[1] > b[1] and 0 < days <= longest and _km(*a[2:4], *b[2:4]) <= 10 ** (0.1238 * a[1] + 0.983):
                found.append((-a[1], -a[4].timestamp(), a[0], days))
        want[b[0]] = min(found)[2:] if found else (None, None)
    got = {r.id: (r.mainshock_id, r.days_after) for r in mainshocks(table).collect()}
    assert got.keys() == want.keys() and sum(m is not None for m, _ in want.values()) > 100
    for k, (mainshock, days) in want.items():
        assert got[k][0] == mainshock and (days is None or abs(got[k][1] - days) < 1e-9)
    assert mainshocks(table.limit(0)).count() == 0


def test_pairs_of_quakes_are_not_sorted_to_find_the_best(spark):
    table = spark.createDataFrame(_quakes(), "id string, magnitude double, latitude double, longitude double, at timestamp")
    plan = mainshocks(table)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
