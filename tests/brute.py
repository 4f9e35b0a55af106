"""Plain-Python versions of the archive scan and dashboard rules, for tests."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

QUAKE_FIELDS = ["id", "place", "magnitude", "magType", "time", "time_str", "longitude", "latitude", "depth",
                "tsunami", "sig", "type", "status", "gap", "rms", "event_time"]
QUAKE_TYPES = ["s", "s", "d", "s", "l", "s", "d", "d", "d", "s", "d", "s", "s", "d", "d", "t"]
FIRE_FIELDS = ["latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time", "satellite",
               "confidence", "version", "type", "daynight", "location", "event_time"]
FIRE_TYPES = ["d", "d", "d", "d", "d", "s", "s", "s", "s", "s", "s", "s", "s", "t"]


def split_csv(line: str):
    """Fields of one CSV line; None for an unquoted empty field."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n and line[i] != '"':
                if line[i] == "\\" and i + 1 < n:
                    i += 1
                buf.append(line[i])
                i += 1
            if i >= n:
                return None
            i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            text = line[i:j]
            fields.append(text if text else None)
            i = j
        if i >= n:
            return fields
        i += 1


_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*$")
_ARCHIVE_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$")


def to_double(s):
    if s is None or not _NUM.match(s):
        return None
    return float(s)


def to_long(s):
    if s is None or not re.match(r"^\s*[+-]?\d+\s*$", s):
        return None
    return int(s)


def to_instant(s):
    if s is None or not _ARCHIVE_TS.match(s):
        return None
    v = datetime.strptime(s.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S.%f%z")
    return v.astimezone(timezone.utc).replace(tzinfo=None)


def scan(data_dir: str, prefix: str, fields, types):
    """Typed rows (path, line_no, ...) of readable archive files."""
    t = pq.read_table(f"{data_dir}/archive_lines.parquet").to_pylist()
    rows = [r for r in t if r["path"].startswith(prefix)]
    split = {(r["path"], r["line_no"]): split_csv(r["line"]) for r in rows}
    bad = {p for (p, _), f in split.items() if f is None or len(f) != len(fields)}
    conv = {"s": lambda v: v, "d": to_double, "l": to_long, "t": to_instant}
    out = []
    for (p, ln), f in split.items():
        if p in bad:
            continue
        out.append((p, ln, *[conv[k](v) for k, v in zip(types, f)]))
    return out


def parse_iso(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f%z", "%Y-%m-%dT%H:%M:%S%z"):
        try:
            if fmt.endswith(".%f%z") and not re.match(r".*\.\d{6}[+-]", s):
                continue
            if not fmt.endswith(".%f%z") and "." in s:
                continue
            return datetime.strptime(s, fmt).astimezone(timezone.utc).replace(tzinfo=None)
        except ValueError:
            continue
    return None


def region(place):
    if place is None or "," not in place:
        return "Unknown"
    return place.split(",")[-1].strip()


def finite(v):
    return v is not None and not math.isnan(v)


def quake_snapshot(rows, now: datetime):
    cutoff = now - timedelta(hours=24)
    idx = {n: i + 2 for i, n in enumerate(QUAKE_FIELDS)}
    out = []
    for r in rows:
        if not (finite(r[idx["magnitude"]]) and finite(r[idx["latitude"]]) and finite(r[idx["longitude"]])):
            continue
        t = parse_iso(r[idx["time_str"]])
        if t is None or not t > cutoff:
            continue
        out.append((r[0], r[1], r[idx["id"]], r[idx["place"]], r[idx["magnitude"]], r[idx["latitude"]],
                    r[idx["longitude"]], r[idx["depth"]], t, region(r[idx["place"]])))
    return out


class RawNumber(str):
    """A JSON number kept as its source text."""


QUAKE_MESSAGE = [("id", "s"), ("place", "s"), ("magnitude", "d"), ("magType", "s"), ("time", "l"),
                 ("time_str", "s"), ("longitude", "d"), ("latitude", "d"), ("depth", "d"), ("tsunami", "s"),
                 ("sig", "d"), ("type", "s"), ("status", "s"), ("gap", "d"), ("rms", "d")]
FIRE_MESSAGE = [("latitude", "d"), ("longitude", "d"), ("brightness", "d"), ("scan", "d"), ("track", "d"),
                ("acq_date", "s"), ("acq_time", "s"), ("satellite", "s"), ("confidence", "s"), ("version", "s"),
                ("type", "s"), ("daynight", "s"), ("location", "s")]


def _field(v, kind):
    if v is None:
        return None
    if kind == "d":
        if isinstance(v, RawNumber):
            return float(v)
        if isinstance(v, float):
            return v
        if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
            return float(v.replace("Infinity", "inf"))
        return None
    if kind == "l":
        return int(v) if isinstance(v, RawNumber) and re.match(r"^-?\d+$", v) else None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, RawNumber)):
        return str(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    return None


def decode(value: bytes | None, spec):
    import json
    fields = [None] * len(spec)
    if value is not None:
        try:
            obj = json.loads(value.decode("utf-8"), parse_int=RawNumber, parse_float=RawNumber)
        except (ValueError, UnicodeDecodeError):
            obj = None
        if isinstance(obj, dict):
            fields = [_field(obj.get(n), k) for n, k in spec]
    return fields


def topic_rows(data_dir: str, topic: str):
    t = pq.read_table(f"{data_dir}/topic_records.parquet").to_pylist()
    return [r for r in t if r["topic"] == topic]


def midnight(text):
    if text is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return None


def decoded_quakes(data_dir: str):
    out = []
    for r in topic_rows(data_dir, "earthquakes"):
        f = decode(r["value"], QUAKE_MESSAGE)
        out.append((r["partition"], r["offset"], *f, parse_iso(f[5])))
    return out


def decoded_fires(data_dir: str):
    out = []
    for r in topic_rows(data_dir, "wildfires"):
        f = decode(r["value"], FIRE_MESSAGE)
        out.append((r["partition"], r["offset"], *f, midnight(f[5])))
    return out


def nearest_cc(lat, lon, places):
    best = None
    for p in places:
        p1, p2 = math.radians(lat), math.radians(p["lat"])
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(p["lon"] - lon) / 2) ** 2)
        d = 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))
        if best is None or (d, p["place_id"]) < (best[0], best[1]):
            best = (d, p["place_id"], p["cc"])
    return best[2]


def places(data_dir: str):
    return pq.read_table(f"{data_dir}/places.parquet").to_pylist()
