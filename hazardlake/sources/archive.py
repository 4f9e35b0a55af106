"""Scan of the headerless CSV archive files written by the topic archives.

Each input row is one line of one archive part file (`path`, `line_no`,
`line`). A line is split with CSV rules (comma separated, optional double
quotes with backslash escapes; an unquoted empty field is null, a quoted empty
field is the empty string). A file is unreadable when any of its lines has the
wrong number of fields; all lines of such a file are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.functions.timefmt import ARCHIVE_TIMESTAMP
from hazardlake.schemas import FIRE_ARCHIVE_FIELDS, QUAKE_ARCHIVE_FIELDS

QUAKE_ARCHIVE_PREFIX = "earthquake_stream/"
FIRE_ARCHIVE_PREFIX = "wildfire_stream/"

# A token no archive field holds, so that an unquoted empty field can be told
# apart from a quoted empty one.
_NULL_TOKEN = "\u0001"
_BAD = "_malformed"


def _split(fields) -> F.Column:
    """The text fields of `line`; `_malformed` marks a wrong field count."""
    names = [n for n, _ in fields]
    ddl = ", ".join(f"`{n}` STRING" for n in names) + f", `{_BAD}` STRING"
    opts = {"columnNameOfCorruptRecord": _BAD, "nullValue": _NULL_TOKEN, "mode": "PERMISSIVE"}
    return F.from_csv(F.col("line"), ddl, opts)


def _is_bad(fields) -> F.Column:
    split = _split(fields)
    return split.isNull() | split[_BAD].isNotNull()


def _typed(name: str, dtype: T.DataType, timestamp_format: str):
    raw = F.col(f"_f.{name}")
    if isinstance(dtype, T.TimestampType):
        return F.expr(f"try_to_timestamp(_f.`{name}`, \"{timestamp_format}\")").alias(name)
    if isinstance(dtype, T.StringType):
        return raw.alias(name)
    return raw.try_cast(dtype).alias(name)


def scan_archive(lines: DataFrame, prefix: str, fields, timestamp_format: str = ARCHIVE_TIMESTAMP) -> DataFrame:
    """Typed rows of every readable archive file under `prefix`.

    Copied files and repeated lines are kept; each row keeps `path` and
    `line_no`. Timestamps are read with `timestamp_format` (the archive
    writer's millisecond form by default); text that does not match is null.
    """
    split = lines.where(F.col("path").startswith(prefix)).select("path", "line_no", _split(fields).alias("_f"))
    bad_line = F.col("_f").isNull() | F.col(f"_f.{_BAD}").isNotNull()
    bad_paths = split.where(bad_line).select("path").distinct()
    readable = split.join(bad_paths, "path", "left_anti")
    return readable.select("path", "line_no", *[_typed(n, t, timestamp_format) for n, t in fields])


def scan_quake_archive(lines: DataFrame) -> DataFrame:
    """Quake archive rows: 15 message fields and `event_time`."""
    return scan_archive(lines, QUAKE_ARCHIVE_PREFIX, QUAKE_ARCHIVE_FIELDS)


def scan_fire_archive(lines: DataFrame) -> DataFrame:
    """Fire archive rows: the 13 message fields and `event_time` (14 fields)."""
    return scan_archive(lines, FIRE_ARCHIVE_PREFIX, FIRE_ARCHIVE_FIELDS)


def read_archive_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Archive part files as lines (`path`, `line_no`, `line`).

    Each file is read whole and split into its lines, so `line_no` is the
    1-based line position within its file; part files are bounded by one
    micro-batch each. `path` is made relative to `root` when given.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value")
    if root is not None:
        # Compare without URI scheme and leading slashes, which file listings
        # and user paths write differently (file:/x, file:///x, /x).
        prefix = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).strip("/") + "/"
        bare = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "")
        files = files.withColumn("path", F.substring_index(bare, prefix, -1))
    lines = files.select("path", F.posexplode(F.split(F.regexp_replace("value", "\\n$", ""), "\\n"))
                         .alias("_pos", "line"))
    return lines.select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _fields(name: str) -> tuple[str, list]:
    return {"earthquake": (QUAKE_ARCHIVE_PREFIX, QUAKE_ARCHIVE_FIELDS),
            "wildfire": (FIRE_ARCHIVE_PREFIX, FIRE_ARCHIVE_FIELDS)}[name]


def bad_archive_lines(lines: DataFrame, hazard: str) -> DataFrame:
    """The lines of one hazard's archive that don't split into its fields."""
    prefix, fields = _fields(hazard)
    found = lines.where(F.col("path").startswith(prefix))
    return found.where(_is_bad(fields)).select("path", "line_no", "line")


def distinct_archive_records(lines: DataFrame, hazard: str) -> DataFrame:
    """Typed records of one hazard's archive, each text once, at its first `path` and `line_no`, with its `copies`.

    Copies are counted map-side before the shuffle, and only one of each is parsed.
    """
    prefix, fields = _fields(hazard)
    first = (lines.where(F.col("path").startswith(prefix)).groupBy("line")
             .agg(F.min(F.struct("path", "line_no")).alias("at"), F.count(F.lit(1)).alias("copies")))
    first = first.select("at.*", "copies", "line")
    return (first.where(~_is_bad(fields)).withColumn("_f", _split(fields))
            .select("path", "line_no", "copies", *[_typed(n, t, ARCHIVE_TIMESTAMP) for n, t in fields]))
