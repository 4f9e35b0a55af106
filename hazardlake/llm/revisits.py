"""Resolve not-modified captures of a web archive to the full response that they stand for.

A revisit record says only that a page hadn't changed. It stands for the latest
earlier full response of the same canonical URL, if their validators agree. All
records are sorted by URL and time over the whole cluster, so even a URL with
very many captures is spread over tasks. A task carries the last response along;
one response per task is handed on to the tasks after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.session import materialize, work_dir

#: Headers that describe the stored body; a not-modified answer can't change them.
FIXED_HEADERS = ("content-encoding", "content-length", "content-location", "content-md5", "content-range", "content-type",
                 "connection", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")
RESPONSE = "struct<record_id:string,captured_at:timestamp,headers:map<string,string>>"


def canonical_url(url: Column) -> Column:
    """One form for URLs of the same page: no scheme, ``www.``, default port, fragment or last slash; lower-case host."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), "/$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records``: record_id, url, captured_at, response_id, outcome and headers.

    ``records`` has record_id, url, captured_at, kind (``response`` or
    ``revisit``; others are ignored) and headers (map; names in any case; of names that differ in case only, the first in order counts). The outcome is
    ``resolved``, ``unchecked`` (no validator to compare), ``changed`` (the
    entity tag, or without one the modification date, differs) or ``missing``
    (no earlier response, or no URL or time). Headers are those of the
    response, updated by the revisit's where permitted; the revisit's own if it isn't resolved.
    Of responses at the same time the one with the largest record_id counts; a revisit never
    resolves to a response of its own instant.
    """
    folder = work_dir(records.sparkSession, "revisits")
    entries = "transform(array_sort(map_entries(headers)), e -> struct(lower(e.key) as key, e.value as value))"
    first = f"filter({entries}, (e, i) -> e.value is not null and array_position(transform({entries}, x -> x.key), e.key) = i + 1)"
    rows = records.where("kind in ('response', 'revisit')").select(
        canonical_url(F.col("url")).alias("page"), F.col("captured_at").cast("timestamp").alias("captured_at"), (F.col("kind") == "response").alias("full"),
        F.col("record_id").cast("string").alias("record_id"), "url",
        F.expr(f"map_from_entries({first})").alias("headers"))
    order = ["page", "captured_at", "full", "record_id"]
    filled = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _carry, f"part int, last boolean, page string, captured_at timestamp, record_id string, url string, headers map<string,string>, response {RESPONSE}"),
        f"{folder}/filled")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = filled.where("last").select("part", F.last(F.when(F.col("response").isNotNull(), F.struct("page", "response")), True).over(before).alias("handed"))
    found = filled.where("not last").join(F.broadcast(handed), "part", "left").withColumn(
        "response", F.expr("coalesce(response, if(handed.page = page and handed.response.captured_at < captured_at, handed.response, null))"))
    tag = "regexp_replace({}['etag'], '^W/', '')"
    old, new = "response.headers", "headers"
    outcome = F.expr(f"""case
        when response is null then 'missing'
        when {tag.format(new)} is not null and {tag.format(old)} is not null then if({tag.format(new)} = {tag.format(old)}, 'resolved', 'changed')
        when {new}['last-modified'] is not null and {old}['last-modified'] is not null
            then if({new}['last-modified'] = {old}['last-modified'], 'resolved', 'changed')
        else 'unchecked' end""")
    fixed = ", ".join(f"'{name}'" for name in FIXED_HEADERS)
    merged = F.expr(f"""map_concat(map_filter({old}, (k, v) -> k in ({fixed}) or not coalesce(map_contains_key({new}, k), false)),
        map_filter(coalesce({new}, map()), (k, v) -> k not in ({fixed})))""")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(F.col("outcome").isin("resolved", "unchecked"), F.col("response.record_id")).alias("response_id"),
        "outcome", F.when(F.col("outcome").isin("resolved", "unchecked"), merged).otherwise(F.col("headers")).alias("headers"))


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Revisits with the last earlier response of their page in this task, then one row with what to hand on."""
    part, page, response, schema = TaskContext.get().partitionId(), None, None, None
    for batch in batches:
        made = []
        if schema is None:
            at, headers = batch.schema.field("captured_at").type, batch.schema.field("headers").type
            schema = pa.schema([("part", pa.int32()), ("last", pa.bool_()), ("page", pa.string()), ("captured_at", at), ("record_id", pa.string()),
                                ("url", pa.string()), ("headers", headers),
                                ("response", pa.struct([("record_id", pa.string()), ("captured_at", at), ("headers", headers)]))])
        for row in batch.to_pylist():
            if row["page"] != page:
                page, response = row["page"], None
            usable = page is not None and row["captured_at"] is not None
            if row["full"]:
                if usable:
                    response = {k: row[k] for k in ("record_id", "captured_at", "headers")}
            else:
                made.append({"part": part, "last": False, "page": page, "captured_at": row["captured_at"], "record_id": row["record_id"],
                             "url": row["url"], "headers": row["headers"], "response": response if usable else None})
        yield pa.RecordBatch.from_pylist(made, schema)
    if schema is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "last": True, "page": page, "response": response}], schema)
