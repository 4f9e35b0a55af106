"""Near copies among embeddings, by a pivot-permutation index.

A bounded sample of vectors serves as pivots. Every vector is described by its
nearest pivots in order; vectors that point the same way have nearly the same
ones. Each pivot has an inverted list per label: the vectors nearest to it. A
vector looks through the lists of its nearest pivots, keeps those vectors that
share enough pivots with it, and confirms them by exact cosine.

Equal vectors are compared once. A long list is cut into blocks that go to
different tasks; inside a task links are counted, not written as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.blocks import FINITE, key_runs, matrix
from hazardlake.operators.components import connected_components
from hazardlake.session import materialize, work_dir

#: Vectors from which the pivots are chosen, and the most pivots.
SAMPLE = 2048
PIVOTS = 256
NEAREST = 12
PROBES = 5
SHARED = 4
BLOCK = 1024


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. One
    row per row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable), kept (vec_id = component_id). Vectors that are
    null, empty, zero or hold null or non-finite components, and those without
    a label, link with nothing. Vectors of different length never link. Rows that
    repeat a vec_id with another embedding or label are vectors of their own.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = F.expr(FINITE.format("embedding") + " and exists(embedding, x -> x <> 0) and label is not null and vec_id is not null")
    rows = rows.withColumn("list", F.when(usable, F.xxhash64("label", F.size("embedding")))) \
        .withColumn("same", F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))))
    groups = materialize(rows.where("list is not null").groupBy("list", "same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), f"{folder}/groups")
    nodes = rows.join(groups, ["list", "same", "vec_id"]).dropDuplicates(["node"]).select("list", "node", "copies", "embedding", "vec_id", "same")

    sample = nodes.orderBy(F.xxhash64("vec_id"), "list", "same").limit(SAMPLE).select("embedding").collect()
    pivots = spark.sparkContext.broadcast(_apart([np.array(r.embedding) for r in sample]))
    described = materialize(nodes.select("list", "node", "copies", "embedding").mapInArrow(_describe(pivots), "list long, node long, copies long, vector array<double>, nearest array<int>"),
                            f"{folder}/described")
    sizes = materialize(described.groupBy("list", F.expr("nearest[0]").alias("pivot")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), f"{folder}/sizes")
    home = F.expr("nearest[0]")
    stored = described.withColumn("pivot", home).join(sizes, ["list", "pivot"]) \
        .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).withColumn("visits", F.lit(0))
    visiting = described.withColumn("pivot", F.explode(F.slice("nearest", 1, PROBES))).join(sizes, ["list", "pivot"]) \
        .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("visits", F.lit(1))
    columns = ["list", "pivot", "block", "visits", "node", "copies", "vector", "nearest"]
    found = materialize(stored.select(columns).union(visiting.select(columns)).repartition("list", "pivot", "block")
                        .sortWithinPartitions("list", "pivot", "block", "visits")
                        .mapInArrow(_compare(cosine), "node long, links long, other long"), f"{folder}/found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = materialize(groups.join(links, "node", "left").join(parts, "node", "left").select(
        "list", "same", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("part")), f"{folder}/placed")
    names = materialize(placed.groupBy("part").agg(F.min("vec_id").alias("component")), f"{folder}/names")
    linked = placed.join(names, "part").select("list", "same", "n_links", "component")
    return (rows.select("vec_id", "list", "same").join(linked, ["list", "same"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True))))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _apart(sample: list[np.ndarray]) -> list[np.ndarray]:
    """Up to ``PIVOTS`` vectors of the sample that aren't close to each other, so that a crowd of near copies doesn't supply many."""
    chosen: list[np.ndarray] = []
    for vector in sample:
        if len(chosen) < PIVOTS and all(len(vector) != len(p) or (_unit(vector[None]) @ _unit(p[None]).T)[0, 0] < 0.9 for p in chosen):
            chosen.append(vector)
    return chosen


def _describe(pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column(3)).to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                vectors = _unit(matrix(part.column(3)))
                # Pivots of another length count as padded or cut; they only steer the search.
                points = _unit(np.stack([np.resize(p, n) for p in pivots.value]) + 1e-300)
                nearest = np.argsort(-(vectors @ points.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(k) for k in range(3)), pa.array(list(vectors), pa.list_(pa.float64())), pa.array(list(nearest), pa.list_(pa.int32()))],
                    ["list", "node", "copies", "vector", "nearest"])
    return run


def _members(nearest: np.ndarray) -> np.ndarray:
    """A row of zeros and ones per vector: which pivots are among its nearest."""
    found = np.zeros((len(nearest), PIVOTS), np.float32)
    np.put_along_axis(found, nearest, 1, axis=1)
    return found


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, home = None, [], None
        for (*key, visits), rows in key_runs(batches, 4):
            if key != at:
                at, parts, home = key, [], None
            if not visits:
                parts.append(rows)
                continue
            if home is None:
                stored = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                nearest = matrix(stored.column(7), np.int64)
                home = (stored.column(4).to_numpy(), stored.column(5).to_numpy(), matrix(stored.column(6)), _members(nearest),
                        _members(nearest[:, :PROBES]))
            nodes, copies, vectors, members, probes = home
            for start in range(0, rows.num_rows, BLOCK):
                part = rows.slice(start, BLOCK)
                ids, own, nearest = part.column(4).to_numpy(), part.column(5).to_numpy(), matrix(part.column(7), np.int64)
                linked = (_members(nearest) @ members.T >= min(SHARED, nearest.shape[1])) & (matrix(part.column(6)) @ vectors.T >= cosine)
                linked &= ids[:, None] != nodes[None, :]
                counts = linked @ copies
                # A stored vector finds the visitor by itself if it looks through the visitor's list.
                finds = probes[:, nearest[:, 0]].T > 0
                back = own @ (linked & ~finds)
                low, high = _lowest(linked, ids, nodes)
                yield _rows(ids, counts, low)
                yield _rows(nodes, back, high)
    return run


def _lowest(linked: np.ndarray, ids: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each visitor and each stored vector reaches over the links of one block."""
    none = np.iinfo(np.int64).max
    while True:
        before = ids, nodes
        ids = np.minimum(ids, np.where(linked, nodes[None, :], none).min(axis=1))
        nodes = np.minimum(nodes, np.where(linked, ids[:, None], none).min(axis=0))
        if (ids == before[0]).all() and (nodes == before[1]).all():
            return ids, nodes


def _rows(nodes: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.array(other, mask=other == nodes)],
                                      ["node", "links", "other"])
