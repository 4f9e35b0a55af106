"""Near copies among texts: MinHash with tensored banding, confirmed on whole shingle sets.

Banding looks texts up in many tables, and each table's key needs minhashes of
its own. Here two small collections of sub-keys serve all tables: every pair of
a left and a right sub-key is the key of one table, so 8 + 8 sub-keys of three
minhashes (48 in all) make 64 tables instead of 384 minhashes.

1. Every text gives its set size, a digest of its set and its 64 table keys.
   Equal sets become one class, compared through its smallest id.
2. In every table, a text is a candidate for the smallest id under its key.
   Candidates form clusters, also those that meet in a single table: texts
   made of common passages may have another smallest id in each. That takes a
   number of rows in proportion to the texts, however many share a key.
3. Clusters are compared on whole sets in blocks. First a few hubs meet all
   texts of the cluster, which joins most of it; then every text outside the
   cluster's largest component meets all of it, so no link that would join two
   components inside a cluster is lost. Large clusters spread over many tasks.

Two texts of similarity 0.8 share a table with probability 0.99, of 0.9 with
more than 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.operators.components import connected_components
from hazardlake.llm.words import mix, shingle_sets, slices
from hazardlake.session import materialize, work_dir

SUB_KEYS = 8
MINHASHES = 3
HUBS = 32


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts whose sets of ``width``-word shingles overlap by ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. One row per row of
    ``docs``: doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id reachable over links) and kept (doc_id = component_id).
    A null or blank text has no shingles and links with nothing. Rows that
    repeat a doc_id belong together; a row without doc_id links with nothing,
    its component_id is null and it is kept. An empty table gives an empty result.
    """
    folder = work_dir(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, digest binary, keys array<long>"), f"{folder}/sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("b")), f"{folder}/classes")
    copies = filled.select("digest", F.col("doc_id").alias("a")).join(classes, "digest").select("a", "b")

    keyed = (filled.join(classes.select(F.col("b").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
             .select("doc_id", F.explode("keys").alias("key")))
    first = materialize(keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                        .where("low < high").select("key", "low"), f"{folder}/first")
    candidates = keyed.join(first, "key").where("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    clusters = _in_blocks(connected_components(candidates))
    sets = materialize(docs.join(clusters, docs.doc_id == clusters.node).mapInArrow(
        _sets(width), "node long, cluster long, blocks int, hub boolean, shingles array<long>"), f"{folder}/sets")

    links = materialize(_meet(sets, F.col("hub"), percent), f"{folder}/hub-links")
    if not sets.where("not hub").isEmpty():
        links = links.union(_rest(sets, links, percent))
    groups = connected_components(copies.union(links))
    return (sketches.join(groups, sketches.doc_id == groups.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True))))


def _sketch(width: int):
    factors = np.random.default_rng(5).integers(0, 1 << 63, (2 * SUB_KEYS * MINHASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    table = np.arange(SUB_KEYS * SUB_KEYS, dtype=np.uint64).reshape(SUB_KEYS, SUB_KEYS)

    def keys(shingles: np.ndarray) -> np.ndarray:
        low = (shingles * factors).min(axis=1).reshape(2, SUB_KEYS, MINHASHES)
        sub = mix(mix(low[..., 0]) + low[..., 1]) + low[..., 2]
        return mix(mix(sub[0][:, None] + table) + sub[1][None, :]).ravel().view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                sizes, digests, found = [], [], []
                for shingles in shingle_sets(texts, width):
                    sizes.append(len(shingles))
                    digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                    if len(shingles):
                        found.append(keys(shingles))
                ends = np.cumsum([0] + [SUB_KEYS * SUB_KEYS * (n > 0) for n in sizes]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))],
                    ["doc_id", "n_shingles", "digest", "keys"])
    return run


def _in_blocks(components: DataFrame) -> DataFrame:
    """(node, cluster, blocks, hub): into how many blocks the cluster is cut, and whether the node is one of its hubs.

    Every 1 / 2**k part of a cluster, by the node's hash, is a fair sample; k is
    chosen so that about ``HUBS`` nodes are hubs, and all are in a small cluster.
    """
    folder = work_dir(components.sparkSession, "clusters")
    nodes = materialize(components, f"{folder}/nodes")
    sizes = materialize(nodes.groupBy("component").agg(F.count("*").alias("size")), f"{folder}/sizes")
    return nodes.join(sizes, "component").select(
        "node", F.col("component").alias("cluster"),
        F.ceil(F.sqrt("size") / 4).cast("int").alias("blocks"),
        F.expr(f"size <= {HUBS} or node = component or pmod(xxhash64(node, 1), size) < {HUBS}").alias("hub"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select(["text", "node", "cluster", "blocks", "hub"])
            for start, texts in slices(batch.column(0)):
                sets = [s.view(np.int64) for s in shingle_sets(texts, width)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(start, len(texts)) for k in range(1, 5)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["node", "cluster", "blocks", "hub", "shingles"])
    return run


def _rest(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links of the nodes outside the largest component of their cluster, where hubs didn't meet everything."""
    folder = work_dir(sets.sparkSession, "clusters-rest")
    large = sets.where("blocks > 1").select("node", "cluster").distinct()
    groups = connected_components(links)
    placed = materialize(large.join(groups, "node", "left").select(
        "node", "cluster", F.coalesce("component", "node").alias("component")), f"{folder}/placed")
    parts = placed.groupBy("cluster", "component").count()
    largest = materialize(parts.groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")), f"{folder}/largest")
    outside = materialize(placed.join(largest, "cluster").where("component <> largest").select("node"), f"{folder}/outside")
    clusters = placed.join(outside, "node", "left_semi").select("cluster").distinct()
    again = (sets.join(clusters, "cluster", "left_semi")
             .join(outside.withColumn("moves", F.lit(True)), "node", "left"))
    return materialize(_meet(again, F.col("moves").isNotNull(), percent), f"{folder}/links")


def _meet(sets: DataFrame, visits: F.Column, percent: int) -> DataFrame:
    """Links (a, b) between the visiting nodes of each cluster and all of its nodes.

    Every node lives in one block of its cluster; visitors go to all blocks.
    """
    home = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    rows = sets.withColumn("visits", visits).withColumn("home", home).select(
        "cluster", "node", "shingles", "visits", "home",
        F.explode(F.when(F.col("visits"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array("home"))).alias("block"))
    rows = rows.select("cluster", "block", F.expr("case when block <> home then 2 when visits then 1 else 0 end").alias("role"),
                       "node", "shingles")
    return (rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "role")
            .mapInArrow(_compare(percent), "a long, b long"))


class _Block:
    """Residents of one block of a cluster, indexed by shingle, and the links found so far."""

    def __init__(self) -> None:
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.both: list[int] = []
        self.index = None
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (up := self.parent.get(node, node)) != node:
            self.parent[node] = node = self.parent.get(up, up)
        return node

    def close(self, percent: int) -> Iterator[tuple[int, int]]:
        """Index the residents and let those that also visit meet the others."""
        values = np.concatenate(self.sets) if self.sets else np.zeros(0, np.int64)
        sizes = np.array([len(s) for s in self.sets], np.int64)
        order = np.argsort(values, kind="stable")
        self.index = values[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes
        for k in self.both:
            yield from self.visit(self.nodes[k], self.sets[k], percent)

    def visit(self, node: int, shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        values, owners, sizes = self.index
        low, high = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        common = np.bincount(owners[at], minlength=len(sizes))
        for k in np.flatnonzero(100 * common >= percent * (len(shingles) + sizes - common)).tolist():
            a, b = self.root(node), self.root(self.nodes[k])
            if a != b:
                self.parent[max(a, b)] = min(a, b)
                yield node, self.nodes[k]


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, _Block()

        def made(links: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links],
                                              pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        for batch in batches:
            links: list[tuple[int, int]] = []
            clusters, blocks, roles, nodes = (batch.column(k).to_pylist() for k in range(4))
            sets = batch.column(4)
            for k, at in enumerate(zip(clusters, blocks)):
                if at != key:
                    if block.index is None:
                        links += block.close(percent)
                    key, block = at, _Block()
                shingles = sets[k].values.to_numpy(zero_copy_only=False)
                if roles[k] == 2:
                    if block.index is None:
                        links += block.close(percent)
                    links += block.visit(nodes[k], shingles, percent)
                else:
                    if roles[k]:
                        block.both.append(len(block.nodes))
                    block.nodes.append(nodes[k])
                    block.sets.append(shingles.copy())
            yield made(links)
        if block.index is None:
            yield made(list(block.close(percent)))
    return run
