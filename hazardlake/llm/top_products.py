"""Exact top-k inner products by the threshold algorithm over sorted lists.

Candidates are cut into blocks of fixed size. For every dimension a block has a
list of its vectors sorted by that component. A query walks down the lists of
all dimensions side by side, from the end that its own component favours, and
scores every vector it meets. A vector not met yet can't score more than the
components at the current depth allow; once the kth score is above that bound,
the block is done. The blocks' results are merged into the final k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.blocks import FINITE, key_runs, matrix

BLOCK = 8192
QUERY_BLOCK = 1024


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself excluded; ties go to the smaller vec_id.

    Both have vec_id and embedding (whole numbers); other columns are ignored.
    One row per hit: query_id, rank (from 1), vec_id, score. Vectors that are
    null or hold null components, and rows without vec_id, take no part.
    """
    usable = "vec_id is not null and " + FINITE.format("embedding")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable)
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable)
    blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))
    own = "cast(pmod(xxhash64(vec_id), {0}) as int)"
    every = "explode(sequence(0, {0} - 1))"
    stored = vectors.selectExpr(f"{own.format(blocks)} as block", f"{every.format(query_blocks)} as query_block", "0 as asks", "vec_id", "embedding")
    asking = queries.selectExpr(f"{every.format(blocks)} as block", f"{own.format(query_blocks)} as query_block", "1 as asks", "vec_id", "embedding")
    hits = (stored.union(asking).withColumn("size", F.size("embedding")).select("size", "block", "query_block", "asks", "vec_id", "embedding")
            .repartition("size", "block", "query_block").sortWithinPartitions("size", "block", "query_block", "asks")
            .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Lists:
    """A block's vectors with one sorted list per dimension."""

    def __init__(self, parts: list[pa.RecordBatch]) -> None:
        self.ids = np.concatenate([p.column(4).to_numpy() for p in parts])
        self.vectors = np.concatenate([matrix(p.column(5), np.int64) for p in parts])
        self.order = np.argsort(self.vectors, axis=0)
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        n, depth, done = len(self.ids), 0, 16
        met, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = self.ids == query_id
        rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        while True:
            done = min(done, n)
            fresh = np.zeros(n, bool)
            fresh[self.order[n - done:n - depth, rising]] = True
            fresh[self.order[depth:done, falling]] = True
            if done == n:
                fresh[:] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            met = np.concatenate([met, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            best = np.lexsort((self.ids[met], -scores))[:k]
            met, scores = met[best], scores[best]
            bound = self.sorted[n - done, rising] @ query[rising] + self.sorted[done - 1, falling] @ query[falling]
            if done == n or len(scores) == k and scores[-1] > bound:
                return self.ids[met], scores
            depth, done = done, 4 * done


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, lists = None, [], None
        for (*key, asks), rows in key_runs(batches, 4):
            if key != at:
                at, parts, lists = key, [], None
            if not asks:
                parts.append(rows)
            elif parts:
                lists = lists or _Lists(parts)
                for query_id, query in zip(rows.column(4).to_pylist(), matrix(rows.column(5), np.int64)):
                    ids, scores = lists.top(query_id, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])
    return run
