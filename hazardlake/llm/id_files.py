"""Files of token ids in Simple-8b: 64-bit words that each hold as many ids as their largest one allows.

The top four bits of a word are its selector, which says how many ids of which
width the other 60 hold. Selector 0 is the escape for an id of more than 60
bits: the word is its place in the block's list of long ids. A file is a Parquet
table of blocks in document order. A block has the words of some whole documents, the ids' number
per document and the number of ids before it in its part, so blocks
are read independently and words of one selector are unpacked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.llm.packing import row_slices
from hazardlake.llm.token_ids import token_ids

BLOCK_IDS = 1 << 16
#: Ids in a word and bits of each, by selector from 1 on.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))


def encode_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of unsigned ids and the list of ids that needed an escape."""
    ids = np.asarray(ids, np.uint64)
    step, selector = np.ones(len(ids), np.int64), np.zeros(len(ids), np.int64)
    free = np.ones(len(ids), bool)
    widths = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    for s, (n, width) in enumerate(LAYOUTS, 1):
        wide = widths > width
        if np.count_nonzero(wide) > len(ids) - n:
            continue
        past = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(wide, out=past[1:])
        fits = np.flatnonzero(free[:len(ids) - n + 1] & (past[n:] == past[:len(ids) - n + 1]))
        step[fits], selector[fits], free[fits] = n, s, False
    starts, at, steps = [], 0, step.tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        here = np.flatnonzero(chosen == s)
        if s:
            n, width = LAYOUTS[s - 1]
            values = ids[starts[here][:, None] + np.arange(n)]
            words[here] |= (values << (np.arange(n) * width).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
        else:
            words[here] |= np.arange(len(here), dtype=np.uint64)
    return words, ids[starts[chosen == 0]]


def decode_words(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``encode_words`` put into ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([1, *(n for n, _ in LAYOUTS)])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint64)
    for s in np.unique(chosen):
        here = chosen == s
        if s:
            n, width = LAYOUTS[s - 1]
            values = words[here][:, None] >> (np.arange(n) * width).astype(np.uint64)
            ids[starts[here][:, None] + np.arange(n)] = values & np.uint64((1 << width) - 1)
        else:
            ids[starts[here]] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``end_id``, to ``path`` in ascending doc_id order.

    A null or empty text gives ``end_id`` alone; a null doc_id comes first;
    rows that repeat a doc_id stay together. ``path`` must not exist yet.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(tokenizer_path, end_id),
                       "part int, before long, doc_ids array<long>, counts array<int>, words binary, escapes binary") \
        .write.option("compression", "zstd").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), ids (binary, little-endian unsigned 32-bit) of every document in ``path``."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.max(F.expr("before + aggregate(counts, 0L, (a, n) -> a + n)")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # One row per task that wrote.
    return (blocks.join(F.broadcast(parts), "part").select(F.expr("first + before").alias("before"), "doc_ids", "counts", "words", "escapes")
            .mapInArrow(_read, "doc_id long, start long, ids binary"))


def _write(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = token_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            words, escapes = encode_words(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "doc_ids": docs, "counts": [len(x) for x in held],
                "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes()}], BLOCK)
        for batch in batches:
            for rows in row_slices(batch):
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    docs.append(doc_id)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        before, docs, held, size = before + size, [], [], 0
        if docs:
            yield block()
    return run


BLOCK = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                   ("words", pa.binary()), ("escapes", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_words(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8")).astype("<u4")
            ends = np.cumsum(row["counts"])
            starts = ends - row["counts"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + starts),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])
