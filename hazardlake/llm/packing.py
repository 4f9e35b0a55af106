"""Pack documents into training sequences by best fit over a histogram of lengths.

The plan is made from how many pieces of each length there are, not from the
pieces: a pattern of lengths that fills a sequence is repeated as often as the
counts allow. A pattern uses up a length, so a plan has about as many patterns
as there are lengths, for any number of documents. Every piece then takes the
planned slot that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.token_ids import token_ids
from hazardlake.llm.words import SLICE_BYTES
from hazardlake.session import materialize, work_dir

#: Rank offsets (24 bytes each) that are broadcast; with more, they are joined by a shuffle.
BROADCAST_OFFSETS = 2_000_000
SLOT = "length int, first long, last long, copies int, sequence long, offset int"


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text; other columns are ignored) in sequences of at most ``length`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``length`` are cut; all their
    pieces but the first are full. One row per piece: doc_id, piece (from 0),
    start (ids of the document before it), length, ids (binary, little-endian
    unsigned 32-bit), sequence_id and offset (its place, without gaps from 0).
    Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    made = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _cut(tokenizer_path, length, end_id), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
        "length int, ids binary, task int, nth long")
    made.write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), f"{folder}/offsets")
    histogram = {r.length: r.n for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, length), SLOT)
    offsets = offsets.drop("n")
    placed = pieces.join(F.broadcast(offsets) if offsets.count() <= BROADCAST_OFFSETS else offsets, ["task", "length"])
    placed = placed.withColumn("rank", F.expr("before + nth")).join(F.broadcast(slots), "length").where("rank >= first and rank < last")
    return placed.select("doc_id", "piece", "start", "length", "ids",
                         F.expr("sequence + (rank - first) div copies").alias("sequence_id"),
                         F.expr("offset + (rank - first) % copies * length").alias("offset"))


def plan_slots(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``histogram`` (pieces by length): which ranks of a length go to which sequences, and where.

    Pieces first .. last - 1 of a length go to successive sequences from
    ``sequence`` on, ``copies`` side by side in each, beginning at ``offset``.
    """
    left = np.zeros(length + 1, np.int64)
    left[list(histogram)] = list(histogram.values())
    done, slots, sequence = np.zeros(length + 1, np.int64), [], 0
    while len(open_lengths := np.flatnonzero(left)):
        pattern, room, free = Counter(), length, left.copy()
        size = int(open_lengths[-1])
        while size:
            pattern[size] += 1
            free[size] -= 1
            room -= size
            size = _best_fit(free, room)
        times = int(min(left[s] // n for s, n in pattern.items()))
        offset = 0
        for s, n in pattern.items():
            slots.append((s, int(done[s]), int(done[s]) + times * n, n, sequence, offset))
            done[s] += times * n
            left[s] -= times * n
            offset += s * n
        sequence += times
    return slots


def _best_fit(free: np.ndarray, room: int) -> int:
    """The length to put into ``room``: one that fills it alone, else the longer one of two that do, else the longest that fits."""
    fits = np.flatnonzero(free[:room + 1])
    if not len(fits) or fits[-1] == room:
        return room if len(fits) else 0
    pairs = fits[(free[room - fits] > 0) & ((fits * 2 != room) | (free[fits] > 1))]
    return int(pairs[-1] if len(pairs) else fits[-1])


def _cut(tokenizer_path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = token_ids(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for rows in row_slices(batch):
                made = []
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        made.append((doc_id, piece, a, b - a, ids[a:b].tobytes(), task, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made), (
                    rows.schema.field(0).type, pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])
    return run


def row_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose second column, the text, has about ``4 * SLICE_BYTES`` each."""
    sizes = np.cumsum([0 if n is None else n for n in pa.compute.binary_length(batch.column(1)).to_pylist()])
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + 4 * SLICE_BYTES, "right"))
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end
