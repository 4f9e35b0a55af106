"""Rows that a shuffle has sorted by key, read in a task as runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """(key, rows) for every run of rows equal in the first ``keys`` columns; a long run comes in several parts."""
    for batch in batches:
        if batch.num_rows:
            columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(keys)])
            cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield tuple(columns[:, a].tolist()), batch.slice(a, b - a)


def matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


#: SQL condition for a vector without null or non-finite components.
FINITE = "{0} is not null and size({0}) > 0 and forall({0}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
