"""Words and shingles of whole texts as 64-bit hashes, computed with numpy on Arrow batches.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); A-Z count as a-z. A null text
is an empty one. Texts are processed in slices of about ``SLICE_BYTES``, so
memory doesn't grow with the batch; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for slices of the usual size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES * 5 // 4), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, lower-cased UTF-8 texts) of each slice."""
    first, size, held = 0, 0, []
    for text in texts:
        held.append(b"" if (value := text.as_py()) is None else value.encode().lower())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield first, held
            first, size, held = first + len(held), 0, []
    if held:
        yield first, held


def bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, where each word starts and ends in them, and each text's first word (one more at the end)."""
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    return joined, starts, ends, np.searchsorted(starts, begins)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and each text's first word (one more at the end)."""
    joined, starts, ends, first = bounds(texts)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[joined] * _power(_BASE, len(joined)), dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(joined))[starts]), first


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``width`` words.

    A text with fewer words gives its whole sequence as one shingle, one
    without words an empty set.
    """
    words, first = word_hashes(texts)
    rolled = words.copy()
    for k in range(1, width):
        rolled[:-k or None] = mix(rolled[:-k or None]) + words[k:]
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= width:
            yield np.unique(rolled[start:end - width + 1])
        else:
            whole = words[start:min(start + 1, end)].copy()
            for k in range(start + 1, end):
                whole = mix(whole) + words[k]
            yield whole
