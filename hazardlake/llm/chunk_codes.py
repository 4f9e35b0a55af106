"""Byte-level BPE ids of whole texts, with passages that documents share encoded once, and texts from ids.

A rolling hash over the last 32 bytes cuts texts where its value says so. The
cuts depend on the text around them alone, so documents that share a passage
share its chunks, wherever it stands. Documents are dealt to tasks by their
smallest chunk, which brings copies and near copies together, and a task encodes
every chunk once.

A chunk may begin or end within a word. So its first and last words are left
out, and at each join they are encoded again, together with the known words on
both sides. The result stands if these come out as before; if not, the whole
text is encoded at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hazardlake.llm.packing import row_slices
from hazardlake.llm.token_ids import FEW_PIECES, TokenIds, token_ids, vocabulary_bytes

WINDOW = 32
#: A cut every 512 bytes on average.
CUT_BITS = 9
#: Text of the chunks that a process keeps; rows are sorted, so copies follow each other.
KEPT_BYTES = 1 << 24
_NONE = np.zeros(0, "<u4")
_GEAR = np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Up to the last, and the first, place before white space that a word follows.
_UP_TO_LAST = re.compile(r"(?s).*(?=[^\S\x1c-\x1f]\S)")
_FIRST = re.compile(r"(?=[^\S\x1c-\x1f]\S)")


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """doc_id and ids (array) of every row of ``docs`` (doc_id, text; other columns are ignored).

    The ids are those of the tokenizers library without added special tokens. A
    null or empty text has none; repeated rows come as often as they occur. With
    ``decode`` a column text holds what the ids decode to, from the same task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    routed = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _route, f"doc_id {kind}, text string, chunk long")
    # Rebalancing splits a chunk's documents over several tasks where they are very many.
    return routed.hint("rebalance", "chunk").sortWithinPartitions("chunk").mapInArrow(
        _encode(tokenizer_path, decode), f"doc_id {kind}, ids array<int>" + ", text string" * decode)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with the text of its ids in a column text; null ids give a null text."""
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = vocabulary_bytes(token_ids(tokenizer_path).tokenizer)
        for batch in batches:
            texts = [None if ids is None else _decode(spelled, ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def _decode(spelled: list[bytes], ids: list[int]) -> str:
    return b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace")


def chunks(text: bytes) -> list[bytes]:
    """The text cut by content; no cut falls within a character."""
    data = np.frombuffer(text, np.uint8)
    rolled, reach = _GEAR[data], 1
    while reach < WINDOW:
        before = rolled[:-reach] << np.uint64(reach)
        rolled[reach:] += before
        reach *= 2
    cuts = np.flatnonzero(rolled[WINDOW - 1:-1] >> np.uint64(WINDOW) & np.uint64((1 << CUT_BITS) - 1) == 0) + WINDOW
    cuts = [0, *cuts[data[cuts] & 0xC0 != 0x80].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [min(map(crc32, chunks(text.encode()))) if text else None for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "chunk"])


class _Chunk(NamedTuple):
    """A chunk's text before its first whole word, that word, the ids of all whole words, the last of them, and the text after it."""

    head: str
    first: str
    ids: np.ndarray
    last: str
    tail: str


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks."""

    def __init__(self, encoder: TokenIds) -> None:
        self.encoder = encoder
        self.known: dict[bytes, _Chunk | str] = {}
        self.size = 0

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text."""
        texts = [text or "" for text in texts]
        cut = [[] if self.encoder.has_special(text) else chunks(text.encode()) for text in texts]
        self._learn(set().union(*cut))
        joins = [self._joins(parts) for parts in cut]
        edges = self._table({edge for found in joins for left, _, right in found for edge in (left, right)}, self.encoder.encode)
        whole = self._table({left + middle + right for found in joins for left, middle, right in found}, self.encoder.encode_whole)
        made = []
        for text, parts, found in zip(texts, cut, joins):
            repaired = []
            for left, middle, right in found:
                before, ids, after = edges[left], whole[left + middle + right], edges[right]
                end = len(ids) - len(after)
                if end < len(before) or (ids[:len(before)] != before).any() or (ids[end:] != after).any():
                    break
                repaired.append(ids[len(before):end])
            else:
                if parts:
                    inner = [chunk.ids for part in parts if isinstance(chunk := self.known[part], _Chunk)]
                    made.append(np.concatenate([ids for both in zip_longest(repaired, inner, fillvalue=_NONE) for ids in both]))
                    continue
            made.append(self.encoder.encode_whole([text])[0])
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        return made

    def _table(self, texts: set[str], encode) -> dict[str, np.ndarray]:
        order = list(texts)
        return dict(zip(order, encode(order)))

    def _learn(self, found: set[bytes]) -> None:
        """Encode the whole words of chunks that are new. A chunk without any is kept as its text."""
        new, inner = [], []
        for chunk in found.difference(self.known):
            text = chunk.decode()
            self.size += len(chunk)
            first, last = _FIRST.search(text), _UP_TO_LAST.match(text)
            if first is None or first.start() == last.end():
                self.known[chunk] = text
            else:
                new.append((chunk, text, first.start(), last.end()))
                inner.append(text[first.start():last.end()])
        for (chunk, text, a, b), words, ids in zip(new, inner, self.encoder.encode(inner)):
            second, before_last = _FIRST.search(words, 1), _UP_TO_LAST.match(words)
            self.known[chunk] = _Chunk(text[:a], words[:second.start()] if second else words, ids, words[before_last.end():], text[b:])

    def _joins(self, parts: list[bytes]) -> list[tuple[str, str, str]]:
        """For the start of a text, every join and its end: the known word before, the text to encode again, the known word after."""
        found, left, middle = [], "", ""
        for part in parts:
            chunk = self.known[part]
            if isinstance(chunk, str):
                middle += chunk
            else:
                found.append((left, middle + chunk.head, chunk.first))
                left, middle = chunk.last, chunk.tail
        return [*found, (left, middle, "")] if parts else []


def _encode(tokenizer_path: str, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(token_ids(tokenizer_path, kept=FEW_PIECES))
        spelled = vocabulary_bytes(encoder.encoder.tokenizer)
        for batch in batches:
            for rows in row_slices(batch):
                ids = encoder.encode(rows.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                columns = {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends), values)}
                if decode:
                    columns["text"] = pa.array([_decode(spelled, found.tolist()) for found in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
    return run
