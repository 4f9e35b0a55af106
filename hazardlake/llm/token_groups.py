"""Aligns the tokens that a byte-level and a sentencepiece tokenizer make of the same text, by pointer jumping.

Both tokenizers cut the same bytes. Every token points to the token of the other
tokenizer that overlaps it and reaches farthest to the right; a token that ends
where the other tokenizer also cuts ends its group. Following the pointers leads
every token to the last one of its group. All pointers of many texts are followed
together, and each round doubles the steps taken, so few rounds are needed however
long a group is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.frequent import least_frequent
from hazardlake.llm.packing import row_slices
from hazardlake.llm.token_ids import FEW_PIECES, token_ids, vocabulary_bytes
from hazardlake.session import materialize, work_dir

#: Counts of this many frequent links are sent to all tasks (24 bytes each); others are joined by a shuffle.
BROADCAST_LINKS = 1 << 20
#: Groups with more links than this are counted by distinct ids instead of token by token.
LARGE_GROUP = 4096
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<link:long,times:long>>"


class PieceIds:
    """Encodes texts with a sentencepiece model, with every distinct word encoded once per process.

    Words may be encoded alone if no piece of the vocabulary goes on past a
    space; with other models, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.spelled = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if not self.by_word:
            return [np.array(ids, "<u4") for ids in self.model.encode(texts, num_threads=1)]
        # The model puts a space before each text: here before the whole one, and later in place of each word's own.
        texts = [" " + text for text in texts]
        words = [_WORDS.findall(text) if "\0" in text or "  " in text or text[-1] == " " else text.replace(" ", "\0 ").split("\0")
                 for text in texts]
        order = list(set().union(*words).difference(self.known))
        encoded = self.model.encode([word[1:] for word in order], num_threads=1)
        more = {word: array("I", ids).tobytes() for word, ids in zip(order, encoded)}
        self.known.update(more)
        made = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4") for parts in words]
        if len(self.known) > FEW_PIECES:
            for word in more:
                del self.known[word]
        return made


#: Spaces and the word after them; spaces at the end belong to the last word.
_WORDS = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The encoder of a model file, shared by all tasks of a Python worker."""
    return PieceIds(path)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every text of ``docs`` (doc_id, text; other columns are ignored).

    The byte-level tokenizer (A) reads a space and the text; the sentencepiece
    model (B) puts that space there itself. Special tokens in a text are plain
    text. One row per row: doc_id, n_a and n_b (tokens), n_groups, groups (the
    ids, as ``a1,a2|b1;a3|b2,b3``) and links: how often an A and a B token share
    a group, by ``a << 32 | b``. A null or empty text has no tokens, and neither
    has one that a tokenizer doesn't keep as it is.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _align(byte_path, piece_path), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add n_links, n_best and count_sum to rows of ``align_documents``; other columns stay, links goes.

    A link counts in as many rows as hold it. n_best is how many of a row's
    links count as much as any of their A id; count_sum is the sum over its links.
    """
    spark, folder = aligned.sparkSession, work_dir(aligned.sparkSession, "token-links")
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/aligned")
    links = rows.select("row", F.explode("links").alias("x")).select("row", "x.*")
    counts = materialize(links.groupBy("link").agg(F.count("*").alias("n")), f"{folder}/counts")
    # At most one row per id of the vocabulary.
    highest = counts.groupBy(F.expr("link >> 32").alias("a")).agg(F.max("n").alias("most"))
    counts = materialize(counts.withColumn("a", F.expr("link >> 32")).join(F.broadcast(highest), "a")
                         .select("link", "n", (F.col("n") == F.col("most")).alias("best")), f"{folder}/weights")
    least = least_frequent(counts, BROADCAST_LINKS)
    sums = [F.sum("times").alias("n_links"), F.sum(F.expr("if(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * n")).alias("count_sum")]
    frequent = F.broadcast(counts.where(F.col("n") >= least))
    parts = links.join(frequent, "link").groupBy("row").agg(*sums).union(
        links.join(frequent, "link", "left_anti").join(counts.where(F.col("n") < least), "link").groupBy("row").agg(*sums))
    names = ["n_links", "n_best", "count_sum"]
    total = parts.groupBy("row").agg(*[F.sum(name).alias(name) for name in names])
    return rows.drop("links").join(total, "row", "left").drop("row").fillna(0, names)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens given by where they end, the last B token of the group of every A and every B token."""
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    after = np.concatenate([len(a_ends) + to_b, np.where(a_ends[to_a] > b_ends, to_a, len(a_ends) + np.arange(len(b_ends)))])
    while (further := after[after] != after).any():
        after = np.where(further, after[after], after)
    return after[:len(a_ends)] - len(a_ends), after[len(a_ends):] - len(a_ends)


def _align(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = token_ids(byte_path, plain=True, kept=FEW_PIECES), piece_ids(piece_path)
        aligner = _Aligner(vocabulary_bytes(a_side.tokenizer), b_side.spelled)
        for batch in batches:
            for rows in row_slices(batch):
                texts = [text or "" for text in rows.column(1).to_pylist()]
                columns = aligner.align(texts, a_side.encode([" " + text for text in texts]), b_side.encode(texts))
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
    return run


class _Aligner:
    """Aligns slices of texts, given what every id of both tokenizers stands for."""

    def __init__(self, a_spelled: list[bytes], b_spelled: list[bytes]) -> None:
        self.spelled = a_spelled, b_spelled
        self.sizes = [np.fromiter(map(len, spelled), np.int64, len(spelled)) for spelled in self.spelled]
        self.ids = max(map(len, self.spelled))
        self.names = [f"{k}{mark}" for mark in ",|;" for k in range(self.ids)]

    def align(self, texts: list[str], a: list[np.ndarray], b: list[np.ndarray]) -> list[pa.Array]:
        none = np.zeros(0, np.int64)
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(spelled.__getitem__, ids[k].tolist())) != whole for spelled, ids in zip(self.spelled, (a, b))):
                a[k] = b[k] = none
        a_first, b_first = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        a_ids, b_ids = (np.concatenate([none, *ids]).astype(np.int64) for ids in (a, b))
        a_last, b_last = group_ends(np.cumsum(self.sizes[0][a_ids]), np.cumsum(self.sizes[1][b_ids]))
        # Groups are numbered from 0 by their last B token.
        ends = np.flatnonzero(b_last == np.arange(len(b_last)))
        a_group, b_group = np.searchsorted(ends, a_last), np.searchsorted(ends, b_last)
        n_groups = np.diff(np.searchsorted(ends, b_first))
        return [pa.array(np.diff(a_first)), pa.array(np.diff(b_first)), pa.array(n_groups),
                pa.array(self._texts(a_ids, a_group, b_ids, b_group, a_first + b_first)),
                self._links(a_ids, a_group, b_ids, b_group, np.repeat(np.arange(len(texts)), n_groups), len(texts))]

    def _texts(self, a_ids, a_group, b_ids, b_group, first) -> list[str]:
        """The groups of every text as text; within a group, A ids come first."""
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(side != np.append(side[1:], -1), 1 + side % 2, 0)
        parts = list(map(self.names.__getitem__, (np.concatenate([a_ids, b_ids])[order] + mark * self.ids).tolist()))
        return ["".join(parts[x:y])[:-1] for x, y in zip(first[:-1].tolist(), first[1:].tolist())]

    def _links(self, a_ids, a_group, b_ids, b_group, owner, count) -> pa.Array:
        """For every text its distinct links and how often each occurs."""
        n_a, n_b = (np.bincount(group, minlength=len(owner)) for group in (a_group, b_group))
        b_start = np.cumsum(n_b) - n_b
        large = n_a * n_b > LARGE_GROUP
        met = np.where(large[a_group], 0, n_b[a_group])
        at = np.arange(met.sum()) + np.repeat(b_start[a_group] - np.cumsum(met) + met, met)
        # A text's place in the slice, then both ids, each below 2**24.
        keys = np.repeat(owner[a_group] << 48 | a_ids << 24, met) | b_ids[at]
        keys.sort()
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[firsts], np.diff(np.append(firsts, len(keys)))
        if large.any():
            more = [(keys, times)]
            for g in np.flatnonzero(large).tolist():
                (a, a_times), (b, b_times) = (np.unique(ids[group == g], return_counts=True) for ids, group in ((a_ids, a_group), (b_ids, b_group)))
                more.append(((owner[g] << 48 | a[:, None] << 24 | b).ravel(), (a_times[:, None] * b_times).ravel()))
            keys, at = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
            times = np.bincount(at, np.concatenate([t for _, t in more])).astype(np.int64)
        links = (keys >> 24 & (1 << 24) - 1) << 32 | keys & (1 << 24) - 1
        first = np.searchsorted(keys, np.arange(count + 1) << 48).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays([pa.array(links), pa.array(times)], ["link", "times"]))
