"""Log-likelihood of whole documents by a recurrent language model with a class-factored softmax.

A word's probability is that of its class, which the network predicts from the
text before it, times that of the word within its class, from counts over all
training documents. The most frequent words are classes of their own; all others share one of
``ENDINGS`` classes by their last byte. Every task trains a copy of the network
on its own documents; the copies are averaged, weighted by their words, after each pass.

Counts of frequent words are sent to all tasks, in a table of bounded size. The
rare words of a document are counted for it by a join, so every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.frequent import least_frequent
from hazardlake.llm.recurrent import Trainer, first_weights, log_probabilities, shapes
from hazardlake.llm.words import bounds, slices, word_hashes
from hazardlake.session import materialize, work_dir

SINGLE = 64
ENDINGS = 32
#: Words whose counts all tasks get.
FREQUENT = 1 << 18
#: Words that run through the network together.
BATCH_WORDS = 1 << 21
PASSES = 2
END = np.int64(0x1E2D)  # stands for the end of a text among word hashes


@dataclass
class _Counts:
    """Frequent words (sorted) with their counts and classes; totals of all words, by class and together."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_words: np.ndarray
    class_kinds: np.ndarray

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, 0 if it isn't frequent, and its class."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.counts[at], 0), np.where(known & (self.classes[at] < SINGLE), self.classes[at], SINGLE + endings)


def score_documents(docs: DataFrame, learns: str = "true") -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; other columns are ignored), learning from the rows where ``learns`` holds.

    One row per row: doc_id, n_tokens (words and one end), n_known (of them,
    those in training texts), train_tokens, base_score (log10 probability by smoothed word
    counts alone) and score (by the model). A null or blank text is its end alone.
    Without training rows both scores rest on equal chances.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(F.expr(learns), F.lit(False)).alias("learns"))
    taught = docs.where("learns").select("text")
    vocabulary = materialize(taught.mapInArrow(_count, "word long, ending int, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n")), f"{folder}/vocabulary")
    counts = _frequent(vocabulary)
    shared = spark.sparkContext.broadcast(counts)
    classes = SINGLE + ENDINGS
    weights = first_weights(classes, np.log((counts.class_words + 1) / (counts.class_words + 1).sum()).astype(np.float32))
    for _ in range(PASSES):
        rows = taught.mapInArrow(_train(shared, weights), "place int, value double, words double").groupBy("place").agg(
            (F.sum("value") / F.sum("words")).alias("value")).orderBy("place").toArrow().to_pandas()
        if len(rows):
            flat, weights = rows["value"].to_numpy(np.float32), {}
            for name, shape in shapes(classes).items():
                weights[name], flat = flat[:shape[0] * shape[1]].reshape(shape), flat[shape[0] * shape[1]:]
    scored = materialize(docs.mapInArrow(
        _score(shared, weights), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row string, n_tokens long, "
        "n_known long, counted double, spread double, rare array<long>"), f"{folder}/scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(vocabulary.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.expr("times * log10(coalesce(n, 0) + 0.5D)")).alias("more"),
                                F.sum(F.expr("if(n is null, 0, times)")).alias("found")))
    total, kinds = int(counts.class_words.sum()), int(counts.class_kinds.sum())
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("counted") + F.coalesce("more", F.lit(0.0)) + F.col("spread")).alias("score"))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending classes of the texts with an end after each, and where each text starts (one more at the end)."""
    joined, _, ends, _ = bounds(texts)
    words, first = word_hashes(texts)
    return (np.insert(words.view(np.int64), first[1:], END), np.insert((joined[ends - 1] % ENDINGS).astype(np.int64), first[1:], 0),
            first + np.arange(len(first)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_words(texts)[:2] for _, texts in slices(batch.column(0))]
        if parts:
            words, at, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            endings = np.concatenate([p[1] for p in parts])[at]
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings.astype(np.int32)), pa.array(n)], ["word", "ending", "n"])


def _frequent(vocabulary: DataFrame) -> _Counts:
    top = vocabulary.where(F.col("n") >= least_frequent(vocabulary, FREQUENT)).toArrow().to_pandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    classes = np.where(np.arange(len(top)) < SINGLE, np.arange(len(top)), SINGLE + top.ending.to_numpy(np.int64))
    words, kinds = np.zeros(SINGLE + ENDINGS), np.zeros(SINGLE + ENDINGS)
    words[:min(SINGLE, len(top))], kinds[:min(SINGLE, len(top))] = top.n[:SINGLE], 1
    for r in vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        own = top[:SINGLE][top.ending[:SINGLE] == r.ending]
        words[SINGLE + r.ending], kinds[SINGLE + r.ending] = r.n - own.n.sum(), r.kinds - len(own)
    if not len(top):
        return _Counts(np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, SINGLE), words, kinds)
    order = np.argsort(top.word.to_numpy())
    return _Counts(top.word.to_numpy()[order], top.n.to_numpy()[order], classes[order], words, kinds)


def _train(shared, weights: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, held, size = Trainer(weights), [], 0
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words, endings, first = _words(texts)
                held += np.split(shared.value.look_up(words, endings)[1].astype(np.int16), first[1:-1])
                size += len(words)
                if size >= BATCH_WORDS:
                    trainer.learn(held)
                    held, size = [], 0
        if held:
            trainer.learn(held)
        if trainer.words:
            flat = np.concatenate([trainer.weights[k].ravel() for k in shapes(SINGLE + ENDINGS)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * trainer.words),
                                              pa.array(np.full(len(flat), float(trainer.words)))], ["place", "value", "words"])
    return run


def _score(shared, weights: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        counts, task, done = shared.value, TaskContext.get().partitionId(), 0
        within = np.log10(counts.class_words + 0.5 * (counts.class_kinds + 1))
        within[:SINGLE] = np.log10(np.maximum(counts.class_words[:SINGLE], 0) + 0.5)  # the only word of its class

        def finish(rows: list, texts: list[np.ndarray]) -> pa.RecordBatch:
            chance = log_probabilities(weights, texts) / np.log(10)
            columns = [list(c) for c in zip(*rows)]
            columns[5] = np.array(columns[5]) + chance
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                kind, pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())))],
                ["doc_id", "row", "n_tokens", "n_known", "counted", "spread", "rare"])

        rows, held, size = [], [], 0
        for batch in batches:
            kind = batch.schema.field(0).type
            for start, texts in slices(batch.column(1)):
                words, endings, first = _words(texts)
                n, classes = counts.look_up(words, endings)
                logs = np.where(n > 0, np.log10(n + 0.5), 0.0)
                for doc_id, a, b in zip(batch.column(0).slice(start, len(texts)).to_pylist(), first, first[1:]):
                    rows.append((doc_id, f"{task}-{done}", b - a, int((n[a:b] > 0).sum()), logs[a:b].sum(), -within[classes[a:b]].sum(),
                                 words[a:b][n[a:b] == 0]))
                    held.append(classes[a:b].astype(np.int16))
                    done += 1
                size += len(words)
                if size >= BATCH_WORDS:
                    yield finish(rows, held)
                    rows, held, size = [], [], 0
        if rows:
            yield finish(rows, held)
    return run
