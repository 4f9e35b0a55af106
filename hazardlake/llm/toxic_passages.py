"""Toxic passages by maximum-scoring segment search over token log-odds.

1. From labelled texts, every token gets its log-odds of toxic against clean
   text under a Dirichlet prior. Tokens are words and, so that unseen forms of
   a word count too, word beginnings. Those whose log-odds stand out from their
   standard error form the lexicon; all other words share one pooled value,
   slightly below zero.
2. A linear scan finds every maximal scoring segment of a whole text: runs of
   words that no shortening or joining would score higher.
3. Chance alone gives longer texts higher best segments. For log-odds, the best
   chance score follows an extreme-value law with location log(length), so
   scores are compared after subtracting it, and a logistic curve fitted to the
   labelled texts turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import _BASE, _BASE_INVERSE, _BYTE, _power, bounds, mix, slices
from hazardlake.session import materialize, work_dir

PRIOR = 0.5
LEAST_Z = 3.0
BEGINNINGS = (6, 4)
PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicModel:
    """Log-odds of the lexicon's tokens and of all other words, and the logistic curve over a text's excess score."""

    lexicon: dict[int, float]
    other: float
    slope: float = 0.0
    middle: float = 0.0

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """0 to 1 from the best segment of each text and its number of words; 0 if the labels had one class only."""
        if not self.slope:
            return np.zeros(len(best))
        return 1 / (1 + np.exp(-np.clip(self.slope * (best - np.log(words + 1) - self.middle), -700, 700)))


def fit_toxic_model(docs: DataFrame, labels: DataFrame, sample: int = 100_000) -> ToxicModel:
    """Learn from the documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``sample`` labelled documents of each class teach, chosen by the
    hash of their id. Null labels are ignored; of several labels the toxic one counts.
    """
    folder = work_dir(docs.sparkSession, "toxic-passages")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    known = materialize(known.where("toxic = 1").orderBy(order).limit(sample)
                        .union(known.where("toxic = 0").orderBy(order).limit(sample)), f"{folder}/known")
    taught = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").select("text", "toxic")
    counts = materialize(taught.mapInArrow(_count, "kind int, token long, toxic long, clean long")
                         .groupBy("kind", "token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
                         f"{folder}/counts")
    model = ToxicModel(*_lexicon(counts))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found, words in _search(batch.column(0), shared.value):
                excess = _best(found) - np.log(words + 1)
                yield pa.RecordBatch.from_arrays([pa.array(excess), batch.column(1).slice(start, len(words))], ["excess", "toxic"])
    return _calibrate(taught.mapInArrow(search, "excess double, toxic int"), model)


def toxic_passages(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; other columns are ignored) for toxicity.

    doc_id, score (0 to 1) and passages (first word, end, score of each maximal
    scoring segment, in text order). A null or blank text is scored as one without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found, words in _search(batch.column(1), shared.value):
                rows = [[{"start": a, "end": b, "score": s} for a, b, s in spans] for spans in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(words)), pa.array(shared.value.probability(_best(found), words)), pa.array(rows, kind)],
                    ["doc_id", "score", "passages"])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages {PASSAGES}")


def drop_toxic(docs: DataFrame, model: ToxicModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(_best(found), words) for _, found, words in _search(batch.column(at), shared.value)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < threshold))
    return docs.mapInArrow(run, docs.schema)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes per word (the word, then its beginnings; 0 where it is no longer than that) and each text's first word."""
    joined, starts, ends, first = bounds(texts)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[joined] * _power(_BASE, len(joined)), dtype=np.uint64)])
    back = _power(_BASE_INVERSE, len(joined))[starts]
    rows = [mix((total[ends] - total[starts]) * back)]
    for n in BEGINNINGS:
        part = mix((total[np.minimum(starts + n, ends)] - total[starts]) * back + np.uint64(n))
        rows.append(np.where(ends - starts > n, part, np.uint64(0)))
    return np.stack(rows, axis=1).view(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a batch each token occurs; repeats within a text say nothing new."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        found: list[list[np.ndarray]] = [[] for _ in range(2 * (1 + len(BEGINNINGS)))]
        for start, texts in slices(batch.column(0)):
            tokens, first = _tokens(texts)
            for k, clean in enumerate(toxic[start:start + len(texts)] == 0):
                for kind in range(1 + len(BEGINNINGS)):
                    found[2 * kind + clean].append(np.unique(tokens[first[k]:first[k + 1], kind]))
        for k, parts in enumerate(found):
            token, n = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
            n, none = n[token != 0], np.zeros((token != 0).sum(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                np.full(len(n), k // 2, np.int32), token[token != 0], none if k % 2 else n, n if k % 2 else none)],
                ["kind", "token", "toxic", "clean"])


def _lexicon(counts: DataFrame) -> tuple[dict[int, float], float]:
    """Log-odds of the tokens that stand out, and the pooled log-odds of all other words.

    Its size is bounded by the labelled sample: a token needs several occurrences in toxic texts to stand out.
    """
    n = counts.where("kind = 0").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not n.toxic or not n.clean:
        return {}, -1.0
    odds = counts.withColumn("odds", F.expr(
        f"ln((toxic + {PRIOR}) / {n.toxic}D) - ln((clean + {PRIOR}) / {n.clean}D)"))
    strong = odds.where(f"odds / sqrt(1 / (toxic + {PRIOR}) + 1 / (clean + {PRIOR})) >= {LEAST_Z} and odds > 2")
    rows = strong.select("kind", "token", "odds", "toxic", "clean").toPandas()
    words = rows[rows.kind == 0]
    other = np.log((1 - words.toxic.sum() / n.toxic + 1e-9) / (1 - words.clean.sum() / n.clean + 1e-9))
    return dict(zip(rows.token.tolist(), rows.odds.tolist())), float(min(other, -1e-3))


def segments(at: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """Maximal scoring segments (start, end, score) of a text whose positions ``at`` score ``scores`` and all others ``gap`` < 0.

    One pass in linear time: every segment remembers the running total before and after it, and the
    nearest earlier segment with a lower total before it, so no stretch of segments is searched twice.
    """
    held: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for k, score in zip(at, scores):
        left = total + gap * (k - last)
        total, last, start = left + score, k + 1, k
        j = len(held) - 1
        while j >= 0 and held[j][2] >= left:
            j = held[j][4]
        while j >= 0 and held[j][3] < total:
            start, _, left, _, earlier = held[j]
            del held[j:]
            j = earlier
        held.append((start, k + 1, left, total, j))
    return [(start, end, right - left) for start, end, left, right, _ in held]


def _search(texts: pa.Array, model: ToxicModel) -> Iterator[tuple[int, list[list[tuple[int, int, float]]], np.ndarray]]:
    """For slices of the texts: number of the first one, every text's segments, every text's number of words."""
    keys = np.array(sorted(model.lexicon), np.int64)
    values = np.array([model.lexicon[k] for k in keys.tolist()] + [0.0])
    ends = np.append(keys, np.iinfo(np.int64).max)
    for start, lower in slices(texts):
        tokens, first = _tokens(lower)
        odds = np.zeros(len(tokens))
        for kind in reversed(range(tokens.shape[1])):
            at = np.searchsorted(keys, tokens[:, kind])
            odds = np.where(ends[at] == tokens[:, kind], values[at], odds)
        marked = np.flatnonzero(odds)
        split = np.searchsorted(marked, first)
        yield start, [segments((marked[a:b] - begin).tolist(), odds[marked[a:b]].tolist(), model.other)
                      for a, b, begin in zip(split, split[1:], first)], np.diff(first)


def _best(found: list[list[tuple[int, int, float]]]) -> np.ndarray:
    return np.array([max((score for _, _, score in spans), default=0.0) for spans in found], float)


def _calibrate(labelled: DataFrame, model: ToxicModel) -> ToxicModel:
    """``model`` with the logistic curve of toxicity over the excess score, fitted on counts in steps of 0.1."""
    steps = labelled.groupBy(F.round("excess", 1).alias("x")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("x").toPandas()
    toxic, n = steps.toxic.sum(), steps.n.sum()
    if not toxic or toxic == n:
        return model
    x, rate = steps.x.to_numpy(float), steps.toxic.to_numpy(float)
    # Soft targets keep the curve finite when a threshold separates the classes.
    want = rate * (toxic + 1) / (toxic + 2) + (steps.n.to_numpy(float) - rate) / (n - toxic + 2)
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design * (steps.n.to_numpy(float) * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (want - steps.n.to_numpy(float) * p) - 1e-3 * weights)
        weights += np.clip(step, -1, 1)
    slope = max(float(weights[0]), 1e-6)
    return replace(model, slope=slope, middle=float(-weights[1] / slope))
