"""Secrets in whole texts, found through a trigram index.

Every rule is a regular expression. Its parse tree gives a Boolean query over
trigrams that each match must contain. Each slice of texts gets an inverted
index of the trigrams that any rule asks for; a rule's postings are intersected,
and only the texts left are searched with the expression itself. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.
The index lives inside the task that reads the texts, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import slices

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal strings come first; the rest are issuers' published token formats.
RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans of the secrets in every row of ``docs`` (doc_id, text; other columns are ignored).

    Spans are kind, start and end (code points, end exclusive), by start and
    then in the order of ``rules``; spans of one kind never overlap. A null or
    empty text has none.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan(rules), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in text replaced by its kind in brackets, and n_chars, if there, by the new length.

    All rows and columns stay; texts without secrets are unchanged, null stays null.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for k, spans in enumerate(_found(batch.column(at), rules)):
                if spans:
                    texts[k] = _redact(texts[k], spans)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return clean.select(docs.columns)


def _redact(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind']}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What the lower-cased match of ``pattern`` must contain: all of the clauses, each any of some sets of trigrams.

    An empty query means that nothing is mandatory.
    """
    clauses, texts = _required(re._parser.parse(pattern))
    return [[frozenset(t[k:k + 3] for k in range(len(t) - 2)) for t in clause]
            for clause in [*clauses, texts] if clause and min(map(len, clause)) >= 3]


def _required(tree) -> tuple[list[set[bytes]], set[bytes]]:
    """Mandatory clauses of a parsed pattern, and the last one: the texts that its end must be."""
    clauses: list[set[bytes]] = []
    texts = {b""}
    for op, value in tree:
        inner = _texts(str(op), value)
        if inner is not None and len(inner) * len(texts) <= 64:
            texts = {a + b for a, b in product(texts, inner)}
            continue
        clauses.append(texts)
        texts = {b""}
        if str(op) == "SUBPATTERN" or str(op).startswith("MAX_REPEAT") and value[0] > 0:
            more, last = _required(value[-1])
            clauses += [*more, last]
    return clauses, texts


def _texts(op: str, value) -> set[bytes] | None:
    """Every lower-cased text that a part of a pattern can match, or None if they are many."""
    if op == "LITERAL":
        return {chr(value).lower().encode()}
    if op == "IN":
        return {chr(v).lower().encode() for _, v in value} if all(str(o) == "LITERAL" for o, _ in value) else None
    if op == "BRANCH":
        parts = [_exact(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op == "SUBPATTERN":
        return _exact(value[-1])
    if op == "MAX_REPEAT" and value[1] == 1:
        inner = _exact(value[2])
        return inner if inner is None or value[0] else inner | {b""}
    return None


def _exact(tree) -> set[bytes] | None:
    texts = {b""}
    for op, value in tree:
        inner = _texts(str(op), value)
        if inner is None or len(inner) * len(texts) > 64:
            return None
        texts = {a + b for a, b in product(texts, inner)}
    return texts


@lru_cache(maxsize=1)
def _slots(kind: str) -> np.ndarray:
    """A number for every possible trigram, all 0 between uses."""
    return np.zeros(1 << 24, kind)


def _postings(texts: list[bytes], wanted: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each wanted trigram the numbers of the texts that hold it, ascending."""
    joined = np.frombuffer(b" ".join(texts) + b"   ", np.uint8)
    codes = joined[:-2].astype(np.uint32) << 16 | joined[1:-1].astype(np.uint32) << 8 | joined[2:]
    slot = _slots(np.min_scalar_type(len(wanted)).str)
    keys = [int.from_bytes(t, "big") for t in wanted]
    slot[keys] = np.arange(1, len(keys) + 1)
    found = slot[codes]
    slot[keys] = 0
    at = np.flatnonzero(found)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    owners, found = np.searchsorted(ends, at, "right"), found[at]
    return {t: np.unique(owners[found == k + 1]) for k, t in enumerate(wanted)}


def _found(texts: pa.Array, rules: tuple[Rule, ...]) -> Iterator[list[dict]]:
    queries = [trigram_query(rule.pattern) for rule in rules]
    searches = [re.compile(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for clause in query for part in clause for t in part})
    for start, lower in slices(texts):
        postings = _postings(lower, wanted)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in lower]
        for k, (rule, query, search) in enumerate(zip(rules, queries, searches)):
            left = np.arange(len(lower))
            for clause in query:
                some = [np.zeros(0, np.int64)]
                for part in clause:
                    both = left
                    for t in part:
                        both = np.intersect1d(both, postings[t], assume_unique=True)
                    some.append(both)
                left = np.unique(np.concatenate(some))
            for at in left.tolist():
                if text := texts[start + at].as_py():
                    spans[at] += [(*m.span(), k) for m in search.finditer(text)
                                  if len(m[rule.group]) >= rule.least]
        for found in spans:
            yield [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted((a, k, b) for a, b, k in found)]


def _scan(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(_found(batch.column(1), rules)), kind)], ["doc_id", "spans"])
    return run
