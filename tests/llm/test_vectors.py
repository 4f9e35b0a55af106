"""Operators on embeddings and web captures against plain Python, over small odd rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from hazardlake.llm.revisits import resolve_revisits
from hazardlake.llm.top_products import top_products
from hazardlake.llm.vector_links import link_vectors


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((6, 12))
    vectors = [(centres[k % 6] + draw.standard_normal(12) * (0.07 if k % 2 else 1)).tolist() for k in range(240)]
    vectors += [vectors[1], vectors[1], [2 * x for x in vectors[1]], None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11,
                [float("inf")] * 12, [1.0, 2.0]]
    return [(k, v, None if k % 50 == 49 else k % 3, "extra") for k, v in enumerate(vectors)]


def _sound(v):
    return bool(v) and None not in v and np.isfinite(v).all()


def test_links(spark, rows):
    schema = "vec_id long, embedding array<double>, label int, node string"
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, schema)).collect()}
    usable = [(k, np.array(v) / np.linalg.norm(v), label) for k, v, label, _ in rows if _sound(v) and any(v) and label is not None]
    links = {k: {j for j, w, other in usable if j != k and other == label and len(w) == len(v) and v @ w >= 0.98} for k, v, label in usable}
    assert sum(map(len, links.values())) > 500
    for k, *_ in rows:
        reach, new = {k}, {k}
        while new:
            new = set().union(*(links.get(j, set()) for j in new)) - reach
            reach |= new
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (len(links.get(k, ())), min(reach), min(reach) == k)
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_links_of_repeated_ids(spark):
    """Every row counts by its own embedding and label, also where rows share a vec_id."""
    east, north = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(5, east, 0), (5, north, 0), (5, east, 1), (7, [1.0, 0.01, 0.0], 0), (3, [0.01, 1.0, 0.0], 0), (8, [1.0, 0.0, 0.01], 1), (8, [1.0, 0.0, 0.01], 1)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == sorted([
        (5, 1, 5, True), (7, 1, 5, False), (5, 1, 3, False), (3, 1, 3, True), (5, 2, 5, True), (8, 2, 5, False), (8, 2, 5, False)])


def test_top_products(spark, rows):
    whole = [(k, [int(10 * x) for x in v] if _sound(v) else None) for k, v, *_ in rows]
    vectors = spark.createDataFrame(whole, "vec_id long, embedding array<bigint>".replace("bigint", "double").replace("double", "long"))
    got = top_products(vectors.selectExpr("vec_id", "transform(embedding, x -> cast(x as double)) as embedding"),
                       vectors.where("vec_id % 5 = 0").selectExpr("vec_id", "transform(embedding, x -> cast(x as double)) as embedding"), 4).collect()
    want = []
    for q, v in whole:
        if q % 5 == 0 and v:
            scores = sorted((-int(np.dot(v, w)), k) for k, w in whole if w and k != q and len(w) == len(v))
            want += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_revisits(spark):
    def record(name, url, minute, kind, **headers):
        return name, url, None if minute is None else datetime(2024, 1, 1, 0, minute), kind, headers or None
    rows = [
        record("a", "http://www.Example.org/x/", 1, "response", ETag='"1"', **{"Content-Type": "text/html", "Age": "5"}),
        record("b", "https://example.org:443/x#top", 2, "revisit", etag='W/"1"', **{"Content-Type": "none", "Age": "9"}),
        record("c", "https://example.org/x", 3, "response", ETag='"2"'),
        record("d", "https://example.org/x", 3, "revisit", ETag='"2"'),
        record("e", "https://example.org/x", 4, "revisit", ETag='"1"'),
        record("f", "https://example.org/x", 5, "revisit"),
        record("g", "https://example.org/X", 5, "revisit"),
        record("h", None, 5, "revisit"),
        record("i", "https://example.org/x", None, "revisit"),
        record("j", "https://example.org/x", 0, "revisit", ETag='"1"'),
        record("k", "https://example.org/x", 6, "request"),
    ]
    schema = "record_id string, url string, captured_at timestamp, kind string, headers map<string,string>"
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
        assert {k: (r.outcome, r.response_id) for k, r in got.items()} == {
            "b": ("resolved", "a"), "d": ("changed", None), "e": ("changed", None), "f": ("unchecked", "c"), "g": ("missing", None),
            "h": ("missing", None), "i": ("missing", None), "j": ("missing", None)}
        assert got["b"].headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0
