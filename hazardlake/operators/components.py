"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.session import materialize, work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until nothing changes. A pass is written to the shared
    checkpoint folder, which cuts the lineage and survives lost executors.
    Links with a null end and links of a node to itself are ignored.
    """
    folder = work_dir(links.sparkSession, "components")
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{folder}/start")
    seen, step = None, 0
    while (state := _state(pairs)) != seen:
        seen, step = state, step + 1
        both = pairs.union(pairs.select("b", "a"))
        low = materialize(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), f"{folder}/{step}-all")
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.distinct(), f"{folder}/{step}-larger")
        low = materialize(larger.groupBy("a").agg(F.min("b").alias("low")), f"{folder}/{step}-low")
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(smaller.union(low).distinct(), f"{folder}/{step}")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
