"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source has a target in words: its share by weight of the corpus's size,
at most ``repeats`` times its own size, with the excess shared again by weight
among the others. Sources are cut into shards of some hundred documents. A
shard wins one block for every quotient target / (2k + 1) that reaches half a
block, which is the highest-quotient rule with the block size as divisor. A
shard whose share is less than half a block gets it in single words, so that
tiny sources aren't left out, and none gets more than ``repeats`` times its words. The
quota is then taken from the shard's documents in seeded order, beginning at a
seeded word and going round, so no document is taken more than ``repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8
SHARD_DOCS = 256
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has doc_id, source and text; other columns are ignored. Sources in
    code point order, null last, weigh ``weights`` in turn. One row per row of
    ``docs``: doc_id, source, size (words), source_size, target (of the
    source), taken (words, repeats counted). Null and blank texts have size 0
    and give nothing. Reruns with the same seed take the same words.
    """
    return _taken(docs, F.struct("doc_id"), weights, repeats, seed).select(
        "row.doc_id", "source", "size", "source_size", "target", "taken")


def _taken(docs: DataFrame, row: F.Column, weights: tuple[int, ...], repeats: int, seed: int) -> DataFrame:
    sized = docs.select(row.alias("row"), F.xxhash64("doc_id", F.lit(seed)).alias("order"), "source",
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sources = _targets(sized.select("source", "size"), weights, repeats).withColumnRenamed("source", "of")
    shard = Window.partitionBy("source", "shard")
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("shard", F.expr("pmod(order, shards)"))
            .withColumn("end", F.sum("size").over(shard.orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("total", F.sum("size").over(shard)))
    rows = (rows.withColumn("share", F.expr("target * total / greatest(source_size, 1)"))
            .withColumn("quota", F.expr(f"""cast(least({repeats} * total,
                if(share < {BLOCK} / 2, round(share), {BLOCK} * round(share / {BLOCK}))) as bigint)"""))
            .withColumn("first", F.expr(f"pmod(xxhash64(source, shard, {seed}), greatest(total, 1))")))
    # Words of this document among the first x when the shard's words are read round and round.
    before = "({x} div total) * size + greatest(0, least(size, {x} % total - (end - size)))"
    taken = F.expr(f"case when size > 0 then {before.format(x='(first + quota)')} - ({before.format(x='first')}) else 0 end")
    return rows.withColumn("taken", taken.cast("long"))


def _targets(sized: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """source, source_size, shards and target of every source.

    With sources ordered by how soon they reach their limit, those that do are
    the first ones, and the final level (words per unit of weight) is the highest
    that any of them leaves to the rest.
    """
    turns = F.array(*map(F.lit, weights))
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    past, rest, every = (soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing),
                         Window.orderBy("all").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_DOCS).alias("shards"))
            .withColumn("weight", F.element_at(turns, ((F.row_number().over(by_source) - 1) % len(weights) + 1).cast("int")))
            .withColumn("limit_level", F.col("source_size") * repeats / F.col("weight")).withColumn("all", F.lit(0))
            .withColumn("level", (F.sum("source_size").over(every) - repeats * F.coalesce(F.sum("source_size").over(past), F.lit(0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "shards",
                    F.least(F.col("level") * F.col("weight"), F.col("source_size") * F.lit(float(repeats))).alias("target")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per copy taken, always with its whole text.

    A document gives a copy each time the words taken from its shard pass its
    first word. If they all lie inside one document, that one is given, so no
    shard with a quota is left out. The given words differ from the quota by
    less than the length of a document.
    """
    # Times that a document's first word is among the first x when the shard's words are read round and round.
    begun = "(({x} - (end - size) + total - 1) div total)"
    copies = F.expr(f"""case when size > 0 then
        greatest({begun.format(x='(first + quota)')} - {begun.format(x='first')}, if(taken = quota and quota > 0, 1, 0)) else 0 end""").cast("int")
    return (_taken(docs, F.struct("*"), weights, repeats, seed).withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
            .select([F.col(f"row.`{c}`").alias(c) for c in docs.columns]))
