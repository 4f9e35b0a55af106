"""Spelling variants among words: PartEnum signatures of letter multisets, joined and verified.

A word is read as a binary vector with one place for the first a, one for the
second a, and so on. Replacing a letter changes two places of it, inserting or
deleting one changes a single place. The places are dealt to a few parts; two
vectors that differ in at most k places agree on all parts but k. So each way to
leave out k parts gives a signature of the others, and words within reach share
at least one signature, exactly.

Many words have the same letters in another order. One edit leaves the first or
the last half of a word as it is, so words are only compared if that half agrees
too. Candidates are then verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import mix
from hazardlake.session import materialize, work_dir

#: Parts that a vector's places are dealt to, by the number of places in which two words may differ.
PARTS = {1: 3, 2: 5}
LONG_WORD = 100


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """Group the spellings of ``words`` (word, one row per occurrence; other columns are ignored) under their usual form.

    Words with at least ``least_length`` characters and ``least_count``
    occurrences take part. Two are near if one inserted, deleted or replaced
    character turns one into the other. One row per word: word, n (its
    occurrences), n_near (near words), form (the most frequent near word, ties
    to the first in code-point order, if it occurs ``factor`` times as often;
    else null), form_n (its occurrences) and root (where following the forms
    ends; the word itself if it has none). Null words are ignored; an empty
    table gives an empty result.
    """
    folder = work_dir(words.sparkSession, "spelling")
    counts = materialize(words.select("word").where(F.length("word") >= least_length).groupBy("word")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), f"{folder}/words")
    signed = materialize(counts.mapInArrow(_sign, "word string, n long, one array<long>, two array<long>"), f"{folder}/signatures")
    near = _near_pairs(signed)
    both = near.union(near.select("b", "b_n", "a", "a_n")).distinct()
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), "b")).alias("top"))
    rows = counts.join(best, "word", "left")
    usual = F.expr(f"-top.n >= {int(factor)} * n")
    rows = materialize(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("top.b")).alias("form"),
                                   F.when(usual, -F.col("top.n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(rows.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_pairs(signed: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) for every two words that are one edit apart; a pair may come several times."""
    def keyed(signatures: str, shorter: str, name: str) -> DataFrame:
        """The words by signature and by each half that an edit may leave; ``shorter`` is the length of the pair's shorter word."""
        half = f"({shorter}) div 2"
        sides = F.expr(f"explode(array(xxhash64(0, {shorter}, left(word, {half})), xxhash64(1, {shorter}, right(word, {half}))))")
        rows = signed.select("word", "n", signatures, sides.alias("side"))
        return rows.select(F.col("word").alias(name), F.col("n").alias(f"{name}_n"), "side", F.explode(signatures).alias("signature")) \
            .select(F.xxhash64("side", "signature").alias("key"), name, f"{name}_n")
    def one_edit(a_rest: int) -> F.Column:
        """Long words are compared from their first difference on, as the edit distance takes the square of their length."""
        differs = "array_position(zip_with(split(a, ''), split(b, ''), (x, y) -> not x <=> y), true)"
        return F.expr(f"if(length(a) <= {LONG_WORD}, levenshtein(a, b, 1) = 1, "
                      f"substring(a, cast({differs} as int) + {a_rest}) = substring(b, cast({differs} as int) + 1))")
    replaced = keyed("two", "length(word)", "a").join(
        keyed("two", "length(word)", "a").withColumnsRenamed({"a": "b", "a_n": "b_n"}), "key").where(F.expr("a < b") & one_edit(1))
    inserted = keyed("one", "length(word)", "a").join(keyed("one", "length(word) - 1", "b"), "key").where(one_edit(0))
    return replaced.drop("key").union(inserted.drop("key"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``forms`` (word, root) with every root replaced by the end of its chain; each pass doubles the steps taken.

    A form occurs more often than its word, so chains have no circles.
    """
    forms, step = materialize(forms, f"{folder}/roots-0"), 0
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = forms.join(further, "root", "left")
        step += 1
        stepped = materialize(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                              f"{folder}/roots-{step}")
        if stepped.where("moved").isEmpty():
            return stepped.drop("moved")
        forms = stepped.drop("moved")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signatures = letter_signatures(batch.column(0).to_pylist())
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(s.ravel()), s.shape[1]).cast(pa.list_(pa.int64()))
                     for s in (signatures[1], signatures[2])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["word", "n", "one", "two"])


def letter_signatures(words: list[str]) -> dict[int, np.ndarray]:
    """For 1 and 2 differing places, a row of signatures for every (non-empty) word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    letters = letters[np.lexsort((letters, owners))]
    first = np.diff(owners, prepend=-1).astype(bool) | np.diff(letters, prepend=-1).astype(bool)
    at = np.arange(len(letters))
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    places = mix((letters.astype(np.uint64) << np.uint64(32)) + occurrence.astype(np.uint64) + np.uint64(1))
    found = {}
    for differing, parts in PARTS.items():
        part = (places >> np.uint64(7)) % np.uint64(parts)
        by_part = np.stack([np.bitwise_xor.reduceat(np.where(part == p, places, np.uint64(0)), starts) for p in range(parts)])
        whole = np.bitwise_xor.reduce(by_part)
        found[differing] = np.stack([mix(np.bitwise_xor.reduce(by_part[list(left)], initial=0) ^ whole) + np.uint64(k)
                                     for k, left in enumerate(combinations(range(parts), differing))], 1).view(np.int64)
    return found
