"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from hazardlake.llm.spelling import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _words() -> list[str | None]:
    draw, words = random.Random(8), []
    for letters in ("abc", "aé", "abcdefghijklmnopqrstuvwxyzé漢𝒳"):
        for _ in range(25):
            word = "".join(draw.choices(letters, k=draw.randint(6, 12)))
            words += [word] * draw.choice([1, 2, 40, 500])
            for _ in range(draw.randint(0, 8)):
                at = draw.randrange(len(word))
                words += [word[:at] + draw.choice(["", "", *letters]) + word[at + draw.randint(0, 1):]] * draw.choice([1, 2, 3, 30])
    words += ["chainword"] * 300 + ["chanword"] * 20 + ["chanwrd"] * 2  # each the usual form of the next
    return words + [None, "", "short", "a" * 100_000, "a" * 100_000, "a" * 99_999, "a" * 99_999,
                    *["ab" * 90] * 2, *["ab" * 45 + "c" + "ab" * 45] * 2, *["ab" * 45 + "cb" + "ab" * 44] * 2, *["ba" * 90] * 2]


def test_spelling_variants(spark):
    words = _words()
    rows = spark.createDataFrame([(w, 1, None) for w in words], "word string, n int, form string").repartition(3)
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    usual = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in usual.items() if counts[b] >= 10 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word
    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    got = list(map(tuple, spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()))
    assert set(got) == want and len(got) == len(want)
    assert len(form) > 20 and root("chanwrd") == "chainword"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("alonealone",)] * 3, "word string")).first()[:] == ("alonealone", None, "alonealone", 3, 0, None)
