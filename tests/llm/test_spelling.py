"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskflow.llm import spelling


def near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced code point apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def grouped(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    form, around = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        around[w], form[w] = len(others), best if best and counts[best] >= ratio * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, around[w], counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters", [1 << 20, 200])
def test_variants_equal_all_pairs(spark, monkeypatch, letters):
    """Also with ranges of 200 letters, whose edges cut through common beginnings; `aab…` words repeat letters."""
    monkeypatch.setattr(spelling, "LETTERS", letters)
    random.seed(11)
    pool = {"".join(random.choices("abé", k=random.randint(3, 6))) for _ in range(150)} | {"a" * k for k in range(3, 9)} | {"a" * 3000, "a" * 3001}
    counts = {w: random.choice([1, 2, 2, 3, 25, 400]) for w in sorted(pool)}
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    words = words.unionByName(spark.createDataFrame([(None, 1), ("", 1), ("", 2)], "word string, col int"))
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(words, min_length=3, min_count=2, ratio=10).collect()}
    assert got == grouped({w: n for w, n in counts.items() if n > 1}, 10)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été À-la x2Y ß"), (2, None), (3, ""), (1, "Été")], "doc_id long, text string")
    found = Counter(tuple(r) for r in spelling.letter_runs(docs).collect())
    assert found == Counter([(1, w) for w in ("Été", "À", "la", "x", "y", "ß", "Été")])
