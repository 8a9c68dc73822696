"""Near words and usual spellings against comparing every pair of words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import spelling


def _is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b))) if len(a) + 1 == len(b) else False


def _variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.fixture(params=["one box", "many boxes", "few sampled"])
def sizes(request, monkeypatch):
    if request.param != "one box":
        monkeypatch.setattr(spelling, "BOX_WORDS", 40)
        monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    if request.param == "few sampled":
        monkeypatch.setattr(spelling, "SAMPLE_WORDS", 12)


def test_every_near_word_is_found(spark, sizes):
    made = random.Random(4)
    words = {"".join(made.choices("abcàÿ×", k=made.randrange(1, 7))) for _ in range(700)}
    words |= {"".join(made.sample("abcdefgh", 8)) for _ in range(60)} | {"x" * 5000, "x" * 5001, "ab" * 3000}
    counts = {w: made.choice([3, 3, 4, 6, 12, 25, 50, 3000]) for w in sorted(words)}
    frame = spark.createDataFrame([(w, n, "kept out") for w, n in counts.items()], "word string, n long, form string").repartition(5)
    found = spelling.spelling_variants(frame)
    assert {tuple(r) for r in found.collect()} == _variants(counts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_of_odd_texts(spark, odd_texts):
    runs = odd_texts.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    counted = {r.word: r.n for r in spelling.count_words(runs, 1, 1).collect()}
    assert counted["word"] == 30_000 and counted["x" * 70_000] == 1 and counted["naïve"] == 1 and counted["ß"] == 1
    assert spelling.spelling_variants(spelling.count_words(runs, 5, 1)).count() == sum(len(w) >= 5 for w in counted)


def test_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_letter_bits_never_exceed_the_count_distance():
    made = np.random.default_rng(2)
    letters = made.integers(97, 123, (400, 9)).astype(np.uint8)
    counts = np.stack([np.bincount(row, minlength=123) for row in letters])
    bits = spelling.letter_bits(letters)
    apart = np.bitwise_count(bits[:, None] ^ bits)
    assert (apart <= np.abs(counts[:, None] - counts).sum(axis=2)).all()
