"""Vector search and benchmark passages against exhaustive comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tierflow.llm import decontaminate, vantage_search


def _vectors(spark):
    made = np.random.default_rng(6)
    vectors = made.normal(size=(1500, 8)) * made.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, []), (None, [1.0] * 8)]
    return vectors, spark.createDataFrame(rows + odd, "id long, v array<double>")


def test_factor_one_is_exact_with_ties(spark):
    vectors, frame = _vectors(spark)
    index = vantage_search.build_index(frame, "id", "v", 7)
    found = vantage_search.nearest(index, frame.where("id % 20 = 0"), "id", "v", 7).collect()
    assert len(found) == 75 * 7
    products = np.einsum("ad,bd->ab", vectors, vectors)
    for query in range(0, 1500, 20):
        others = [i for i in np.lexsort((np.arange(1500), -products[query])) if i != query][:7]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == others
        assert np.allclose([r.score for r in own], products[query, others], rtol=1e-12)


def test_vectors_of_other_lengths_are_filled_with_zeros(spark):
    vectors = {1: [1.0, 2.0, 0.5], 2: [3.0], 3: [0.0, 1.0], 4: [1.0, 1.0, 1.0]}
    index = vantage_search.build_index(spark.createDataFrame(list(vectors.items()), "id long, v array<float>"), "id", "v", 3)
    asked = spark.createDataFrame([(9, [1.0, 1.0, 1.0, 7.0]), (8, [0.0, 2.0])], "id long, v array<double>")
    found = vantage_search.nearest(index, asked, "id", "v", 3).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == {
        (9, 1): (1, 3.5), (9, 2): (2, 3.0), (9, 3): (4, 3.0), (8, 1): (1, 4.0), (8, 2): (3, 2.0), (8, 3): (4, 2.0)
    }


def test_far_shards_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(vantage_search, "SHARD_ROWS", 200)
    made = np.random.default_rng(3)
    # Two far groups, and one of equal vectors that fills several shards.
    vectors = np.concatenate([made.normal(size=(300, 4)) + 40, made.normal(size=(300, 4)) - 40, np.full((700, 4), 3.0)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    index = vantage_search.build_index(frame, "id", "v", 5)
    sent = sum(len(asking) for _, asking in index.shards_for(np.arange(600), vectors[:600], 5, 1.0))
    assert sent < 0.7 * 600 * index.parts.sum() and index.parts.sum() > len(index.pivots)
    found = vantage_search.nearest(index, frame.where("id % 50 = 7"), "id", "v", 5).collect()
    products = np.einsum("ad,bd->ab", vectors, vectors)
    for query in range(7, 1300, 50):
        others = [i for i in np.lexsort((np.arange(1300), -products[query])) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == others


def test_recall_with_a_smaller_factor(spark, small_root):
    frame = spark.read.parquet(f"{small_root}/embeddings.parquet")
    index = vantage_search.build_index(frame, "vec_id", "embedding", 20)
    asked = frame.where("vec_id % 20 = 0")
    exact, quick = (
        {(r.query_id, r.vec_id) for r in vantage_search.nearest(index, asked, "vec_id", "embedding", 20, f).collect()} for f in (1.0, 0.9)
    )
    assert len(exact & quick) >= 0.9 * len(exact)


def test_few_or_no_vectors(spark):
    _, frame = _vectors(spark)
    few = frame.where("id < 3")
    assert vantage_search.nearest(vantage_search.build_index(few, "id", "v", 5), few, "id", "v", 5).count() == 6
    none = frame.limit(0)
    assert vantage_search.nearest(vantage_search.build_index(none, "id", "v", 5), few, "id", "v", 5).count() == 0


def test_passages_with_replaced_words(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(3000)]
    passage, short = random.choices(words, k=40), ["five", "words", "are", "just", "enough"]
    noise = lambda n: random.choices(words, k=n)
    changed = passage.copy()
    for place in range(4, 40, 9):
        changed[place] = "other"
    texts = {
        0: noise(500), 1: noise(30) + passage + noise(10), 2: [w.upper() for w in changed], 3: noise(9) + short, 4: noise(9) + short[:4],
        5: noise(50) + passage[:15] + noise(50), 6: passage + passage, 7: ["too", "short"],
    }
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(8, None, "x"), (9, "", "x"), (None, " ".join(passage), "x")]
    documents = spark.createDataFrame(rows, "id long, text string, item string")
    benchmark = spark.createDataFrame([(70, " ".join(passage)), (71, " ".join(short)), (72, "too short"), (73, None), (74, "")], "item long, text string")
    found = decontaminate.overlaps(documents.drop("item"), "id", "text", benchmark, "item", "text").collect()
    assert sorted((-1 if r.id is None else r.id, r.item, r.first_word, r.n_same) for r in found) == [
        (-1, 70, 0, 40), (1, 70, 30, 40), (2, 70, 0, 36), (3, 71, 9, 5), (5, 70, 50, 15), (6, 70, 0, 40), (6, 70, 40, 40),
        (7, 72, 0, 2),
    ]
    leaking = documents.where(decontaminate.has_overlap(F.col("text"), benchmark, "item", "text"))
    assert {r.id for r in leaking.collect()} == {None, 1, 2, 3, 5, 6, 7}
    assert decontaminate.overlaps(documents, "id", "text", benchmark.limit(0).withColumnRenamed("item", "i"), "i", "text").count() == 0


def test_parts_of_items_and_changed_lengths():
    random.seed(9)
    words = [f"w{i}" for i in range(3000)]
    noise = lambda n: random.choices(words, k=n)
    items = [random.sample(words, n) for n in (59, 15, 40)]
    passages = decontaminate.Passages.of(pa.array([" ".join(i) for i in items]))
    search = lambda text: [tuple(p) for p in passages.search(pa.array([" ".join(text)]))]
    assert search(noise(20) + items[0][10:50] + noise(20)) == [(0, 0, 20, 40, 40)]
    assert search(noise(20) + items[0][10:19] + noise(20)) == []
    for item, own in enumerate(items):
        for place in range(1, len(own)):
            added, missing = own[:place] + ["added"] + own[place:], own[:place] + own[place + 1 :]
            for text in (added, missing):
                (_, which, *_, equal), = search(noise(7) + text + noise(7))
                # Fewer than ten words are not similar by themselves, so the passage may end where the change is.
                assert which == item and equal >= len(own) - 10


def test_replaced_words_in_items_of_every_length():
    made = random.Random(10)
    words = [f"w{i}" for i in range(5000)]
    for length in range(5, 21):
        items = [made.sample(words, length) for _ in range(150)]
        passages = decontaminate.Passages.of(pa.array([" ".join(i) for i in items]))
        texts = []
        for item in items:
            places = made.sample(range(length), int(0.3 * length))
            texts.append(made.choices(words, k=20) + ["new" if i in places else w for i, w in enumerate(item)] + made.choices(words, k=20))
        found = {(row, item) for row, item, *_ in passages.search(pa.array([" ".join(t) for t in texts]))}
        recall = sum((i, i) in found for i in range(150)) / 150
        assert recall == 1 if length <= 12 else recall >= 0.9, (length, recall)


def test_very_short_items_are_whole_texts():
    passages = decontaminate.Passages.of(pa.array(["two plus two", "yes", "", None, "what is the capital of france"]))
    texts = ["Two plus  TWO", "say two plus two", "yes", "yes yes", "", None, "so what was the capital of france then"]
    assert [(row, item) for row, item, *_ in passages.search(pa.array(texts))] == [(0, 0), (2, 1), (6, 4)]
