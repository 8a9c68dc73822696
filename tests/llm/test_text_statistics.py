"""Suffix-tree scores, shards and SimHash groups against plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tierflow.llm import sharding, simhash, suffix_tree
from tierflow.sources.tables import local_path, remove_folder, scratch_root


def _words(text: str | None) -> list[bytes]:
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", lowered)


def test_word_counts_behind_scores(spark, odd_texts):
    documents = odd_texts.where("doc_id IS NOT NULL")
    rows = documents.select("doc_id", "text").collect()
    learned = [r for r in rows if r.doc_id % 2]
    counts = Counter(t for r in learned for t in [*_words(r.text), None])
    total, distinct = sum(counts.values()), len(counts)
    tree = suffix_tree.learn(documents.where("doc_id % 2 = 1"), "text")
    assert (tree.tokens, tree.words) == (total, distinct)
    scored = {r.doc_id: r for r in suffix_tree.score(documents, "doc_id", "text", tree).collect()}
    assert len(scored) == len(rows)
    for r in rows:
        tokens = [*_words(r.text), None]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        found = scored[r.doc_id]
        assert (found.n_tokens, found.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(found.base_score, base, rel_tol=1e-9) and found.score < 0


def test_context_improves_held_out_scores(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    tree = suffix_tree.learn(documents.where("doc_id % 5 > 0"), "text")
    held = suffix_tree.score(documents.where("doc_id % 5 = 0"), "doc_id", "text", tree)
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_a_tree_without_texts(spark, odd_texts):
    tree = suffix_tree.learn(odd_texts.limit(0), "text")
    assert suffix_tree.score(odd_texts, "doc_id", "text", tree).where("n_known > 0").count() == 0


def _log_probability(tokens: list, seen: list[list], longest: int) -> float:
    """The score of a text by the definition of the tree, with contexts counted anew for each word."""
    total = Counter(t for s in seen for t in s[1:])
    score = 0.0
    for end in range(1, len(tokens)):
        chance = {w: (n + 1) / (total.total() + len(total) + 1) for w, n in total.items()}
        own = (total[tokens[end]] + 1) / (total.total() + len(total) + 1)
        for length in range(1, min(longest, end) + 1):
            context = tokens[end - length : end]
            after = Counter(s[i + length] for s in seen for i in range(len(s) - length) if s[i : i + length] == context)
            n, smooth = after.total(), suffix_tree.SMOOTHING
            gain = sum(k * math.log(((k - 1) / chance[w] + smooth) / (n - 1 + smooth)) for w, k in after.items())
            if n >= suffix_tree.LEAST_SEEN and gain > 0:
                own = (after[tokens[end]] + smooth * own) / (n + smooth)
                chance = {w: (after[w] + smooth * p) / (n + smooth) for w, p in chance.items()}
        score += math.log10(own)
    return score


def test_scores_follow_the_definition_of_the_tree(spark):
    random.seed(5)
    follow = {(a, b): random.choices("abcdef", k=2) for a in "abcdef" for b in "abcdef"}
    texts = []
    for _ in range(60):
        own = random.choices("abcdef", k=2)
        while len(own) < 40:
            own.append(random.choice(follow[own[-2], own[-1]]))
        texts.append(own)
    texts.append(["a", "unseen", "b", "c", "a", "b"])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    tree = suffix_tree.learn(frame.where("id < 50"), "text", longest=3)
    found = {r.id: r.score for r in suffix_tree.score(frame, "id", "text", tree).collect()}
    seen = [[None, *t, None] for t in texts[:50]]
    for i in (0, 55, 60):
        assert math.isclose(found[i], _log_probability([None, *texts[i], None], seen, 3), rel_tol=1e-9)


def test_contexts_of_a_small_source_stay_in_a_large_corpus(spark):
    random.seed(7)
    common = [" ".join(random.choices("abcdefgh", k=500)) for _ in range(400)]
    # A context with 40 observations among 200,000 words.
    small = ["rare pair"] * 40
    frame = spark.createDataFrame(list(enumerate(common + small)), "id long, text string")
    tree = suffix_tree.learn(frame, "text")
    last = suffix_tree.score(frame.where("id = 439"), "id", "text", tree).first()
    assert last.score > last.base_score + 6


def test_scoring_frees_the_disk_it_no_longer_needs(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def held() -> dict[str, int]:
        files = disk.getAllFiles()
        return {file.getPath(): file.length() for file in map(files.apply, range(files.size()))}

    random.seed(11)
    frame = spark.createDataFrame([(i, " ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=300))) for i in range(300)], "id long, text string")
    stored = lambda: {name for name in os.listdir(local_path(scratch_root(spark))) if name.startswith("runs-")}
    before, stored_before = held(), stored()
    suffix_tree.score(frame, "id", "text", suffix_tree.learn(frame, "text"))
    assert stored() == stored_before
    for _ in range(50):
        left = sum(size for path, size in held().items() if path not in before)
        if left < 50_000:
            break
        time.sleep(0.2)
    assert left < 50_000


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_an_added_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64)
    for shards in (1, 2, 40):
        before, after = sharding.jump_shards(keys, shards), sharding.jump_shards(keys, shards + 1)
        moved = before != after
        assert set(after[moved]) == {shards} and abs(moved.mean() * (shards + 1) - 1) < 0.1
        assert before.max() == shards - 1


def test_numbers_in_a_group_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") % 700).alias("id"), (F.col("id") % 3).alias("g")).unionAll(spark.sql("SELECT NULL, 1L"))
    numbered = sharding.number_in_group(rows, "g", "id", "n", parts=7)
    for group in (0, 1, 2):
        own = sorted(r.n for r in numbered.where(F.col("g") == group).collect())
        assert own == list(range(len(own)))


def _fingerprint(text: str | None) -> int:
    words = _words(text)
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shared_rows", [simhash.SHARED_ROWS, 2])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, shared_rows):
    monkeypatch.setattr(simhash, "SHARED_ROWS", shared_rows)
    random.seed(3)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " ", "one two", "ONE\ttwo "]
    for _ in range(12):
        base = random.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(6):
            base = base.copy()
            base[random.randrange(400)] = "new"
            texts.append(" ".join(base))
    prints = list(map(_fingerprint, texts))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r for r in simhash.near_duplicates(frame, "id", "text").collect()}
    assert [found[i].print % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component for i in range(len(texts))] == label
    assert len(set(label)) < len(set(prints))


def test_tree_search_links_what_all_pairs_link():
    random_bits = np.random.default_rng(2).integers(0, 64, (1500, 3), dtype=np.uint64)
    near = np.uint64(0x123456789ABCDEF0) ^ (np.uint64(1) << random_bits).sum(axis=1, dtype=np.uint64)
    prints = np.unique(np.append(near, np.random.default_rng(4).integers(0, 2**63, 500, dtype=np.uint64)))
    all_pairs = simhash.Components(len(prints))
    for i, own in enumerate(prints):
        all_pairs.link(np.append(np.flatnonzero(np.bitwise_count(prints ^ own) <= 2), i))
    pairs = set(zip(simhash.link_within(prints, 2).tolist(), all_pairs.label.tolist()))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
