"""What the jobs over a folder's tables return: columns, types, folds, limits, and plain versions of their results."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

from tierflow.llm import queries

JOBS = {
    "document_token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "document_likelihoods": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "document_bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "document_near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "document_secrets": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
}
#: Parts that the ids are dealt into by their checksum, and the one that is held out.
FOLDS = {"document_likelihoods": (7, 2), "document_languages": (4, 2), "document_quality": (5, 0), "document_toxicity": (3, 1)}
LEAST = {"document_quality": 0.3, "document_toxicity": 0.7}


@pytest.fixture(scope="module")
def texts(spark, small_root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}


@pytest.mark.parametrize("job", JOBS)
def test_one_row_for_each_document(spark, small_root, texts, job):
    found = getattr(queries, job)(spark, small_root)
    columns = JOBS[job].split(", ")
    assert [f"{name} {kind}" for name, kind in found.dtypes][: len(columns)] == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    if job in FOLDS:
        parts, part = FOLDS[job]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part) for r in rows)
    if job in LEAST:
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= LEAST[job]) for r in rows)
    if job == "document_token_counts":
        assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 512) for r in rows)
    if job == "document_languages":
        assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id])) for r in rows)
    if job == "document_shards":
        for shard in {r.shard for r in rows}:
            own = [r for r in rows if r.shard == shard]
            assert sorted(r.slot for r in own) == list(range(len(own))) and 0 <= shard < 40
            assert all(r.grown_shard in (shard, 40) and r.law == "key" for r in own)
        assert all((r.size, r.text_crc32) == (len(t := texts[r.doc_id].encode()) + 16, zlib.crc32(t)) for r in rows)


def test_benchmark_passages_are_found(spark, small_root, texts):
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    items = {r.item_id: f" {' '.join(words(r.text))} " for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect() if r.text}
    whole = {(i, item) for i, text in texts.items() for item, passage in items.items() if passage in f" {' '.join(words(text))} "}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, small_root).collect()}
    assert whole and whole <= found


def test_neighbours_of_every_twentieth_vector(spark, small_root):
    found = queries.embedding_neighbours(spark, small_root)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    asked = {r.vec_id for r in spark.read.parquet(f"{small_root}/embeddings.parquet").where("vec_id % 20 = 0 AND embedding IS NOT NULL").collect()}
    counts = {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert set(counts) == asked and set(counts.values()) == {20}
    assert found.where(F.col("query_id") == F.col("vec_id")).count() == 0
