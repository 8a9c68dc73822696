"""The corpus pipeline over small, odd and empty tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_over_odd_tables(spark, odd_root):
    documents = spark.read.parquet(f"{odd_root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, odd_root)
    assert 0.5 * documents.count() < tokens.count() < documents.count()
    assert tokens.where(~F.col("restored") | F.col("restored").isNull()).count() == 0


def test_stages_keep_columns_and_take_empty_tables(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet").withColumn("score", F.lit(1.0)).withColumn("print", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, documents.limit(0), small_root)
        assert kept.count() == 0, name
        if name != "tokens":
            assert kept.columns == documents.columns, name


def test_one_document_of_each_group_stays(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet").limit(40)
    copies = documents.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents.unionAll(copies), small_root)
    once = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, small_root).collect()}
    assert {r.doc_id for r in kept.collect()} == once
    # Rows may repeat, and an id may be missing or stand for two texts.
    nameless, wrong = documents.withColumn("doc_id", F.lit(None).cast("long")), documents.withColumn("doc_id", F.lit(0).cast("long"))
    again = corpus_pipeline.drop_near_duplicates(spark, documents.unionAll(documents).unionAll(nameless), small_root)
    assert sorted(r.doc_id for r in again.collect()) == sorted(once)
    assert corpus_pipeline.drop_near_duplicates(spark, wrong.unionAll(nameless), small_root).count() == len(once)
