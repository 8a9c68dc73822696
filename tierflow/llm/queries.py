"""Jobs that apply the text operators to the tables of a folder.

Each takes a session and the folder that holds ``<table>.parquet`` and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import (
    bpe_codec,
    decontaminate,
    language_id,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    suffix_tree,
    token_counts,
    toxicity,
    vantage_search,
)
from tierflow.llm.bpe_tables import read_vocabulary
from tierflow.llm.sampling import in_fold

CONTEXT_TOKENS = 512
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7
#: How much of the exact search's reach is used.
NEIGHBOUR_FACTOR = 0.9


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    tokens = token_counts.count_tokens(F.col("text"), default_vocabulary())
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = read_table(spark, root, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a model of the documents that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    tree = suffix_tree.learn(documents.where(~in_fold("doc_id", 7, 2)), "text")
    return suffix_tree.score(documents, "doc_id", "text", tree).select(
        "doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of documents by key, each document's place in its shard, and where it goes if one is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of("doc_id", 40).alias("shard"),
        sharding.shard_of("doc_id", 41).alias("grown_shard"),
    )
    return sharding.number_in_group(rows, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )


def document_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests of its token ids and of the decoded text."""
    done = bpe_codec.round_trip(F.col("text"), default_vocabulary())
    return read_table(spark, root, "documents").select("doc_id", done.alias("done")).select(
        "doc_id",
        F.size("done.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("done.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("done.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles and two bits."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", shingle=3, radius=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(documents.where(~in_fold("doc_id", 4, 2)), "doc_id", "text", "lang")
    found = language_id.identify(F.col("text"), model)
    return documents.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.confidence").alias("score"), "found.accepted"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by rules over its statistics, learned from labelled ones that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 5, 0))
    model = quality_rules.train(documents, labels, "doc_id", "text", "quality")
    score = quality_rules.quality(F.col("text"), model)
    scored = documents.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 3, 1))
    model = toxicity.train(documents, labels, "doc_id", "text", "toxic")
    score = toxicity.toxicity(F.col("text"), model)
    scored = documents.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_TOXICITY).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage that a document holds, word for word or with some words replaced."""
    return decontaminate.overlaps(read_table(spark, root, "documents"), "doc_id", "text", read_table(spark, root, "benchmark"), "item_id", "text")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    index = vantage_search.build_index(vectors, "vec_id", "embedding", neighbours=20)
    return vantage_search.nearest(index, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", 20, NEIGHBOUR_FACTOR)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, with counts and a digest of the common kinds."""
    kinds = [rule.kind for rule in secret_scan.COMMON_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    common = F.filter("found", lambda s: s["rule"] < len(kinds))
    found = read_table(spark, root, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
