"""From raw documents to token ids for training a language model.

Each stage takes all documents that the one before it kept:

1. ``quality`` drops documents that the rule ensemble finds poor.
2. ``language`` drops documents whose language can't be told with confidence.
3. ``near_duplicates`` keeps one document of each group of near copies, the one with the smallest id.
4. ``benchmark_leaks`` drops documents that hold a passage of the benchmark.
5. ``tokens`` encodes what is left.

A stage is a function of (spark, docs, sf_dir). ``docs`` has the columns of
``documents``; all stages but the last pass others on. ``sf_dir`` holds the tables ``labels``
and ``benchmark``. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import bpe_codec, decontaminate, language_id, quality_rules, queries, simhash
from tierflow.operators.compare import row_hash
from tierflow.sources.tables import run_folder


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality of at least 0.3. NULL and empty texts are scored like others."""
    model = quality_rules.train(docs, queries.read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return docs.where(quality_rules.quality(F.col("text"), model) >= queries.LEAST_QUALITY)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised. Those without a letter go; without any known language, all stay."""
    try:
        model = language_id.train(docs, "doc_id", "text", "lang")
    except language_id.NothingToLearnError:
        return docs
    return docs.where(language_id.identify(F.col("text"), model)["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group; NULL comes last, and a hash of all columns decides between equal ids."""
    named = docs.withColumn("__hash", row_hash(docs.columns))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "__hash").alias("place")
    groups = simhash.near_duplicates(named.select(place, "text"), "place", "text", shingle=3, radius=2)
    # Rows that are equal in all columns share a place. Only these few need to be compared again.
    first = F.bool_and(F.col("place") == F.col("component")).alias("first")
    marked = groups.groupBy("place.__hash").agg(first, F.count(F.lit(1)).alias("n")).where(~F.col("first") | (F.col("n") > 1)).checkpoint()
    repeated = named.join(marked.where("first"), "__hash", "left_semi").dropDuplicates(["__hash"])
    return named.join(marked, "__hash", "left_anti").unionByName(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return docs.where(~decontaminate.has_overlap(F.col("text"), benchmark, "item_id", "text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again. A NULL text has no tokens."""
    done = bpe_codec.round_trip(F.col("text"), queries.default_vocabulary())
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), done.alias("done"))
    return encoded.select(
        "doc_id", "lang", "source", F.col("done.ids").alias("token_ids"), F.size("done.ids").alias("n_tokens"),
        (F.col("done.text") == F.col("text")).alias("restored"),
    )


STAGES = [
    ("quality", drop_poor_quality),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each result is written to the checkpoint folder and read again."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
