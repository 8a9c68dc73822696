"""Gold movies as a star schema for BI tools.

``star.movies`` has one fact for each gold row, with integer keys of its
director and certification. ``star.movie_genres`` and ``star.movie_countries``
link facts to the members of lists. Each dimension is a table of its members.

A member keeps its key for good: a refresh only adds members that are new.
Facts and links are replaced. All tables are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.frame import union_all
from tierflow.operators.match import attach_lookup
from tierflow.plans.reports import country_members, genre_members
from tierflow.sources.tables import scratch_root
from tierflow.sources.warehouse import Snapshot, Stage, Warehouse

STAR = "star"
#: Dimensions that a fact has one member of, and the gold column that holds it.
SINGLE = {"director": "director", "ageCertification": "ageCertification"}
#: Dimensions that a fact has several members of, and the table that links them.
LISTED = {"genre": ("movie_genres", genre_members), "country": ("movie_countries", country_members)}


def _add_members(spark: SparkSession, stage: Stage, dimension: str, members: DataFrame) -> DataFrame:
    """Give keys to members that have none yet; return the whole dimension ``(member, key)``."""
    members = members.where(F.col("member").isNotNull()).distinct()
    first = 0
    if f"{STAR}.{dimension}" in stage.snapshot(spark).tables:
        known = stage.read(spark, STAR, dimension)
        first = (known.agg(F.max("key")).first()[0] or 0) + 1
        members = members.join(known, "member", "left_anti")
    # Keys needn't follow each other, so no task has to number all members.
    stage.append(members.withColumn("key", F.monotonically_increasing_id() + first), STAR, dimension)
    return stage.read(spark, STAR, dimension)


def refresh_star(spark: SparkSession, warehouse: Warehouse, gold: DataFrame) -> Snapshot:
    """Rebuild facts and links from the gold rows and add new members to the dimensions."""
    scratch_root(spark)
    stage = warehouse.stage(spark)
    # Stored first, so that facts and links agree on the keys of movies.
    keyed = gold.withColumn("movieKey", F.monotonically_increasing_id()).checkpoint()
    facts = keyed
    for dimension, column in SINGLE.items():
        members = _add_members(spark, stage, dimension, keyed.select(F.col(column).alias("member")))
        facts = attach_lookup(facts, members.select(F.col("member").alias(column), F.col("key").alias(f"{dimension}Key")), column).drop(column)
    stage.overwrite(facts, STAR, "movies")
    for dimension, (links, members_of) in LISTED.items():
        pairs = members_of(keyed).select("movieKey", F.col("item").alias("member"))
        members = _add_members(spark, stage, dimension, pairs.select("member"))
        stage.overwrite(pairs.join(members, "member").select("movieKey", F.col("key").alias(f"{dimension}Key")), STAR, links)
    return stage.publish(spark)


def gold_from_star(spark: SparkSession, star: Snapshot) -> DataFrame:
    """The gold rows again, joined from facts and dimensions."""
    rows = star.read(spark, STAR, "movies")
    for dimension, column in SINGLE.items():
        members = star.read(spark, STAR, dimension).select(F.col("key").alias(f"{dimension}Key"), F.col("member").alias(column))
        rows = attach_lookup(rows, members, f"{dimension}Key")
    return rows


def member_usage(spark: SparkSession, star: Snapshot) -> DataFrame:
    """``(dimension, member, member_key, movie_rows)``: every member and how many movies have it."""
    parts = []
    for dimension in (*SINGLE, *LISTED):
        links = star.read(spark, STAR, LISTED[dimension][0] if dimension in LISTED else "movies")
        used = links.groupBy(F.col(f"{dimension}Key").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        members = attach_lookup(star.read(spark, STAR, dimension), used, "key")
        rows = F.coalesce("n", F.lit(0)).alias("movie_rows")
        parts.append(members.select(F.lit(dimension).alias("dimension"), "member", F.col("key").alias("member_key"), rows))
    return union_all(parts)
