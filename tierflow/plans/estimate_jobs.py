"""Approximate profiles and graph clusters over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.parse import bigint_text, int_text, title_id, year_with_fallback
from tierflow.functions.text import is_kept_title, match_key
from tierflow.operators.frame import blank_to_null
from tierflow.operators.graph import component_sizes, connected_components
from tierflow.operators.sketches import approx_distinct, approx_quantiles, heavy_keys
from tierflow.plans.movie_jobs import ratings_plan
from tierflow.plans.rule_jobs import clean_title
from tierflow.sources.tables import CATALOG_CREDITS, CATALOG_TITLES, RATING_MERGED, read_source

HEAVY_SHARE = 0.001


def approx_distinct_titles_per_folder_frame(merged: DataFrame) -> DataFrame:
    """Estimated distinct cleaned titles per year folder (junk titles left out; 0 when all are junk)."""
    title = clean_title("title")
    norm = F.when(is_kept_title(title), match_key(title))
    return merged.groupBy("file_year").agg(approx_distinct(norm).alias("approx_titles"))


def approx_distinct_titles_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the distinct cleaned titles in each ratings-site year folder."""
    return approx_distinct_titles_per_folder_frame(read_source(spark, root, RATING_MERGED))


def approx_distinct_people_per_role_frame(credits: DataFrame) -> DataFrame:
    """Per upper-cased role: estimated distinct person ids and the exact credit row count."""
    c = blank_to_null(credits).withColumn("role", F.upper(F.col("role"))).where(F.col("role").isNotNull())
    return c.groupBy("role").agg(
        approx_distinct(F.col("person_id")).alias("approx_people"), F.count(F.lit(1)).alias("credit_rows")
    )


def approx_distinct_people_per_role(spark: SparkSession, root: str) -> DataFrame:
    """Estimate how many distinct people hold each credited role."""
    return approx_distinct_people_per_role_frame(read_source(spark, root, CATALOG_CREDITS))


def approx_runtime_quantiles_frame(ratings: DataFrame) -> DataFrame:
    """Per folder year: exact count and approximate 10th, 50th and 90th percentile runtime."""
    q = approx_quantiles(F.col("runtimeMinutes"), [0.1, 0.5, 0.9])
    return (
        ratings.where(F.col("runtimeMinutes").isNotNull())
        .groupBy("fileYear")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("fileYear", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def approx_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate runtime percentiles of the silver ratings rows per year folder."""
    return approx_runtime_quantiles_frame(ratings_plan(spark, root))


def approx_heavy_titles_frame(credits: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Credited title ids (trimmed) holding at least ``share`` of all credit rows, with their counts."""
    return heavy_keys(credits, F.trim(F.col("id")), share, "id", "approx_rows")


def approx_heavy_titles(spark: SparkSession, root: str) -> DataFrame:
    """Credited title ids holding a large share of all credit rows, to expose skewed keys."""
    return approx_heavy_titles_frame(read_source(spark, root, CATALOG_CREDITS))


def crew_components_frame(credits: DataFrame) -> DataFrame:
    """People grouped into crews linked by shared titles; each title is a helper node, not a clique."""
    c = credits.select(bigint_text("person_id").alias("person"), F.trim(F.col("id")).alias("title"))
    c = c.where(F.col("person").isNotNull()).distinct()
    person_node = F.struct(F.lit("p").alias("k"), F.col("person").cast("string").alias("v"))
    title_node = F.struct(F.lit("t").alias("k"), F.col("title").alias("v"))
    nodes = (
        c.select(person_node.alias("node"), F.col("person").alias("seed"))
        .distinct()
        .unionByName(c.select(title_node.alias("node"), F.lit(None).cast("bigint").alias("seed")).distinct())
    )
    edges = c.select(person_node.alias("src"), title_node.alias("dst"))
    sized = component_sizes(connected_components(nodes, edges), nodes)
    return sized.select(
        F.col("node.v").cast("bigint").alias("person_id"), F.col("label").alias("component"), "component_size"
    )


def crew_components(spark: SparkSession, root: str) -> DataFrame:
    """Group people into connected crews, linking two people whenever they share a credited title."""
    return crew_components_frame(read_source(spark, root, CATALOG_CREDITS))


CATALOG_KIND = "catalog"
RATINGS_KIND = "ratings"


def title_clusters_frame(titles: DataFrame, merged: DataFrame) -> DataFrame:
    """Clusters of catalogue ids and ratings ids that refer to the same film.

    Links: a catalogue id to its own ratings id, and a catalogue id to the
    ratings id of every listing with the same cleaned title and release year.
    A shared (title, year) becomes one helper node linked to both sides, and
    only when both sides have it, so no pairs are enumerated.
    """
    def node(kind, text):
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    def seed(kind, text):
        return F.struct(text.alias("text"), F.lit(kind).alias("kind"))

    title = clean_title("title")
    cat = titles.select(
        F.trim(F.col("id")).alias("cid"),
        F.trim(F.col("imdb_id")).alias("rid"),
        F.when(is_kept_title(title), match_key(title)).alias("norm"),
        int_text("release_year").alias("year"),
    )
    listings = merged.select(
        title_id("movie_link").alias("rid"),
        F.when(is_kept_title(title), match_key(title)).alias("norm"),
        year_with_fallback("release_date", "year").alias("year"),
    )
    has_rid = F.col("rid").isNotNull() & (F.col("rid") != "")
    cat_nodes = cat.select(node(CATALOG_KIND, F.col("cid")).alias("node"), seed(CATALOG_KIND, F.col("cid")).alias("seed"))
    rating_ids = listings.where(has_rid).select("rid").unionByName(cat.where(has_rid).select("rid"))
    rating_nodes = rating_ids.select(
        node(RATINGS_KIND, F.col("rid")).alias("node"), seed(RATINGS_KIND, F.col("rid")).alias("seed")
    )
    keyed = F.col("norm").isNotNull() & F.col("year").isNotNull()
    cat_keys = cat.where(keyed).select("norm", "year").distinct()
    listing_keys = listings.where(keyed & has_rid).select("norm", "year").distinct()
    shared = cat_keys.join(listing_keys, ["norm", "year"])
    key_node = F.struct(F.lit("key").alias("kind"), F.concat_ws("\u0000", F.col("norm"), F.col("year").cast("string")).alias("text"))
    helper_nodes = shared.select(key_node.alias("node"), F.lit(None).cast(cat_nodes.schema["seed"].dataType).alias("seed"))
    nodes = cat_nodes.unionByName(rating_nodes).unionByName(helper_nodes).distinct()

    own = cat.where(has_rid).select(node(CATALOG_KIND, F.col("cid")).alias("src"), node(RATINGS_KIND, F.col("rid")).alias("dst"))
    cat_key = cat.where(keyed).join(shared, ["norm", "year"], "left_semi").select(
        node(CATALOG_KIND, F.col("cid")).alias("src"), key_node.alias("dst")
    )
    listing_key = listings.where(keyed & has_rid).join(shared, ["norm", "year"], "left_semi").select(
        node(RATINGS_KIND, F.col("rid")).alias("src"), key_node.alias("dst")
    )
    edges = own.unionByName(cat_key).unionByName(listing_key)
    sized = component_sizes(connected_components(nodes, edges), nodes)
    return sized.select(
        F.col("node.text").alias("node"),
        F.col("node.kind").alias("kind"),
        F.col("label.text").alias("component"),
        "component_size",
    )


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Group catalogue ids and ratings ids into clusters of records that refer to the same film."""
    return title_clusters_frame(read_source(spark, root, CATALOG_TITLES), read_source(spark, root, RATING_MERGED))
