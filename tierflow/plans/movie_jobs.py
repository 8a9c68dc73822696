"""Jobs over the raw film tables: each takes a session and the folder holding the tables.

Layer jobs (silver, unified, gold) store their table in a fresh warehouse
folder under the cluster's checkpoint folder and return the stored table, so
later reads start from files instead of recomputing the lineage. Report jobs
return lazy DataFrames over the gold plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans import movies, reports
from tierflow.sources.tables import (
    CATALOG_CREDITS,
    CATALOG_TITLES,
    RATING_MERGED,
    read_source,
    run_folder,
)
from tierflow.sources.warehouse import Warehouse


def catalog_plan(spark: SparkSession, root: str, with_description: bool = False, with_director: bool = True) -> DataFrame:
    """Silver catalogue movies; descriptions and credits are only read when asked for."""
    credits = read_source(spark, root, CATALOG_CREDITS) if with_director else None
    return movies.silver_catalog(read_source(spark, root, CATALOG_TITLES), credits, with_description)


def ratings_plan(spark: SparkSession, root: str) -> DataFrame:
    return movies.silver_ratings(read_source(spark, root, RATING_MERGED))


def unified_plan(spark: SparkSession, root: str, with_director: bool = True) -> DataFrame:
    return movies.silver_unified(catalog_plan(spark, root, with_director=with_director), ratings_plan(spark, root))


def gold_plan(spark: SparkSession, root: str, with_director: bool = True) -> DataFrame:
    return movies.gold_model(unified_plan(spark, root, with_director))


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(warehouse or run_folder(spark, "warehouse"))


def silver_catalog_movies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the silver catalogue movies table."""
    return _warehouse(spark, warehouse).overwrite(
        catalog_plan(spark, root, with_description=True), "silver", "catalog_movies"
    )


def silver_rating_movies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store (replacing the schema) and return the silver ratings table."""
    return _warehouse(spark, warehouse).overwrite(
        ratings_plan(spark, root), "silver", "rating_movies", replace_schema=True
    )


def silver_unified_movies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store (keeping a stored schema) and return the unified movies table."""
    return _warehouse(spark, warehouse).overwrite(unified_plan(spark, root), "silver", "movies")


def gold_movies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store and return the gold movies table."""
    return _warehouse(spark, warehouse).overwrite(gold_plan(spark, root), "gold", "movies")


def titles_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.titles_per_year(gold_plan(spark, root, with_director=False))


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_directors(gold_plan(spark, root))


def certification_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return reports.certification_frequencies(gold_plan(spark, root, with_director=False))


def gold_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_preview(gold_plan(spark, root))


def director_decade_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.director_decade_profile(gold_plan(spark, root))


def certification_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return reports.certification_by_decade(gold_plan(spark, root, with_director=False))


def runtime_bucket_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return reports.runtime_bucket_by_decade(gold_plan(spark, root, with_director=False))


def yearly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_rating_trend(gold_plan(spark, root, with_director=False))


def genre_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_title_counts(catalog_plan(spark, root, with_director=False))


def country_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_title_counts(catalog_plan(spark, root, with_director=False))
