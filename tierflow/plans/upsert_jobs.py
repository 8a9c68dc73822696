"""Incremental tables: catalogue titles kept at their latest version, silver ratings merged as rows land.

Rows land by UTC day. A backlog of days is merged as one delivery; which days
share one doesn't change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans import movies
from tierflow.plans.refresh import MOVIE_KEY, SILVER_RATINGS
from tierflow.sources.tables import CATALOG_TITLES, RATING_MERGED, read_source, run_folder
from tierflow.sources.warehouse import Warehouse


def utc_day(name: str) -> Column:
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros(`{name}`) / 86400000000) AS INT))")


def latest_version_order(columns: Sequence[str], key: str = "id", time: str = "landed_at") -> list[str]:
    """Latest ``time`` first; ties broken by the other columns in order, greatest first, NULL lowest."""
    return [f"-{time}"] + [f"-{c}" for c in columns if c not in (key, time)]


def backlogs(rows: DataFrame, time: str) -> list[tuple[int, DataFrame]]:
    """The rows of each UTC year, in order, with the year as the number of their delivery. Rows without a time come first."""
    year = F.coalesce(F.year(utc_day(time)), F.lit(0))
    return [(r[0], rows.where(year == r[0])) for r in rows.select(year).distinct().orderBy(year).collect()]


def merge_titles(warehouse: Warehouse, titles: DataFrame, delivery: tuple[str, int] | None = None) -> None:
    """Merge a delivery of catalogue titles into ``bronze.latest_titles``, which keeps each id's latest version."""
    warehouse.append(titles, "bronze", "latest_titles", delivery, ["id"], latest_version_order(titles.columns))


def merge_listings(warehouse: Warehouse, merged: DataFrame, delivery: tuple[str, int] | None = None) -> None:
    """Clean a delivery of listings and merge it into the silver ratings table."""
    rows = movies.typed_rating_listings(merged).select(*movies.SILVER_RATING_COLUMNS)
    warehouse.append(rows, "silver", SILVER_RATINGS, delivery, MOVIE_KEY, movies.RATING_ORDER)


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles merged in landing order into a table keyed by id, latest version per id."""
    warehouse = Warehouse(run_folder(spark, "catalog_upsert"))
    for year, titles in backlogs(read_source(spark, root, CATALOG_TITLES), "landed_at"):
        merge_titles(warehouse, titles, ("catalogue", year))
    return warehouse.read(spark, "bronze", "latest_titles")


def silver_ratings_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Silver ratings refreshed by merging newly landed listings instead of rebuilding."""
    warehouse = Warehouse(run_folder(spark, "silver_ratings_incremental"))
    for year, merged in backlogs(read_source(spark, root, RATING_MERGED), "landed_at"):
        merge_listings(warehouse, merged, ("ratings site", year))
    return warehouse.read(spark, "silver", SILVER_RATINGS)
