"""Keep the stored bronze, silver and gold tables current as single deliveries arrive.

A refresh rebuilds every table. A delivery changes few movies, so only those are
worked out again:

* New catalogue titles replace a stored silver movie if they come before it in
  the deduplication order. The gold rows of these movies are made anew.
* New listings do the same to silver ratings. That affects the catalogue movies
  that have the ratings id of a changed listing, or of the listing it replaced,
  and those without an id that share its title and year.

All tables change in one snapshot. A delivery that comes again changes nothing.
If another writer was quicker, the delivery is worked out again on its tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.merge import rows_with_keys, winning_rows
from tierflow.plans import movies
from tierflow.plans.bronze import BRONZE, CREDITS_RAW, MERGED_RAW, TITLES_RAW
from tierflow.plans.refresh import GOLD_MOVIES, MOVIE_KEY, SILVER_CATALOG, SILVER_RATINGS, SILVER_UNIFIED, gold_rows
from tierflow.sources.tables import scratch_root
from tierflow.sources.warehouse import ConflictError, Stage, Warehouse

CHANGED_TABLES = (
    (BRONZE, TITLES_RAW), (BRONZE, MERGED_RAW), ("silver", SILVER_CATALOG), ("silver", SILVER_RATINGS),
    ("silver", SILVER_UNIFIED), ("gold", GOLD_MOVIES),
)


def _publish(spark: SparkSession, warehouse: Warehouse, change: Callable[[Stage], None]) -> None:
    scratch_root(spark)
    while True:
        stage = warehouse.stage(spark)
        change(stage)
        for layer, table in CHANGED_TABLES:
            stage.compact(spark, layer, table)
        try:
            stage.publish(spark)
            return
        except ConflictError:
            continue


def _stored(stage: Stage, spark: SparkSession, table: str) -> DataFrame:
    """A silver table with the columns that only its order needs."""
    stage.used.add(f"silver.{table}")
    return stage.snapshot(spark).read(spark, "silver", table, hidden=True)


def _match_again(spark: SparkSession, stage: Stage, catalog: DataFrame) -> None:
    """Replace the unified and gold rows of some catalogue movies."""
    ratings = stage.read(spark, "silver", SILVER_RATINGS)
    by_id = ratings.join(catalog.select("imdbId").distinct(), "imdbId", "left_semi")
    by_title = ratings.join(catalog.where(F.col("imdbId").isNull()).select(*MOVIE_KEY).distinct(), list(MOVIE_KEY), "left_semi")
    by_title = by_title.join(catalog.select("imdbId").distinct(), "imdbId", "left_anti")
    partners = by_id.unionByName(by_title)
    unified = stage.append(movies.silver_unified(catalog, partners, keep=["titleNorm"]), "silver", SILVER_UNIFIED)
    if unified is not None:
        stage.append(gold_rows(unified), "gold", GOLD_MOVIES)


def deliver_titles(spark: SparkSession, warehouse: Warehouse, titles: DataFrame, delivery: tuple[str, int]) -> None:
    """Store a delivery of catalogue titles and bring silver and gold up to date.

    ``delivery`` is the sender and the number of the delivery, which must grow.
    """

    def change(stage: Stage) -> None:
        arrived = stage.append(titles, BRONZE, TITLES_RAW, delivery)
        if arrived is None:
            return
        stored = _stored(stage, spark, SILVER_CATALOG)
        columns = [c for c in stored.columns if c != "director"]
        arriving = movies.typed_catalog_movies(arrived).select(*columns)
        better = winning_rows(stored.select(*columns), arriving, MOVIE_KEY, movies.catalog_order(columns)).checkpoint()
        directed = movies.with_director(better, stage.read(spark, BRONZE, CREDITS_RAW), few=True)
        changed = stage.append(directed.select(*stored.columns), "silver", SILVER_CATALOG)
        if changed is not None:
            _match_again(spark, stage, changed)

    _publish(spark, warehouse, change)


def deliver_listings(spark: SparkSession, warehouse: Warehouse, merged: DataFrame, delivery: tuple[str, int]) -> None:
    """Store a delivery of ratings listings and bring silver and gold up to date."""

    def change(stage: Stage) -> None:
        arrived = stage.append(merged, BRONZE, MERGED_RAW, delivery)
        if arrived is None:
            return
        before = _stored(stage, spark, SILVER_RATINGS)
        arriving = movies.typed_rating_listings(arrived).select(*movies.SILVER_RATING_COLUMNS)
        changed = stage.append(winning_rows(before, arriving, MOVIE_KEY, movies.RATING_ORDER), "silver", SILVER_RATINGS)
        if changed is None:
            return
        ids = changed.select("imdbId").unionByName(rows_with_keys(before, changed, MOVIE_KEY).select("imdbId")).distinct()
        catalog = _stored(stage, spark, SILVER_CATALOG)
        by_id = catalog.join(ids, "imdbId", "left_semi")
        by_title = catalog.where(F.col("imdbId").isNull()).join(changed.select(*MOVIE_KEY), list(MOVIE_KEY), "left_semi")
        _match_again(spark, stage, by_id.unionByName(by_title).select(*catalog.columns))

    _publish(spark, warehouse, change)
