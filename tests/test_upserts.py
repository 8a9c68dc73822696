"""Keyed merges: the stored table equals a single global pick, however rows were delivered."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tierflow.operators.dedup import keep_best
from tierflow.operators.merge import winning_rows
from tierflow.plans import movie_jobs, upserts_sql
from tierflow.plans import upsert_jobs as up
from tierflow.sources.tables import read_source


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def titles(spark, small_root):
    return read_source(spark, small_root, "catalog_titles").cache()


@pytest.fixture(scope="module")
def latest(titles):
    return _bag(keep_best(titles, ["id"], up.latest_version_order(titles.columns)))


def _parts(titles, count):
    """Rows of one id and of one day reach different parts."""
    return [titles.where(F.pmod(F.xxhash64(*titles.columns), F.lit(count)) == i) for i in range(count)]


def _stored(spark, warehouse):
    return _bag(warehouse.read(spark, "bronze", "latest_titles"))


def test_rows_that_win(spark):
    # Made-up rows: "a" is newer than the stored one, "b" equal, "c" older, and a NULL key is new.
    schema = "id string, v string, landed_at timestamp"
    day = lambda d: datetime(2025, 1, d)
    stored = spark.createDataFrame([("a", "x", day(2)), ("b", "x", day(2)), ("c", "x", day(2)), ("d", "x", day(2))], schema)
    arriving = spark.createDataFrame([("a", "y", day(3)), ("a", "z", day(1)), ("b", "x", day(2)), ("c", "y", day(1)), (None, "y", day(1))], schema)
    won = winning_rows(stored, arriving, ["id"], up.latest_version_order(schema.replace(",", "").split()[::2]))
    assert _bag(won) == Counter([("a", "y", day(3)), (None, "y", day(1))])


def test_jobs_over_odd_tables(spark, odd_root):
    from oracle import assert_same_rows

    assert_same_rows(up.catalog_upsert(spark, odd_root), odd_root, upserts_sql.CATALOG_UPSERT_SQL)
    ratings = up.silver_ratings_incremental(spark, odd_root)
    assert_same_rows(ratings, odd_root, upserts_sql.SILVER_RATINGS_INCREMENTAL_SQL)
    assert _bag(ratings) == _bag(movie_jobs.ratings_plan(spark, odd_root))
