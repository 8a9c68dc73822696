"""Values and headers at the edges of the rules. All rows are made up."""

from __future__ import annotations

import pytest

from tierflow.functions.parse import duration_minutes
from tierflow.plans import audit_jobs, movie_jobs
from tierflow.sources.tables import read_source


def test_minutes_beyond_the_range_are_null(spark):
    frame = spark.createDataFrame([("1h 99999999999999999999m",), ("1h",), ("1h 5m",)], "t string")
    assert [r[0] for r in frame.select(duration_minutes("t")).collect()] == [None, 60, 65]


def test_one_point_apart_in_decimals(spark):
    catalog = spark.createDataFrame([("tm1", "tt1", 8.2, "a", 2000)], "netflixId string, imdbId string, imdbScore double, titleNorm string, releaseYear int")
    ratings = spark.createDataFrame([("tt1", 7.2, "a", 2000)], "imdbId string, imdbRating double, titleNorm string, releaseYear int")
    assert audit_jobs.score_disagreement_frame(catalog, ratings).count() == 1


def test_empty_tables_keep_their_rows_in_the_parse_audit(spark, small_root):
    tables = {t: read_source(spark, small_root, t) for t in ("catalog_titles", "rating_merged")}
    tables["catalog_titles"] = tables["catalog_titles"].limit(0)
    assert audit_jobs.parse_failure_audit_frame(tables).count() == len(audit_jobs.PARSE_CHECKS)


@pytest.mark.parametrize(
    "job",
    [movie_jobs.titles_per_year, movie_jobs.certification_frequencies, movie_jobs.genre_title_counts, audit_jobs.match_case_census, audit_jobs.unmatched_ratings],
)
def test_credits_are_read_only_for_directors(spark, small_root, job):
    assert "catalog_credits" not in job(spark, small_root)._jdf.queryExecution().toString()


def test_null_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b int")
    filled = spark.createDataFrame([(" ", 1), (None, 1), ("x", None)], "a string, b int")
    got = {tuple(r) for r in audit_jobs.null_profile_frame({"empty": empty, "filled": filled}).collect()}
    assert got == {
        ("empty", "a", 0, 0, 0, 0), ("empty", "b", 0, 0, 0, 0), ("filled", "a", 3, 1, 1, 2), ("filled", "b", 3, 1, 0, 1),
    }


def test_scores_beyond_decimals_are_compared(spark):
    from tierflow.plans.audit_jobs import score_disagreement_frame

    # Made-up scores: one far too large for a decimal, one exactly a point apart, one less.
    catalog = spark.createDataFrame(
        [("a", "t1", 1e25), ("b", "t2", 8.2), ("c", "t3", 7.0), ("d", "t4", None)], "netflixId string, imdbId string, imdbScore double"
    ).selectExpr("*", "'x' AS titleNorm", "2000 AS releaseYear")
    ratings = spark.createDataFrame([("t1", 5.0), ("t2", 7.2), ("t3", 7.9), ("t4", 1.0)], "imdbId string, imdbRating double")
    found = score_disagreement_frame(catalog, ratings.selectExpr("*", "'y' AS titleNorm", "2000 AS releaseYear"))
    assert {r.netflixId for r in found.collect()} == {"a", "b"}
