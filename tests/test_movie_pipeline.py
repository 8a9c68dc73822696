"""The movie pipeline and its reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tierflow.plans import movie_jobs as jobs
from tierflow.plans import movies_sql as sql


def catalog_with_description(spark, root):
    return jobs.catalog_plan(spark, root, with_description=True)


CASES = [
    (catalog_with_description, sql.SILVER_CATALOG_SQL, False),
    (jobs.ratings_plan, sql.SILVER_RATINGS_SQL, False),
    (jobs.unified_plan, sql.SILVER_UNIFIED_SQL, False),
    (jobs.gold_plan, sql.GOLD_SQL, False),
    (jobs.titles_per_year, sql.TITLES_PER_YEAR_SQL, True),
    (jobs.top_directors, sql.TOP_DIRECTORS_SQL, True),
    (jobs.certification_frequencies, sql.CERTIFICATION_FREQUENCIES_SQL, True),
    (jobs.director_decade_profile, sql.DIRECTOR_DECADE_PROFILE_SQL, False),
    (jobs.certification_by_decade, sql.CERTIFICATION_BY_DECADE_SQL, False),
    (jobs.runtime_bucket_by_decade, sql.RUNTIME_BUCKET_BY_DECADE_SQL, False),
    (jobs.yearly_rating_trend, sql.YEARLY_RATING_TREND_SQL, False),
    (jobs.genre_title_counts, sql.GENRE_TITLE_COUNTS_SQL, False),
    (jobs.country_title_counts, sql.COUNTRY_TITLE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, job, statement, ordered, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(job(spark, root), root, statement, ordered) > 0


def test_stored_layers_round_trip(spark, small_root, tmp_path):
    stored = jobs.gold_movies(spark, small_root, str(tmp_path / "wh"))
    assert_same_rows(stored, small_root, sql.GOLD_SQL)


def test_gold_preview_is_a_sub_bag(spark, odd_root):
    from collections import Counter

    preview = [tuple(r) for r in jobs.gold_preview(spark, odd_root).collect()]
    gold = Counter(tuple(r) for r in jobs.gold_plan(spark, odd_root).collect())
    assert len(preview) == min(100, sum(gold.values()))
    assert not Counter(preview) - gold


def test_match_is_one_equi_join_without_nested_loops(spark, small_root):
    plan = jobs.unified_plan(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "CartesianProduct" not in plan


def test_dedup_uses_group_limit(spark, small_root):
    plan = jobs.ratings_plan(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "Scan parquet" in line or "FileScan" in line], plan


def test_gold_plan_reads_each_source_once_and_prunes(spark, small_root):
    scans, plan = _scans(jobs.gold_plan(spark, small_root))
    assert len(scans) == 3
    titles = next(s for s in scans if "catalog_titles" in s)
    assert "description" not in titles.split("ReadSchema")[1]
    merged = next(s for s in scans if "rating_merged" in s)
    assert "In(file_year" in merged
    assert "Python" not in plan and "ArrowEval" not in plan
