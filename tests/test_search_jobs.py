"""Word index, directors of listings and studio totals against reference SQL, with made-up odd texts."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from tierflow.functions.text import quoted_items
from tierflow.plans import details_jobs, details_sql, search_jobs, search_sql

JOBS = {
    "words": (search_jobs.movie_word_index, search_sql.MOVIE_WORD_INDEX_SQL),
    "directors": (search_jobs.listing_directors, search_sql.LISTING_DIRECTORS_SQL),
    "studios": (details_jobs.studio_box_office, details_sql.STUDIO_BOX_OFFICE_SQL),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("root", ["odd_root", "small_root"])
def test_jobs_match_reference_sql(spark, request, job, root):
    folder = request.getfixturevalue(root)
    run, sql = JOBS[job]
    assert assert_same_rows(run(spark, folder), folder, sql) > 0


def test_words_of_odd_texts(spark):
    rows = [("a", "It's 2 p.m.", None), ("a", "IT", "it It"), ("b", "", "été N2O"), ("c", None, " - ")]
    movies = spark.createDataFrame(rows, "id string, title string, synopsis string")
    found = {tuple(r) for r in search_jobs.word_index(movies, "id", {"title": "t", "synopsis": "s"}).collect()}
    one = {("s", "a"), ("2", "a"), ("p", "a"), ("m", "a")}
    assert found == {(w, i, 1, 0, 1) for w, i in one} | {("it", "a", 2, 2, 1), ("été", "b", 0, 1, 1), ("n2o", "b", 0, 1, 1)}


def test_quoted_items(spark):
    rows = spark.createDataFrame([("""["D'Arcy", ' Bo "B" Li ', '', 'Bo "B" Li', "open]""",), (None,), ("[]",)], "x string")
    assert [r[0] for r in rows.select(quoted_items("x")).collect()] == [["D'Arcy", 'Bo "B" Li'], None, []]
