"""Estimated ratings: no leak of a movie's own rating, and a useful error on related scores."""

from __future__ import annotations

import random
import statistics

from tierflow.plans.rating_model import estimated_ratings_frame

SCHEMA = (
    "netflixId string, imdbRating double, tmdbScore double, tmdbPopularity double, imdbVotes bigint, "
    "runtimeMinutes int, releaseYear int"
)


def _estimates(spark, rows):
    return {r[0]: r[2] for r in estimated_ratings_frame(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_error_and_independence_of_own_rating(spark):
    # Made-up movies whose two scores correlate at about 0.65; one in ten lacks the second score.
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        quality = rng.gauss(0, 1)
        score = 6 + 0.8 * quality + 0.6 * rng.gauss(0, 1)
        rating = 6 + 0.8 * quality + 0.6 * rng.gauss(0, 1)
        rows.append((f"m{i}", rating, None if i % 10 == 0 else score, rng.random() * 50, i * 7, 60 + i % 90, 1990 + i % 30))
    got = _estimates(spark, rows)
    errors = [(got[r[0]] - r[1]) ** 2 for r in rows]
    assert statistics.fmean(errors) ** 0.5 <= 0.85 * statistics.pstdev([r[1] for r in rows])
    changed = _estimates(spark, [("m5", 0.0, *rows[5][2:]), *rows[:5], *rows[6:]])
    assert abs(changed["m5"] - got["m5"]) < 1e-9


def test_few_rated_movies(spark):
    # Made-up movies with nearly nothing known.
    blank = (None,) * 5
    assert set(_estimates(spark, [("a", None, *blank), ("b", None, *blank)]).values()) == {None}
    one = _estimates(spark, [("a", 7.0, *blank), ("a", 8.0, *blank), *[(f"b{i}", None, *blank) for i in range(20)]])
    assert one["a"] is None and all(abs(one[f"b{i}"] - 7.5) < 1e-6 for i in range(20))
    for i in range(6):
        two = _estimates(spark, [("a", 7.0, *blank), (f"b{i}", 5.0, *blank), (None, None, *blank)])
        assert abs(two["a"] - 5.0) < 1e-6 and abs(two[f"b{i}"] - 7.0) < 1e-6 and two[None] is not None
