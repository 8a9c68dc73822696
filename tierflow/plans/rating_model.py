"""Estimated ratings, so that movies without a rating can be ranked beside the others.

A linear model on the other gold columns, learned by ridge regression. Movies
are dealt into folds by id, and the model of a fold learns from the other folds
only. So an estimate never depends on the movie's own rating. All folds' sums are
gathered in one aggregation, and only these few numbers reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans.movie_jobs import gold_plan
from tierflow.sources.tables import scratch_root

FOLDS = 5
RIDGE = 1e-3


def _features() -> list[Column]:
    """A constant, then each column's value scaled to about -1..1 and whether it is known."""

    def scaled(value: Column, low: float, high: float) -> list[Column]:
        inside = F.least(F.greatest(value.cast("double"), F.lit(low)), F.lit(high))
        known = value.isNotNull() & ~F.isnan(value.cast("double"))
        return [F.when(known, (inside - low) * 2 / (high - low) - 1).otherwise(0.0), known.cast("double")]

    return [
        F.lit(1.0),
        *scaled(F.col("tmdbScore"), 0.0, 10.0),
        *scaled(F.log1p(F.greatest("tmdbPopularity", F.lit(0.0))), 0.0, 10.0),
        *scaled(F.log1p(F.greatest("imdbVotes", F.lit(0))), 0.0, 16.0),
        *scaled(F.col("runtimeMinutes"), 0.0, 240.0),
        *scaled(F.col("releaseYear"), 1920.0, 2030.0),
    ]


def _fold(seed: int) -> Column:
    """Rows of one movie share a fold; rows without an id count as one movie."""
    return F.pmod(F.xxhash64(F.coalesce("netflixId", F.lit("")), F.lit(seed)), F.lit(FOLDS))


def _fold_sums(rated: DataFrame, seed: int, width: int) -> dict[int, tuple[np.ndarray, str, str]]:
    """Per fold, the sums of products of features and rating, and its first and last movie id."""
    sums = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i in range(width) for j in range(i, width)]
    movie = F.coalesce("netflixId", F.lit(""))
    found = {}
    for row in rated.groupBy(_fold(seed).alias("fold")).agg(*sums, F.min(movie).alias("first"), F.max(movie).alias("last")).collect():
        upper = np.zeros((width, width))
        upper[np.triu_indices(width)] = row[1:-2]
        found[row["fold"]] = (upper + np.triu(upper, 1).T, row["first"], row["last"])
    return found


def _prediction(total: np.ndarray) -> Column:
    """The rating by a model fitted to sums of products, within 0..10."""
    # Shrink towards the mean: the constant itself isn't penalised.
    penalty = RIDGE * total[0, 0] * np.eye(len(total) - 1)
    penalty[0, 0] = 0.0
    weights = np.linalg.lstsq(total[:-1, :-1] + penalty, total[:-1, -1], rcond=None)[0]
    value = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(10.0))


def estimated_ratings_frame(gold: DataFrame) -> DataFrame:
    """Every gold row with its rating and an estimate learned from other movies.

    The estimate is NULL only if no other movie has a rating. Ratings outside
    0..10 are learned as the nearer bound.
    """
    features = _features()
    width = len(features) + 1
    scratch_root(gold.sparkSession)
    rows = gold.select("netflixId", "imdbRating", F.array(*features).alias("x")).checkpoint()
    rating = F.least(F.greatest("imdbRating", F.lit(0.0)), F.lit(10.0))
    rated = rows.where(F.col("imdbRating").isNotNull() & ~F.isnan("imdbRating")).withColumn("x", F.concat("x", F.array(rating)))
    seed = 0
    sums = _fold_sums(rated, seed, width)
    # A few rated movies can all fall into one fold, which would leave it nothing to learn from.
    while len(sums) == 1 and any(first != last for _, first, last in sums.values()):
        seed += 1
        sums = _fold_sums(rated, seed, width)
    estimate = F.lit(None).cast("double")
    for fold in range(FOLDS):
        others = [s for f, (s, _, _) in sums.items() if f != fold]
        if others:
            estimate = F.when(_fold(seed) == fold, _prediction(np.sum(others, axis=0))).otherwise(estimate)
    if len(sums) == 1:
        # All ratings are of one movie, so every other one may learn from them.
        ((total, only, _),) = sums.values()
        estimate = F.when(F.coalesce("netflixId", F.lit("")) != only, _prediction(total))
    return rows.select("netflixId", "imdbRating", estimate.alias("estimatedRating"))


def estimated_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Gold movies with their rating and an estimate from the other columns."""
    return estimated_ratings_frame(gold_plan(spark, root))
