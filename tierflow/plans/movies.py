"""The film-catalogue pipeline: silver catalogue, silver ratings, unified and gold tables.

Every function takes and returns lazy DataFrames, so a caller can chain the
layers in one plan or store each layer and read it back. Movie-specific
column names and rules live here; the operators they use are generic.

Shuffles per layer at scale:

* silver catalogue: one for the director pick (credits by title id, with a
  per-task row limit before the exchange), one for the director lookup join,
  one for the deduplication window;
* silver ratings: one for the deduplication window;
* unified: one per side for the single tagged-key join;
* gold: none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.codes import bin_start, label_ranges, normalize_code
from tierflow.functions.parse import (
    bigint_text,
    decimal_text,
    digits_to_int,
    duration_minutes,
    int_text,
    title_id,
    vote_count,
    year_with_fallback,
)
from tierflow.functions.text import match_key, strip_rank_prefix
from tierflow.operators.dedup import first_per_group, keep_best
from tierflow.operators.frame import (
    blank_to_null,
    camel_case_columns,
    derive_optional,
    drop_junk,
    keep_category,
)
from tierflow.operators.match import attach_lookup, flag_match, match_with_fallback, prefer_source

RATING_YEARS = tuple(range(2010, 2026))

SILVER_CATALOG_COLUMNS = (
    "netflixId", "title", "titleNorm", "showType", "description", "releaseYear",
    "ageCertification", "runtimeMinutes", "genres", "productionCountries", "imdbId",
    "imdbScore", "imdbVotes", "tmdbPopularity", "tmdbScore", "director",
)
SILVER_RATING_COLUMNS = (
    "title", "titleNorm", "releaseYear", "runtimeMinutes", "imdbRating", "imdbVotes", "imdbId", "fileYear",
)
UNIFIED_COLUMNS = (
    "netflixId", "title", "releaseYear", "runtimeMinutes", "ageCertification", "director", "genres",
    "productionCountries", "showType", "imdbId", "imdbRating", "imdbVotes", "tmdbPopularity",
    "tmdbScore", "hasImdbMatch",
)
GOLD_COLUMNS = UNIFIED_COLUMNS + ("decade", "runtimeBucket")


def clean_credits(credits: DataFrame) -> DataFrame:
    """Credits with camelCase names, spaces trimmed, blanks NULL and ``personId`` read as bigint."""
    df = blank_to_null(camel_case_columns(credits))
    return df.withColumn("personNum", bigint_text("personId"))


def director_lookup(credits: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One director per title id: smallest numeric person id (non-numbers last), then name.

    Returns ``(id, directorPersonId, director)``. Input is raw or bronze credits.
    ``only`` has the ids to look up, all if None.
    """
    directors = keep_category(clean_credits(credits), "role", "DIRECTOR")
    if only is not None:
        directors = directors.join(only, "id", "left_semi")
    best = first_per_group(
        directors,
        ["id"],
        [F.col("personNum").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("personId").asc_nulls_last()],
    )
    return best.select("id", F.col("personNum").alias("directorPersonId"), F.col("name").alias("director"))


def clean_catalog_titles(titles: DataFrame) -> DataFrame:
    """Catalogue titles after cleaning and typing, before the movie filter and deduplication.

    Adds ``cleanTitle`` (rank prefix removed) next to the trimmed raw columns.
    """
    df = blank_to_null(camel_case_columns(titles))
    return df.withColumn("cleanTitle", strip_rank_prefix("title"))


def typed_catalog_movies(titles: DataFrame) -> DataFrame:
    """Movies of the catalogue, cleaned and typed, one row per input row (no deduplication)."""
    df = keep_category(clean_catalog_titles(titles), "type", "MOVIE")
    df = drop_junk(df.withColumn("title", F.col("cleanTitle")), "title")
    df = df.withColumns(
        {
            "titleNorm": match_key("title"),
            "releaseYear": int_text("releaseYear"),
            "runtimeMinutes": digits_to_int("runtime"),
            "ageCertification": normalize_code("ageCertification"),
            "imdbScore": decimal_text("imdbScore"),
            "imdbVotes": vote_count("imdbVotes"),
            "tmdbPopularity": decimal_text("tmdbPopularity"),
            "tmdbScore": decimal_text("tmdbScore"),
        }
    )
    return df.withColumnRenamed("id", "netflixId").withColumnRenamed("type", "showType")


# Long text that only ever breaks the last ties; see :func:`silver_catalog`.
TIE_TEXT = "description"


def catalog_order(columns: Sequence[str], with_text: bool = True) -> list[str]:
    """Winner order among catalogue movies of one (titleNorm, releaseYear).

    Score, votes, id and landing time decide; the remaining output columns
    make the pick deterministic when rows differ only there, the long
    description last of all.
    """
    landed = ["-landedAt"] if "landedAt" in columns else []
    rest = [c for c in SILVER_CATALOG_COLUMNS if c not in ("netflixId", "director", TIE_TEXT)]
    return ["-imdbScore", "-imdbVotes", "netflixId", *landed, *rest, *([TIE_TEXT] if with_text else [])]


def silver_catalog(
    titles: DataFrame, credits: DataFrame | None, with_description: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """``silver.catalog_movies``: one cleaned catalogue movie per (titleNorm, releaseYear) with its director.

    Without ``with_description`` the description is NULL and never read: rows
    that differ only in their description are otherwise equal, so every other
    column of the result is the same, while scans and shuffles skip the
    longest text of the table. Downstream tables that do not carry the
    description use this form. Without ``credits``, the director is NULL and
    the credits are not read. ``keep`` names further columns to keep.
    """
    movies = typed_catalog_movies(titles)
    if not with_description:
        movies = movies.withColumn(TIE_TEXT, F.lit(None).cast("string"))
    # The winner order does not involve the director, so deduplicate first and
    # join only the winners to the director lookup.
    best = keep_best(movies, ["titleNorm", "releaseYear"], catalog_order(movies.columns, with_description))
    if credits is None:
        return best.withColumn("director", F.lit(None).cast("string")).select(*SILVER_CATALOG_COLUMNS, *keep)
    return with_director(best, credits).select(*SILVER_CATALOG_COLUMNS, *keep)


def with_director(catalog: DataFrame, credits: DataFrame, few: bool = False) -> DataFrame:
    """Catalogue movies with their ``director``; NULL without a credit. If they are ``few``, other credits are left out first."""
    only = catalog.select(F.col("netflixId").alias("id")) if few else None
    return attach_lookup(catalog, director_lookup(credits, only).select(F.col("id").alias("netflixId"), "director"), "netflixId")


def typed_rating_listings(merged: DataFrame, years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """Ratings listings of the given folders, cleaned and typed, before deduplication."""
    df = camel_case_columns(merged)
    df = df.where(F.col("fileYear").isin(*years))
    df = blank_to_null(df)
    df = df.withColumns(
        {"releaseYear": year_with_fallback("releaseDate", "year"), "title": strip_rank_prefix("title")}
    )
    df = drop_junk(df, "title").withColumn("titleNorm", match_key("title"))
    df = derive_optional(df, "runtimeMinutes", "duration", duration_minutes, "int")
    df = derive_optional(df, "imdbRating", "rating", decimal_text, "double")
    df = derive_optional(df, "imdbVotes", "votes", vote_count, "bigint")
    df = derive_optional(df, "imdbId", "movieLink", title_id, "string")
    return df.withColumn("fileYear", F.col("fileYear").cast("int"))


# Winner order among ratings listings of one (titleNorm, releaseYear).
RATING_ORDER = ("-imdbRating", "-imdbVotes", "imdbId", "fileYear", "title", "runtimeMinutes")


def silver_ratings(merged: DataFrame, years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """``silver.rating_movies``: one ratings listing per (titleNorm, releaseYear)."""
    best = keep_best(typed_rating_listings(merged, years), ["titleNorm", "releaseYear"], RATING_ORDER)
    return best.select(*SILVER_RATING_COLUMNS)


def pair_catalog_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies with their ratings partners (``r_`` columns), by id or else by title and year."""
    return match_with_fallback(catalog, ratings, "imdbId", "imdbId", ["titleNorm", "releaseYear"])


def unify(paired: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Merge a paired frame into unified rows: rating fields prefer the ratings site. ``keep`` names further columns."""
    merged = paired.withColumns(
        {
            "imdbRating": prefer_source(F.col("r_imdbRating"), F.col("imdbScore")),
            "imdbVotes": prefer_source(F.col("r_imdbVotes"), F.col("imdbVotes")),
            "hasImdbMatch": flag_match(F.col("r_imdbId")),
        }
    )
    return drop_junk(merged.select(*UNIFIED_COLUMNS, *keep), "title")


def silver_unified(catalog: DataFrame, ratings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``silver.movies``: every catalogue movie with its ratings partners, at least one row each."""
    return unify(pair_catalog_ratings(catalog, ratings), keep)


def gold_model(unified: DataFrame) -> DataFrame:
    """``gold.movies``: unified rows plus ``decade`` and ``runtimeBucket``."""
    return unified.withColumns(
        {"decade": bin_start("releaseYear"), "runtimeBucket": label_ranges("runtimeMinutes")}
    )


def gold_from_sources(titles: DataFrame, credits: DataFrame, merged: DataFrame) -> DataFrame:
    """The whole chain from the three raw tables to gold, as one lazy plan."""
    return gold_model(silver_unified(silver_catalog(titles, credits, with_description=False), silver_ratings(merged)))
