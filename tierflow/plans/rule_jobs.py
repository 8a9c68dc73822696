"""Jobs that show each cleaning rule over every distinct raw value it meets.

They are the audit trail of the silver rules: one row per distinct input,
with the rule's output beside it. ``distinct`` runs as a partial
aggregation before the shuffle, so repeated values cost one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.codes import normalize_code
from tierflow.functions.parse import (
    decimal_text,
    digits_to_int,
    duration_minutes,
    int_text,
    title_id,
    vote_count,
    year_with_fallback,
)
from tierflow.functions.sql import Sql
from tierflow.functions.text import blank_to_null_sql, is_kept_title, match_key, strip_rank_prefix_sql
from tierflow.operators.frame import blank_to_null as blank_to_null_frame
from tierflow.operators.frame import cast_columns
from tierflow.sources.tables import (
    CATALOG_TITLES,
    RATING_DETAILS,
    RATING_MERGED,
    RATING_MOVIES,
    read_source,
)


def distinct_values(frames: Sequence[tuple[DataFrame, str]], name: str = "raw") -> DataFrame:
    """Distinct values of the named columns across tables (NULL is one value)."""
    parts = [df.select(F.col(col).alias(name)) for df, col in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def clean_title(raw: str) -> Sql:
    """Trim spaces (empty is NULL), then drop one leading rank prefix."""
    return strip_rank_prefix_sql(blank_to_null_sql(raw))


def title_cleanup_frame(values: DataFrame) -> DataFrame:
    title = F.expr(clean_title("raw"))
    return values.select("raw", title.alias("title")).select(
        "raw", "title", match_key("title").alias("title_norm"), is_kept_title("title").alias("keep")
    )


def title_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw title of both sources with its cleaned title, match key and keep flag."""
    values = distinct_values(
        [(read_source(spark, root, CATALOG_TITLES), "title"), (read_source(spark, root, RATING_MERGED), "title")]
    )
    return title_cleanup_frame(values)


def certification_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw age certification with its standard code (NR when missing)."""
    values = distinct_values([(read_source(spark, root, CATALOG_TITLES), "age_certification")])
    return values.select("raw", normalize_code("raw").alias("code"))


def duration_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ratings-site duration text read as whole minutes."""
    values = distinct_values(
        [(read_source(spark, root, RATING_MERGED), "duration"), (read_source(spark, root, RATING_MOVIES), "duration")]
    )
    return values.select("raw", duration_minutes("raw").alias("minutes"))


def runtime_digits(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalogue runtime text read as minutes, digits only."""
    values = distinct_values([(read_source(spark, root, CATALOG_TITLES), "runtime")])
    return values.select("raw", digits_to_int("raw").alias("minutes"))


def vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct vote-count text of both sources read as an exact integer."""
    values = distinct_values(
        [
            (read_source(spark, root, CATALOG_TITLES), "imdb_votes"),
            (read_source(spark, root, RATING_MERGED), "votes"),
            (read_source(spark, root, RATING_MOVIES), "votes"),
        ]
    )
    return values.select("raw", vote_count("raw").alias("votes"))


def release_year_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (release_date, year) pair with the resolved release year."""
    pairs = read_source(spark, root, RATING_MERGED).select("release_date", "year").distinct()
    return pairs.select(
        "release_date", "year", year_with_fallback("release_date", "year").alias("releaseYear")
    )


def link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct listing link of the three ratings tables with the title id inside it."""
    values = distinct_values(
        [
            (read_source(spark, root, RATING_MERGED), "movie_link"),
            (read_source(spark, root, RATING_MOVIES), "movie_link"),
            (read_source(spark, root, RATING_DETAILS), "movie_link"),
        ]
    )
    return values.select("raw", title_id("raw").alias("id"))


TYPED_COLUMNS = {
    "release_year": int_text,
    "imdb_score": decimal_text,
    "tmdb_popularity": decimal_text,
    "tmdb_score": decimal_text,
}


def typed_casts_frame(titles: DataFrame, strict: bool = False) -> DataFrame:
    """Numeric catalogue columns as typed values; NULL for text that does not fit.

    With ``strict`` the job fails on the first filled value that does not fit.
    """
    return cast_columns(titles, TYPED_COLUMNS, strict).select("id", *TYPED_COLUMNS)


def typed_casts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue numeric text columns cast to int and double, NULL where the text does not fit."""
    return typed_casts_frame(read_source(spark, root, CATALOG_TITLES))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles with every text column trimmed of spaces and blanks turned into NULL."""
    return blank_to_null_frame(read_source(spark, root, CATALOG_TITLES))
