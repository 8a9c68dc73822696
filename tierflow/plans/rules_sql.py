"""Reference SQL (DuckDB dialect) for the rule jobs over distinct raw values."""

from __future__ import annotations

from tierflow.plans.movies_sql import (
    blank_sql,
    certification_sql,
    decimal_sql,
    digits_sql,
    duration_sql,
    int_text_sql,
    long_date_year_sql,
    strip_rank_sql,
    votes_sql,
)

TITLE_CLEANUP_SQL = f"""
SELECT raw, title, lower(title) AS title_norm, COALESCE(trim(title, ' ') NOT IN ('', '[]'), false) AS keep
FROM (
  SELECT raw, {strip_rank_sql(blank_sql('raw'))} AS title
  FROM (SELECT title AS raw FROM catalog_titles UNION SELECT title FROM rating_merged)
)
"""

CERTIFICATION_CODES_SQL = f"""
SELECT raw, {certification_sql('raw')} AS code FROM (SELECT DISTINCT age_certification AS raw FROM catalog_titles)
"""

DURATION_MINUTES_SQL = f"""
SELECT raw, {duration_sql('raw')} AS minutes
FROM (SELECT duration AS raw FROM rating_merged UNION SELECT duration FROM rating_movies)
"""

RUNTIME_DIGITS_SQL = f"""
SELECT raw, {digits_sql("trim(raw, ' ')")} AS minutes FROM (SELECT DISTINCT runtime AS raw FROM catalog_titles)
"""

VOTE_COUNTS_SQL = f"""
SELECT raw, {votes_sql('raw')} AS votes
FROM (SELECT imdb_votes AS raw FROM catalog_titles UNION SELECT votes FROM rating_merged UNION SELECT votes FROM rating_movies)
"""

RELEASE_YEAR_RESOLVE_SQL = f"""
SELECT release_date, year, COALESCE({long_date_year_sql('release_date')}, {int_text_sql("trim(year, ' ')")}) AS releaseYear
FROM (SELECT DISTINCT release_date, year FROM rating_merged)
"""

LINK_IDS_SQL = """
SELECT raw, regexp_extract(raw, 'tt[0-9]+', 0) AS id
FROM (SELECT movie_link AS raw FROM rating_merged UNION SELECT movie_link FROM rating_movies
      UNION SELECT movie_link FROM rating_details)
"""

TYPED_CASTS_SQL = f"""
SELECT id, {int_text_sql("trim(release_year, ' ')")} AS release_year, {decimal_sql("trim(imdb_score, ' ')")} AS imdb_score,
       {decimal_sql("trim(tmdb_popularity, ' ')")} AS tmdb_popularity, {decimal_sql("trim(tmdb_score, ' ')")} AS tmdb_score
FROM catalog_titles
"""

BLANK_TO_NULL_SQL = f"""
SELECT {blank_sql('id')} AS id, {blank_sql('title')} AS title, {blank_sql('type')} AS type,
       {blank_sql('description')} AS description, {blank_sql('release_year')} AS release_year,
       {blank_sql('age_certification')} AS age_certification, {blank_sql('runtime')} AS runtime,
       {blank_sql('genres')} AS genres, {blank_sql('production_countries')} AS production_countries,
       {blank_sql('seasons')} AS seasons, {blank_sql('imdb_id')} AS imdb_id, {blank_sql('imdb_score')} AS imdb_score,
       {blank_sql('imdb_votes')} AS imdb_votes, {blank_sql('tmdb_popularity')} AS tmdb_popularity,
       {blank_sql('tmdb_score')} AS tmdb_score, landed_at
FROM catalog_titles
"""
