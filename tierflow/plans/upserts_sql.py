"""Reference SQL (DuckDB dialect) for the keyed merges: the final tables equal one global pick."""

from __future__ import annotations

from tierflow.plans.movies_sql import SILVER_RATINGS_SQL

_TITLE_COLUMNS = (
    "title", "type", "description", "release_year", "age_certification", "runtime", "genres",
    "production_countries", "seasons", "imdb_id", "imdb_score", "imdb_votes", "tmdb_popularity", "tmdb_score",
)

CATALOG_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY landed_at DESC NULLS LAST, {", ".join(f'"{c}" DESC NULLS LAST' for c in _TITLE_COLUMNS)}
  ) AS rn FROM catalog_titles
) WHERE rn = 1
"""

SILVER_RATINGS_INCREMENTAL_SQL = SILVER_RATINGS_SQL
