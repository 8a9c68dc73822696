"""Reference SQL (DuckDB dialect) for the audit jobs."""

from __future__ import annotations

from tierflow.plans.movies_sql import (
    CATALOG_ORDER_SQL,
    PAIRED_SQL,
    SILVER_CATALOG_SQL,
    SILVER_RATINGS_SQL,
    TYPED_CATALOG_MOVIES_SQL,
    decimal_sql,
    digits_sql,
    duration_sql,
    int_text_sql,
    long_date_year_sql,
    strip_rank_sql,
    blank_sql,
    votes_sql,
)

ID_FALLBACK_MISSES_SQL = f"""
SELECT c.netflixId, c.titleNorm, c.releaseYear, c.imdbId, r.imdbId AS ratings_imdb_id
FROM ({SILVER_CATALOG_SQL}) c JOIN ({SILVER_RATINGS_SQL}) r ON c.titleNorm = r.titleNorm AND c.releaseYear = r.releaseYear
WHERE c.imdbId IS NOT NULL AND c.imdbId NOT IN (SELECT imdbId FROM ({SILVER_RATINGS_SQL}) WHERE imdbId IS NOT NULL)
"""

MATCH_CASE_CENSUS_SQL = f"""
WITH p AS ({PAIRED_SQL}),
c AS (SELECT
  count(*) FILTER (WHERE arm = 'id') AS id_match,
  count(*) FILTER (WHERE arm = 'key') AS title_year_match,
  count(*) FILTER (WHERE arm IS NULL) AS unmatched,
  (SELECT count(*) FROM ({ID_FALLBACK_MISSES_SQL})) AS id_miss_title_hit,
  count(*) - (SELECT count(*) FROM ({SILVER_CATALOG_SQL})) AS fan_out_extra,
  count(*) FILTER (WHERE arm IS NOT NULL AND r_imdbId IS NULL) AS flagged_false,
  count(*) FILTER (WHERE arm IS NOT NULL AND r_imdbId = '') AS empty_id_match
FROM p)
SELECT match_case, CAST(row_count AS BIGINT) AS row_count FROM c
UNPIVOT (row_count FOR match_case IN (id_match, title_year_match, unmatched, id_miss_title_hit, fan_out_extra,
                                      flagged_false, empty_id_match))
"""

PIPELINE_FUNNEL_SQL = f"""
SELECT 1 AS step, 'raw_rows' AS stage, count(*) AS rows FROM catalog_titles
UNION ALL SELECT 2, 'movies', count(*) FROM catalog_titles WHERE upper({blank_sql('type')}) = 'MOVIE'
UNION ALL SELECT 3, 'usable_titles', count(*) FROM ({TYPED_CATALOG_MOVIES_SQL})
UNION ALL SELECT 4, 'deduplicated', count(*) FROM ({SILVER_CATALOG_SQL})
UNION ALL SELECT 5, 'unified', count(*) FROM ({PAIRED_SQL})
"""

ID_FAN_OUT_SQL = f"""
SELECT imdbId, count(*) AS row_count,
       list_sort(list(DISTINCT titleNorm || '|' || COALESCE(CAST(releaseYear AS VARCHAR), ''))) AS title_years
FROM ({SILVER_RATINGS_SQL}) WHERE imdbId IS NOT NULL AND imdbId <> '' GROUP BY imdbId HAVING count(*) >= 2
"""

SCORE_DISAGREEMENT_SQL = f"""
SELECT netflixId, r_imdbId AS imdbId, imdbScore AS catalog_score, r_imdbRating AS site_rating,
       r_imdbRating - imdbScore AS diff
FROM ({PAIRED_SQL}) WHERE imdbScore IS NOT NULL AND r_imdbRating IS NOT NULL AND abs(r_imdbRating::DECIMAL(20,9) - imdbScore::DECIMAL(20,9)) >= 1
"""

UNMATCHED_RATINGS_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), c AS ({SILVER_CATALOG_SQL}),
flagged AS (
  SELECT r.fileYear,
         EXISTS (SELECT 1 FROM c WHERE (c.imdbId IS NOT NULL AND c.imdbId = r.imdbId)
                 OR (c.imdbId IS NULL AND c.titleNorm = r.titleNorm AND c.releaseYear = r.releaseYear)) AS hit
  FROM r)
SELECT fileYear, count(*) AS ratings_rows, count(*) FILTER (WHERE hit) AS paired, count(*) FILTER (WHERE NOT hit) AS unpaired
FROM flagged GROUP BY fileYear
"""

DEDUP_LOSERS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY titleNorm, releaseYear ORDER BY {CATALOG_ORDER_SQL}) AS rn
           FROM ({TYPED_CATALOG_MOVIES_SQL}))
SELECT l.netflixId AS loser_id, w.netflixId AS winner_id, l.titleNorm, l.releaseYear,
       l.imdbScore AS loser_score, w.imdbScore AS winner_score
FROM r l JOIN r w ON l.titleNorm = w.titleNorm AND l.releaseYear IS NOT DISTINCT FROM w.releaseYear AND w.rn = 1
WHERE l.rn > 1
"""

QUARANTINE_REJECTS_SQL = f"""
SELECT id, reason, raw_title, raw_type, landed_at FROM (
  SELECT id, title AS raw_title, type AS raw_type, landed_at,
         CASE WHEN upper(trim(type, ' ')) IS NULL OR upper(trim(type, ' ')) <> 'MOVIE' THEN 'not_movie'
              WHEN COALESCE(trim({strip_rank_sql(blank_sql('title'))}, ' ') NOT IN ('', '[]'), false) = false
              THEN 'junk_title' END AS reason
  FROM catalog_titles
) WHERE reason IS NOT NULL
"""

_RAW_COLUMNS = {
    "catalog_titles": ["id", "title", "type", "description", "release_year", "age_certification", "runtime", "genres",
                       "production_countries", "seasons", "imdb_id", "imdb_score", "imdb_votes", "tmdb_popularity",
                       "tmdb_score", "landed_at"],
    "catalog_credits": ["person_id", "id", "name", "character", "role"],
    "rating_merged": ["file_year", "title", "year", "duration", "mpa", "rating", "votes", "meta_score", "description",
                      "movie_link", "directors", "budget", "gross_worldwide", "release_date", "countries", "languages",
                      "landed_at"],
    "rating_movies": ["file_year", "title", "year", "duration", "mpa", "rating", "votes", "movie_link", "landed_at"],
    "rating_details": ["file_year", "movie_link", "title", "budget", "opening_weekend_gross", "gross_worldwide",
                       "gross_us_canada", "release_date", "countries", "filming_locations", "production_companies",
                       "awards_content", "landed_at"],
}
_NOT_TEXT = {"file_year", "landed_at"}

DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in _RAW_COLUMNS
)


def _profile(t: str, c: str) -> str:
    q = f'"{c}"'
    blanks = "0" if c in _NOT_TEXT else f"count(*) FILTER (WHERE trim({q}, ' ') = '')"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {q} IS NULL) AS nulls,"
        f" CAST({blanks} AS BIGINT) AS blanks, count(DISTINCT {q}) AS distinct_values FROM {t}"
    )


NULL_PROFILE_SQL = " UNION ALL ".join(_profile(t, c) for t, cols in _RAW_COLUMNS.items() for c in cols)

LATE_ARRIVAL_REPORT_SQL = """
SELECT m.file_year, count(*) AS rows, f.first_landed,
       count(*) FILTER (WHERE epoch_us(m.landed_at) - epoch_us(f.first_landed) > 172800000000) AS late_rows,
       CAST(floor((max(epoch_us(m.landed_at)) - epoch_us(f.first_landed)) / 86400000000) AS INTEGER) AS max_delay_days
FROM rating_merged m JOIN (SELECT file_year, min(landed_at) AS first_landed FROM rating_merged GROUP BY file_year) f
  ON m.file_year = f.file_year
GROUP BY m.file_year, f.first_landed
"""

RESENT_VERSIONS_SQL = """
SELECT id, count(*) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT imdb_score) + max(CASE WHEN imdb_score IS NULL THEN 1 ELSE 0 END) >= 2 AS score_changed
FROM (SELECT DISTINCT * FROM catalog_titles) GROUP BY id HAVING count(*) >= 2
"""

FOLDER_YEAR_MISMATCH_SQL = f"""
SELECT file_year, releaseYear, count(*) AS rows FROM (
  SELECT file_year, COALESCE({long_date_year_sql('release_date')}, {int_text_sql("trim(year, ' ')")}) AS releaseYear
  FROM rating_merged
) WHERE releaseYear IS NULL OR releaseYear <> file_year GROUP BY file_year, releaseYear
"""

_CHECKS = [
    ("catalog_titles", "release_year", lambda x: f"{int_text_sql(f'trim({x}, chr(32))')} IS NULL"),
    ("catalog_titles", "runtime", lambda x: f"{digits_sql(f'trim({x}, chr(32))')} IS NULL"),
    ("catalog_titles", "imdb_score", lambda x: f"{decimal_sql(f'trim({x}, chr(32))')} IS NULL"),
    ("catalog_titles", "imdb_votes", lambda x: f"{votes_sql(x)} IS NULL"),
    ("rating_merged", "year", lambda x: f"{int_text_sql(f'trim({x}, chr(32))')} IS NULL"),
    ("rating_merged", "duration", lambda x: f"{duration_sql(x)} IS NULL"),
    ("rating_merged", "rating", lambda x: f"{decimal_sql(f'trim({x}, chr(32))')} IS NULL"),
    ("rating_merged", "votes", lambda x: f"{votes_sql(x)} IS NULL"),
    ("rating_merged", "movie_link", lambda x: f"regexp_extract({x}, 'tt[0-9]+', 0) = ''"),
]


def _check(t: str, c: str, failed) -> str:
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw,"
        f" ({c} IS NOT NULL AND trim({c}, ' ') <> '') AS filled,"
        f" ({c} IS NOT NULL AND trim({c}, ' ') <> '' AND {failed(c)}) AS failed FROM {t}"
    )


PARSE_FAILURE_AUDIT_SQL = f"""
WITH v AS ({' UNION ALL '.join(_check(t, c, f) for t, c, f in _CHECKS)}),
tot AS (SELECT table_name, column_name, count(*) FILTER (WHERE filled) AS filled, count(*) FILTER (WHERE failed) AS failed
        FROM v GROUP BY table_name, column_name),
fv AS (SELECT table_name, column_name, raw, count(*) AS n FROM v WHERE failed GROUP BY table_name, column_name, raw),
top AS (SELECT table_name, column_name, list(raw ORDER BY n DESC, raw ASC) AS vals FROM fv GROUP BY table_name, column_name)
SELECT tot.table_name, tot.column_name, tot.filled, tot.failed,
       COALESCE(list_slice(top.vals, 1, 5), CAST([] AS VARCHAR[])) AS top_failures
FROM tot LEFT JOIN top ON tot.table_name = top.table_name AND tot.column_name = top.column_name
"""
