"""Reference SQL (DuckDB dialect) for the movie pipeline and its reports.

Each constant states, over the raw tables registered as views under their
own names, what the matching Spark job returns. Tests run both and compare
the rows. The SQL is written independently of the DataFrame code: it uses a
plain OR join for the id-else-title match and integer arithmetic for the
half-up rounded means.
"""

from __future__ import annotations

# ASCII whitespace class and the parsing patterns, as RE2 patterns.
_WS = r"[ \t\n\x0B\f\r]"
_INT = r"^[+-]?[0-9]+$"
_DIGITS = r"^[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_VOTES = r"^([0-9]+)(\.([0-9]+))?([KkMm]?)$"
_DUR = r"^([0-9]+)(m|h(" + _WS + r"*([0-9]+)m)?)?$"
_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def _blank(col: str) -> str:
    return f"NULLIF(trim({col}, ' '), '')"


def _int_text(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_INT}') THEN TRY_CAST({x} AS INTEGER) END"


def _bigint_text(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_INT}') THEN TRY_CAST({x} AS BIGINT) END"


def _digits(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_DIGITS}') THEN TRY_CAST({x} AS INTEGER) END"


def _decimal(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_DEC}') THEN TRY_CAST({x} AS DOUBLE) END"


def _votes(x: str) -> str:
    v = f"replace(trim({x}, ' '), ',', '')"
    suffix = f"upper(regexp_extract({v}, '{_VOTES}', 4))"
    frac = f"rpad(regexp_extract({v}, '{_VOTES}', 3), 6, '0')"
    whole = f"TRY_CAST(regexp_extract({v}, '{_VOTES}', 1) AS HUGEINT)"
    return (
        f"CASE WHEN regexp_matches({v}, '{_VOTES}') THEN TRY_CAST("
        f"{whole} * (CASE {suffix} WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)"
        f" + (CASE {suffix} WHEN 'K' THEN CAST(substr({frac}, 1, 3) AS HUGEINT)"
        f" WHEN 'M' THEN CAST(substr({frac}, 1, 6) AS HUGEINT) ELSE 0 END) AS BIGINT) END"
    )


def _duration(x: str) -> str:
    t = f"trim({x}, ' ')"
    first = f"TRY_CAST(regexp_extract({t}, '{_DUR}', 1) AS HUGEINT)"
    unit = f"regexp_extract({t}, '{_DUR}', 2)"
    extra = f"regexp_extract({t}, '{_DUR}', 4)"
    return (
        f"CASE WHEN regexp_matches({t}, '{_DUR}') THEN TRY_CAST("
        f"CASE WHEN starts_with({unit}, 'h') THEN {first} * 60 + COALESCE(TRY_CAST(NULLIF({extra}, '') AS HUGEINT), 0)"
        f" ELSE {first} END AS INTEGER) END"
    )


def _long_date_year(x: str) -> str:
    t = f"trim({x}, ' ')"
    month = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{_DATE}', 1)))"
    iso = (
        f"regexp_extract({t}, '{_DATE}', 3) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0')"
        f" || '-' || lpad(regexp_extract({t}, '{_DATE}', 2), 2, '0')"
    )
    return (
        f"CASE WHEN regexp_matches({t}, '{_DATE}') AND {month} IS NOT NULL AND TRY_CAST({iso} AS DATE) IS NOT NULL"
        f" THEN CAST(regexp_extract({t}, '{_DATE}', 3) AS INTEGER) END"
    )


def _strip_rank(x: str) -> str:
    return f"trim(regexp_replace({x}, '^{_WS}*[0-9]+\\.{_WS}*', ''), ' ')"


def _cert(x: str) -> str:
    s = f"replace(regexp_replace(upper({x}), '{_WS}+', '', 'g'), '_', '-')"
    return (
        f"CASE WHEN {x} IS NULL OR {s} = '' THEN 'NR' WHEN {s} = 'PG13' THEN 'PG-13'"
        f" WHEN {s} = 'TVMA' THEN 'TV-MA' WHEN {s} = 'NC17' THEN 'NC-17' ELSE {s} END"
    )


blank_sql = _blank
int_text_sql = _int_text
bigint_text_sql = _bigint_text
digits_sql = _digits
decimal_sql = _decimal
votes_sql = _votes
duration_sql = _duration
long_date_year_sql = _long_date_year
strip_rank_sql = _strip_rank
certification_sql = _cert


def rounded_mean_sql(x: str) -> str:
    """Exact mean of the non-NULL values rounded half up to two places, as DOUBLE (values at nine decimals)."""
    s = f"sum(CAST(round({x} * 1000000000) AS HUGEINT))"
    n = f"count({x})"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST((2 * {s} + {n} * 10000000) // (2 * {n} * 10000000) AS DOUBLE) / 100 END"


CLEAN_CREDITS_SQL = f"""
SELECT {_blank('person_id')} AS person_id, {_blank('id')} AS id, {_blank('name')} AS name,
       {_blank('"character"')} AS "character", {_blank('role')} AS role,
       {_bigint_text(_blank('person_id'))} AS person_num
FROM catalog_credits
"""

DIRECTOR_LOOKUP_SQL = f"""
SELECT id, person_num AS director_person_id, name AS director FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY person_num ASC NULLS LAST, name ASC NULLS LAST,
                                person_id ASC NULLS LAST) AS rn
  FROM ({CLEAN_CREDITS_SQL}) WHERE upper(role) = 'DIRECTOR'
) WHERE rn = 1
"""

TYPED_CATALOG_MOVIES_SQL = f"""
SELECT id AS netflixId, title, lower(title) AS titleNorm, type AS showType, description,
       {_int_text('release_year')} AS releaseYear, {_cert('age_certification')} AS ageCertification,
       {_digits('runtime')} AS runtimeMinutes, genres, production_countries AS productionCountries,
       imdb_id AS imdbId, {_decimal('imdb_score')} AS imdbScore, {_votes('imdb_votes')} AS imdbVotes,
       {_decimal('tmdb_popularity')} AS tmdbPopularity, {_decimal('tmdb_score')} AS tmdbScore, landed_at
FROM (
  SELECT {_blank('id')} AS id, {_strip_rank(_blank('title'))} AS title, {_blank('type')} AS type,
         {_blank('description')} AS description, {_blank('release_year')} AS release_year,
         {_blank('age_certification')} AS age_certification, {_blank('runtime')} AS runtime,
         {_blank('genres')} AS genres, {_blank('production_countries')} AS production_countries,
         {_blank('imdb_id')} AS imdb_id, {_blank('imdb_score')} AS imdb_score, {_blank('imdb_votes')} AS imdb_votes,
         {_blank('tmdb_popularity')} AS tmdb_popularity, {_blank('tmdb_score')} AS tmdb_score, landed_at
  FROM catalog_titles WHERE upper({_blank('type')}) = 'MOVIE'
) WHERE trim(title, ' ') NOT IN ('', '[]')
"""

CATALOG_ORDER_SQL = """imdbScore DESC NULLS LAST, imdbVotes DESC NULLS LAST, netflixId ASC NULLS LAST, landed_at DESC NULLS LAST,
             title ASC NULLS LAST, titleNorm ASC NULLS LAST, showType ASC NULLS LAST,
             releaseYear ASC NULLS LAST, ageCertification ASC NULLS LAST, runtimeMinutes ASC NULLS LAST,
             genres ASC NULLS LAST, productionCountries ASC NULLS LAST, imdbId ASC NULLS LAST,
             tmdbPopularity ASC NULLS LAST, tmdbScore ASC NULLS LAST, description ASC NULLS LAST"""

SILVER_CATALOG_SQL = f"""
SELECT netflixId, title, titleNorm, showType, description, releaseYear, ageCertification, runtimeMinutes,
       genres, productionCountries, imdbId, imdbScore, imdbVotes, tmdbPopularity, tmdbScore, director
FROM (
  SELECT m.*, d.director, row_number() OVER (
    PARTITION BY titleNorm, releaseYear
    ORDER BY {CATALOG_ORDER_SQL}) AS rn
  FROM ({TYPED_CATALOG_MOVIES_SQL}) m LEFT JOIN ({DIRECTOR_LOOKUP_SQL}) d ON m.netflixId = d.id
) WHERE rn = 1
"""

TYPED_RATING_LISTINGS_SQL = f"""
SELECT title, lower(title) AS titleNorm,
       COALESCE({_long_date_year('release_date')}, {_int_text('year')}) AS releaseYear,
       {_duration('duration')} AS runtimeMinutes, {_decimal('rating')} AS imdbRating, {_votes('votes')} AS imdbVotes,
       regexp_extract(movie_link, 'tt[0-9]+', 0) AS imdbId, CAST(file_year AS INTEGER) AS fileYear
FROM (
  SELECT file_year, {_strip_rank(_blank('title'))} AS title, {_blank('year')} AS year, {_blank('duration')} AS duration,
         {_blank('rating')} AS rating, {_blank('votes')} AS votes, {_blank('movie_link')} AS movie_link,
         {_blank('release_date')} AS release_date
  FROM rating_merged WHERE file_year BETWEEN 2010 AND 2025
) WHERE trim(title, ' ') NOT IN ('', '[]')
"""

SILVER_RATINGS_SQL = f"""
SELECT title, titleNorm, releaseYear, runtimeMinutes, imdbRating, imdbVotes, imdbId, fileYear FROM (
  SELECT *, row_number() OVER (
    PARTITION BY titleNorm, releaseYear
    ORDER BY imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST, imdbId ASC NULLS LAST, fileYear ASC NULLS LAST,
             title ASC NULLS LAST, runtimeMinutes ASC NULLS LAST) AS rn
  FROM ({TYPED_RATING_LISTINGS_SQL})
) WHERE rn = 1
"""

PAIRED_SQL = f"""
SELECT c.*, r.title AS r_title, r.titleNorm AS r_titleNorm, r.releaseYear AS r_releaseYear,
       r.runtimeMinutes AS r_runtimeMinutes, r.imdbRating AS r_imdbRating, r.imdbVotes AS r_imdbVotes,
       r.imdbId AS r_imdbId, r.fileYear AS r_fileYear,
       CASE WHEN r.titleNorm IS NULL THEN NULL WHEN c.imdbId IS NOT NULL THEN 'id' ELSE 'key' END AS arm
FROM ({SILVER_CATALOG_SQL}) c LEFT JOIN ({SILVER_RATINGS_SQL}) r
  ON (c.imdbId IS NOT NULL AND c.imdbId = r.imdbId)
  OR (c.imdbId IS NULL AND c.titleNorm = r.titleNorm AND c.releaseYear = r.releaseYear)
"""

SILVER_UNIFIED_SQL = f"""
SELECT netflixId, title, releaseYear, runtimeMinutes, ageCertification, director, genres, productionCountries,
       showType, imdbId, COALESCE(r_imdbRating, imdbScore) AS imdbRating, COALESCE(r_imdbVotes, imdbVotes) AS imdbVotes,
       tmdbPopularity, tmdbScore, r_imdbId IS NOT NULL AS hasImdbMatch
FROM ({PAIRED_SQL}) WHERE trim(title, ' ') NOT IN ('', '[]')
"""

GOLD_SQL = f"""
SELECT *, CAST(releaseYear - releaseYear % 10 AS INTEGER) AS decade,
       CASE WHEN runtimeMinutes IS NULL THEN 'Unknown' WHEN runtimeMinutes < 60 THEN 'Under 1h'
            WHEN runtimeMinutes < 90 THEN '60–89 min' WHEN runtimeMinutes < 120 THEN '90–119 min'
            ELSE '120+ min' END AS runtimeBucket
FROM ({SILVER_UNIFIED_SQL})
"""

TITLES_PER_YEAR_SQL = f"""
SELECT releaseYear, count(*) AS titleCount FROM ({GOLD_SQL}) GROUP BY releaseYear ORDER BY releaseYear ASC NULLS FIRST
"""

TOP_DIRECTORS_SQL = f"""
SELECT director, count(*) AS titleCount, {rounded_mean_sql('imdbRating')} AS avgImdbRating
FROM ({GOLD_SQL}) WHERE director IS NOT NULL GROUP BY director
ORDER BY titleCount DESC, avgImdbRating DESC NULLS LAST, director ASC LIMIT 20
"""

CERTIFICATION_FREQUENCIES_SQL = f"""
SELECT ageCertification, count(*) AS titleCount FROM ({GOLD_SQL}) GROUP BY ageCertification
ORDER BY titleCount DESC, ageCertification ASC
"""

DIRECTOR_DECADE_PROFILE_SQL = f"""
SELECT director, decade, count(*) AS titleCount, count(imdbRating) AS ratedCount,
       {rounded_mean_sql('imdbRating')} AS avgImdbRating
FROM ({GOLD_SQL}) WHERE director IS NOT NULL GROUP BY director, decade
"""

CERTIFICATION_BY_DECADE_SQL = f"""
SELECT decade, ageCertification, titleCount, titleCount / sum(titleCount) OVER (PARTITION BY decade) AS share
FROM (SELECT decade, ageCertification, count(*) AS titleCount FROM ({GOLD_SQL}) GROUP BY decade, ageCertification)
"""

RUNTIME_BUCKET_BY_DECADE_SQL = f"""
SELECT decade, runtimeBucket, titleCount, titleCount / sum(titleCount) OVER (PARTITION BY decade) AS share
FROM (SELECT decade, runtimeBucket, count(*) AS titleCount FROM ({GOLD_SQL}) GROUP BY decade, runtimeBucket)
"""

YEARLY_RATING_TREND_SQL = f"""
SELECT releaseYear, count(*) AS rows, count(*) FILTER (WHERE hasImdbMatch) AS matched, count(imdbRating) AS rated,
       {rounded_mean_sql('imdbRating')} AS avgImdbRating, CAST(COALESCE(sum(imdbVotes), 0) AS BIGINT) AS totalVotes
FROM ({GOLD_SQL}) GROUP BY releaseYear
"""

GENRE_TITLE_COUNTS_SQL = f"""
SELECT genre, count(*) AS movies, {rounded_mean_sql('imdbScore')} AS avgImdbScore FROM (
  SELECT imdbScore, unnest(list_distinct(list_filter(
      list_transform(regexp_extract_all(genres, '''([^'']*)''', 1), lambda x: lower(trim(x, ' '))), lambda x: x <> ''))) AS genre
  FROM ({SILVER_CATALOG_SQL})
) GROUP BY genre
"""

COUNTRY_TITLE_COUNTS_SQL = f"""
SELECT country, count(*) AS movies, min(releaseYear) AS first_year, max(releaseYear) AS last_year FROM (
  SELECT releaseYear, unnest(list_distinct(list_filter(
      list_transform(regexp_extract_all(productionCountries, '''([^'']*)''', 1), lambda x: upper(trim(x, ' '))),
      lambda x: x <> ''))) AS country
  FROM ({SILVER_CATALOG_SQL})
) GROUP BY country
"""
