"""Reference SQL (DuckDB dialect) for the word index and the directors of listings."""

from __future__ import annotations

from tierflow.plans.movies_sql import SILVER_CATALOG_SQL

_WORDS = "unnest(regexp_extract_all({}, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))"

MOVIE_WORD_INDEX_SQL = f"""
WITH movies AS ({SILVER_CATALOG_SQL}),
words AS (SELECT netflixId, lower({_WORDS.format('title')}) AS word, 1 AS t, 0 AS d FROM movies
          UNION ALL SELECT netflixId, lower({_WORDS.format('description')}), 0, 1 FROM movies)
SELECT word, netflixId, CAST(sum(t) AS BIGINT) AS in_title, CAST(sum(d) AS BIGINT) AS in_description,
       count(*) OVER (PARTITION BY word) AS movies
FROM words GROUP BY word, netflixId
"""

LISTING_DIRECTORS_SQL = """
WITH listed AS (
    SELECT DISTINCT imdbId, lower(trim(item[2:-2])) AS director FROM (
        SELECT regexp_extract(movie_link, 'tt[0-9]+', 0) AS imdbId, unnest(regexp_extract_all(directors, '''[^'']*''|"[^"]*"')) AS item
        FROM rating_merged WHERE file_year BETWEEN 2010 AND 2025)
    WHERE imdbId <> '' AND trim(item[2:-2]) <> ''),
people AS (
    SELECT TRY_CAST(trim(person_id, ' ') AS BIGINT) AS person, trim(id, ' ') AS id, lower(nullif(trim(name, ' '), '')) AS name, upper(trim(role, ' ')) = 'DIRECTOR' AS directs
    FROM catalog_credits WHERE regexp_full_match(trim(person_id, ' '), '[+-]?[0-9]+')),
names AS (SELECT DISTINCT person, name FROM people WHERE name IS NOT NULL AND person IN (SELECT person FROM people WHERE directs)),
films AS (SELECT DISTINCT p.person, trim(t.imdb_id, ' ') AS imdbId FROM people p JOIN catalog_titles t ON trim(t.id, ' ') = p.id WHERE directs),
by_film AS (SELECT imdbId, name, min(person) AS person FROM films JOIN names USING (person) GROUP BY ALL),
by_name AS (SELECT name, min(person) AS person, count(*) AS people FROM names GROUP BY ALL)
SELECT l.imdbId, l.director, CASE WHEN f.person IS NOT NULL THEN f.person WHEN n.people = 1 THEN n.person END AS person_id,
       CASE WHEN f.person IS NOT NULL THEN 'film' WHEN n.people = 1 THEN 'name' WHEN n.people > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM listed l LEFT JOIN by_film f ON f.imdbId = l.imdbId AND f.name = l.director LEFT JOIN by_name n ON n.name = l.director
"""
