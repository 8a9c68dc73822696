"""Reference SQL (DuckDB dialect) for the jobs over people and title versions."""

from __future__ import annotations

from tierflow.plans.movies_sql import CLEAN_CREDITS_SQL, SILVER_CATALOG_SQL

_CREDITS = f"(SELECT * FROM ({CLEAN_CREDITS_SQL}) WHERE person_num IS NOT NULL)"

MOVIE_PEOPLE_SQL = f"""
WITH named AS (
  SELECT person_num, name FROM (
    SELECT person_num, name, row_number() OVER (PARTITION BY person_num ORDER BY count(*) DESC, name ASC) AS rn
    FROM {_CREDITS} WHERE name IS NOT NULL GROUP BY person_num, name) WHERE rn = 1)
SELECT c.id AS netflixId, c.person_num AS person_id, upper(c.role) AS role, any_value(n.name) AS name,
       COALESCE(list_sort(list(DISTINCT c.character) FILTER (WHERE c.character IS NOT NULL)), []) AS characters
FROM {_CREDITS} c LEFT JOIN named n ON c.person_num = n.person_num
WHERE c.id IN (SELECT netflixId FROM ({SILVER_CATALOG_SQL}))
GROUP BY c.id, c.person_num, upper(c.role)
"""

SIMILAR_MOVIES_SQL = f"""
WITH p AS (SELECT DISTINCT id, person_num FROM {_CREDITS} WHERE id IN (SELECT netflixId FROM ({SILVER_CATALOG_SQL}))),
n AS (SELECT id, count(*) AS size FROM p GROUP BY id),
s AS (SELECT a.id AS x, b.id AS y, count(*) AS shared FROM p a JOIN p b ON a.person_num = b.person_num AND a.id <> b.id
      GROUP BY a.id, b.id)
SELECT x AS netflixId, CAST(rn AS INTEGER) AS rank, y AS similar_id, shared AS shared_people, similarity FROM (
  SELECT x, y, shared, similarity, row_number() OVER (PARTITION BY x ORDER BY similarity DESC, y ASC) AS rn
  FROM (SELECT x, y, shared, shared / (nx.size + ny.size - shared) AS similarity
        FROM s JOIN n nx ON nx.id = x JOIN n ny ON ny.id = y)) WHERE rn <= 10
"""

_VERSION = """title, type, description, release_year, age_certification, runtime, genres, production_countries, seasons,
  imdb_id, imdb_score, imdb_votes, tmdb_popularity, tmdb_score"""
_NULLS_LOW = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _VERSION.split(","))

CATALOG_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, landed_at ORDER BY {_NULLS_LOW}) AS rn FROM catalog_titles)
  WHERE rn = 1),
changed AS (
  SELECT * FROM (SELECT *, ({_VERSION}) AS now, lag(({_VERSION})) OVER w AS before, row_number() OVER w AS place
                 FROM delivered WINDOW w AS (PARTITION BY id ORDER BY landed_at))
  WHERE place = 1 OR now IS DISTINCT FROM before)
SELECT id, {_VERSION}, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
FROM changed
"""
