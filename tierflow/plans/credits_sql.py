"""Reference SQL (DuckDB dialect) for the credits jobs."""

from __future__ import annotations

from tierflow.plans.movies_sql import CLEAN_CREDITS_SQL, DIRECTOR_LOOKUP_SQL, bigint_text_sql

CAST_SIZES_SQL = f"""
SELECT id, count(*) AS credit_rows, count(DISTINCT person_id) AS people,
       count(DISTINCT CASE WHEN upper(role) = 'ACTOR' THEN person_id END) AS actors,
       count(DISTINCT CASE WHEN upper(role) = 'DIRECTOR' THEN person_id END) AS directors
FROM ({CLEAN_CREDITS_SQL}) GROUP BY id
"""

MOST_CREDITED_PEOPLE_SQL = f"""
WITH c AS (SELECT person_num AS person, id, name FROM ({CLEAN_CREDITS_SQL}) WHERE person_num IS NOT NULL),
t AS (SELECT person, count(DISTINCT id) AS titles FROM c GROUP BY person),
n AS (SELECT person, name FROM (
        SELECT person, name, row_number() OVER (PARTITION BY person ORDER BY count(*) DESC, name ASC) AS rn
        FROM c WHERE name IS NOT NULL GROUP BY person, name) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY titles DESC, t.person ASC) AS INTEGER) AS rank, t.person AS person_id,
       n.name, titles
FROM t LEFT JOIN n ON t.person = n.person
ORDER BY titles DESC, t.person ASC LIMIT 100
"""

PERSON_NAME_VARIANTS_SQL = f"""
SELECT person AS person_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(*) AS credit_rows
FROM (SELECT {bigint_text_sql("trim(person_id, ' ')")} AS person, name FROM catalog_credits)
WHERE person IS NOT NULL GROUP BY person HAVING count(DISTINCT name) >= 2
"""

ORPHAN_CREDITS_SQL = """
SELECT trim(id, ' ') AS id, count(*) AS credit_rows,
       count(*) FILTER (WHERE upper(trim(role, ' ')) = 'DIRECTOR') AS directors
FROM catalog_credits WHERE trim(id, ' ') NOT IN (SELECT trim(id, ' ') FROM catalog_titles)
GROUP BY trim(id, ' ')
"""

DIRECTOR_PER_TITLE_SQL = f"""
SELECT t.id, d.director_person_id, d.director
FROM (SELECT DISTINCT trim(id, ' ') AS id FROM catalog_titles) t LEFT JOIN ({DIRECTOR_LOOKUP_SQL}) d ON t.id = d.id
"""
