"""Reference SQL (DuckDB dialect) for the jobs over the details family."""

from __future__ import annotations

from tierflow.plans.movies_sql import (
    GOLD_SQL,
    blank_sql,
    decimal_sql,
    duration_sql,
    int_text_sql,
    long_date_year_sql,
    strip_rank_sql,
    votes_sql,
)

_SPACE = r"[\s\x0B\p{Z}\x{85}]*"
_MONEY = rf"^{_SPACE}([A-Za-z]{{0,3}}\p{{Sc}}?){_SPACE}([0-9][0-9,]*){_SPACE}(?:(?i)\(estimated\))?{_SPACE}$"


def _amount(x: str) -> str:
    return f"TRY_CAST(replace(regexp_extract({x}, '{_MONEY}', 2), ',', '') AS BIGINT)"


def _currency(x: str) -> str:
    return f"CASE WHEN {_amount(x)} IS NOT NULL THEN nullif(regexp_extract({x}, '{_MONEY}', 1), '') END"


MONEY_AMOUNTS_SQL = f"""
SELECT file_year, movie_link, title,
       {_amount('budget')} AS budget_amount, {_currency('budget')} AS budget_currency,
       {_amount('opening_weekend_gross')} AS opening_weekend_gross_amount,
       {_currency('opening_weekend_gross')} AS opening_weekend_gross_currency,
       {_amount('gross_worldwide')} AS gross_worldwide_amount, {_currency('gross_worldwide')} AS gross_worldwide_currency,
       {_amount('gross_us_canada')} AS gross_us_canada_amount, {_currency('gross_us_canada')} AS gross_us_canada_currency
FROM rating_details
"""

_LINKED = "file_year BETWEEN 2010 AND 2025 AND regexp_extract(movie_link, 'tt[0-9]+', 0) <> ''"
_TITLE = strip_rank_sql(blank_sql("title"))


def _pick(x: str) -> str:
    return f"first({x} ORDER BY file_year DESC, landed_at DESC, {x} ASC) FILTER (WHERE {_amount(x)} IS NOT NULL)"


DETAILS_ENRICHMENT_SQL = f"""
SELECT g.*, {_amount('d.budget')} AS budgetAmount, {_currency('d.budget')} AS budgetCurrency,
       {_amount('d.gross')} AS grossWorldwideAmount, {_currency('d.gross')} AS grossWorldwideCurrency
FROM ({GOLD_SQL}) g LEFT JOIN (
  SELECT regexp_extract(movie_link, 'tt[0-9]+', 0) AS link, lower({_TITLE}) AS t, {long_date_year_sql('release_date')} AS y,
         {_pick('budget')} AS budget, {_pick('gross_worldwide')} AS gross
  FROM rating_details WHERE {_LINKED} AND trim({_TITLE}, ' ') NOT IN ('', '[]') GROUP BY ALL
) d ON g.imdbId = d.link
"""


def _first(x: str) -> str:
    return f"first({x} ORDER BY p, file_year DESC, landed_at DESC, {x} ASC) FILTER (WHERE {x} IS NOT NULL) AS {x}"


_COMMON = f"""regexp_extract(movie_link, 'tt[0-9]+', 0) AS imdbId, file_year, landed_at,
  CASE WHEN trim({_TITLE}, ' ') NOT IN ('', '[]') THEN {_TITLE} END AS title"""
_LISTED = f"""{duration_sql('duration')} AS runtimeMinutes, {decimal_sql('rating')} AS imdbRating,
  {votes_sql('votes')} AS imdbVotes"""

RATINGS_MASTER_RECORDS_SQL = f"""
SELECT imdbId, {_first('title')}, {_first('releaseYear')}, {_first('runtimeMinutes')}, {_first('imdbRating')},
       {_first('imdbVotes')}, {_first('budget')}, {_first('grossWorldwide')}, list_sort(list(DISTINCT family)) AS families
FROM (
  SELECT 0 AS p, 'rating_merged' AS family, {_COMMON},
         COALESCE({long_date_year_sql('release_date')}, {int_text_sql("trim(year, ' ')")}) AS releaseYear, {_LISTED},
         {blank_sql('budget')} AS budget, {blank_sql('gross_worldwide')} AS grossWorldwide
  FROM rating_merged WHERE {_LINKED}
  UNION ALL BY NAME
  SELECT 1 AS p, 'rating_movies' AS family, {_COMMON}, {int_text_sql("trim(year, ' ')")} AS releaseYear, {_LISTED}
  FROM rating_movies WHERE {_LINKED}
  UNION ALL BY NAME
  SELECT 2 AS p, 'rating_details' AS family, {_COMMON}, {long_date_year_sql('release_date')} AS releaseYear,
         {blank_sql('budget')} AS budget, {blank_sql('gross_worldwide')} AS grossWorldwide
  FROM rating_details WHERE {_LINKED}
) GROUP BY imdbId
"""

_ITEM = """unnest(regexp_extract_all(production_companies, '''[^'']*''|"[^"]*"'))"""


def _latest_money(column: str) -> str:
    return f"""SELECT regexp_extract(movie_link, 'tt[0-9]+', 0) AS id, {_amount(column)} AS amount, {_currency(column)} AS currency
    FROM rating_details WHERE {_LINKED} AND {_amount(column)} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_year DESC, landed_at DESC, {column}) = 1"""


STUDIO_BOX_OFFICE_SQL = f"""
WITH gross AS ({_latest_money('gross_worldwide')}), budget AS ({_latest_money('budget')}),
companies AS (SELECT DISTINCT id, trim(item[2:-2]) AS company
              FROM (SELECT regexp_extract(movie_link, 'tt[0-9]+', 0) AS id, {_ITEM} AS item FROM rating_details WHERE {_LINKED})
              WHERE trim(item[2:-2]) <> ''),
films AS (SELECT company, g.currency, g.amount AS gross, b.amount AS budget FROM companies JOIN gross g USING (id)
          LEFT JOIN budget b ON b.id = companies.id AND b.currency IS NOT DISTINCT FROM g.currency)
SELECT company, currency, count(*) AS films, CAST(sum(gross) AS DECIMAL(38, 0)) AS gross,
       CASE WHEN sum(budget) <> 0
            THEN CAST(sum(gross) FILTER (budget IS NOT NULL) AS DOUBLE) / CAST(sum(budget) AS DOUBLE) END AS gross_per_budget
FROM films GROUP BY company, currency
"""
