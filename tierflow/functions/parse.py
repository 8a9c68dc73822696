"""Parsing rules that turn raw text into typed values.

Every rule returns NULL for text that does not fit instead of raising, so
one bad value never fails a job over a whole table. The rules guard with an
anchored pattern first and then use ``try_`` casts and arithmetic, which
keeps them exact under ANSI mode and free of overflow errors. Rules take a
column name or an ``Sql`` fragment; the ``*_sql`` forms compose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.sql import Sql, literal, ref
from tierflow.functions.text import ASCII_WS

# Java patterns end in \z: unlike $, it does not match before a final newline.
INT_TEXT = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DURATION = rf"^([0-9]+)(m|h({ASCII_WS}*([0-9]+)m)?)?\z"
VOTES = r"^([0-9]+)(\.([0-9]+))?([KkMm]?)\z"
TITLE_ID = r"tt[0-9]+"
# Unicode white space, no-break spaces included.
ANY_SPACE = r"[\s\p{Z}\x{85}]*"
# Currency (letters, then a sign), digits with commas, and a remark.
MONEY = (
    rf"^{ANY_SPACE}([A-Za-z]{{0,3}}\p{{Sc}}?){ANY_SPACE}([0-9][0-9,]*){ANY_SPACE}"
    rf"(\([Ee][Ss][Tt][Ii][Mm][Aa][Tt][Ee][Dd]\))?{ANY_SPACE}\z"
)

# English month names in calendar order; position + 1 is the month number.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
LONG_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"


def _guarded_sql(x: str, pattern: str, type_name: str) -> Sql:
    t = f"trim({ref(x)})"
    return Sql(f"CASE WHEN {t} RLIKE {literal(pattern)} THEN try_cast({t} AS {type_name}) END")


def int_text_sql(x: str) -> Sql:
    """Optional sign and ASCII digits as int, NULL otherwise or out of range (``2017.0`` is NULL)."""
    return _guarded_sql(x, INT_TEXT, "INT")


def bigint_text_sql(x: str) -> Sql:
    return _guarded_sql(x, INT_TEXT, "BIGINT")


def decimal_text_sql(x: str) -> Sql:
    """Decimal or exponent notation as double, NULL otherwise."""
    return _guarded_sql(x, DECIMAL_TEXT, "DOUBLE")


def digits_to_int_sql(x: str) -> Sql:
    """Catalogue runtime: ASCII digits only (``095`` is 95); ``95m``, ``95.0``, ``-1`` are NULL."""
    return _guarded_sql(x, DIGITS, "INT")


def duration_minutes_sql(x: str) -> Sql:
    """Ratings-site duration as whole minutes.

    Accepts ``N``, ``Nm``, ``Nh`` and ``Nh Mm`` (whitespace between the parts is
    optional, units lower case). Anything else, or a result outside the int
    range, is NULL.
    """
    t = f"trim({ref(x)})"
    p = literal(DURATION)
    first = f"try_cast(regexp_extract({t}, {p}, 1) AS BIGINT)"
    unit = f"regexp_extract({t}, {p}, 2)"
    more = f"regexp_extract({t}, {p}, 4)"
    extra = f"CASE WHEN {more} = '' THEN 0 ELSE try_cast({more} AS BIGINT) END"
    minutes = f"CASE WHEN startswith({unit}, 'h') THEN try_add(try_multiply({first}, 60), {extra}) ELSE {first} END"
    return Sql(f"CASE WHEN {t} RLIKE {p} THEN try_cast({minutes} AS INT) END")


def vote_count_sql(x: str) -> Sql:
    """Vote text as an exact bigint.

    Commas are deleted; the rest must be digits, an optional fraction and an
    optional ``K`` or ``M`` (either case). The value is scaled and truncated
    toward zero with integer arithmetic on the digit strings (the first 3 or
    6 fraction digits, right-padded with zeros), so ``4.1M`` is exactly
    4,100,000. Anything else, or a value beyond bigint, is NULL.
    """
    v = f"regexp_replace(trim({ref(x)}), ',', '')"
    p = literal(VOTES)
    whole = f"try_cast(regexp_extract({v}, {p}, 1) AS BIGINT)"
    frac = f"rpad(regexp_extract({v}, {p}, 3), 6, '0')"
    suffix = f"upper(regexp_extract({v}, {p}, 4))"
    scaled = (
        f"CASE {suffix}"
        f" WHEN 'K' THEN try_add(try_multiply({whole}, 1000), try_cast(substring({frac}, 1, 3) AS BIGINT))"
        f" WHEN 'M' THEN try_add(try_multiply({whole}, 1000000), try_cast(substring({frac}, 1, 6) AS BIGINT))"
        f" ELSE {whole} END"
    )
    return Sql(f"CASE WHEN {v} RLIKE {p} THEN {scaled} END")


def month_number_sql(x: str) -> Sql:
    """Number of a full English month name, case ignored; NULL for anything else."""
    pairs = ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(MONTHS))
    return Sql(f"try_element_at(map({pairs}), lower({ref(x)}))")


def long_date_year_sql(x: str) -> Sql:
    """Year of a valid date written ``<Month> <d>, <yyyy>`` (full month name, case ignored)."""
    t = f"trim({ref(x)})"
    p = literal(LONG_DATE)
    month = month_number_sql(Sql(f"regexp_extract({t}, {p}, 1)"))
    year = f"regexp_extract({t}, {p}, 3)"
    day = f"regexp_extract({t}, {p}, 2)"
    iso = f"concat_ws('-', {year}, lpad(CAST({month} AS STRING), 2, '0'), lpad({day}, 2, '0'))"
    return Sql(
        f"CASE WHEN {t} RLIKE {p} AND {month} IS NOT NULL AND try_to_date({iso}, 'yyyy-MM-dd') IS NOT NULL"
        f" THEN CAST({year} AS INT) END"
    )


def year_with_fallback_sql(date_x: str, year_x: str) -> Sql:
    """Release year from the long date, else the integer year text, else NULL."""
    return Sql(f"coalesce({long_date_year_sql(date_x)}, {int_text_sql(year_x)})")


def title_id_sql(x: str) -> Sql:
    """First ``tt<digits>`` in a link; empty string when none; NULL when the link is NULL."""
    return Sql(f"regexp_extract({ref(x)}, {literal(TITLE_ID)}, 0)")


def money_amount_sql(x: str) -> Sql:
    """Whole amount of a money text such as ``CA$5,000`` or ``DKK 10,000 (estimated)``; NULL for anything else."""
    digits = f"regexp_extract({ref(x)}, {literal(MONEY)}, 2)"
    return Sql(f"try_cast(replace({digits}, ',', '') AS BIGINT)")


def money_currency_sql(x: str) -> Sql:
    """Currency of a money text as written; NULL if it has none or the amount can't be read."""
    currency = f"regexp_extract({ref(x)}, {literal(MONEY)}, 1)"
    return Sql(f"CASE WHEN {money_amount_sql(x)} IS NOT NULL THEN nullif({currency}, '') END")


def int_text(x: str) -> Column:
    return F.expr(int_text_sql(x))


def bigint_text(x: str) -> Column:
    return F.expr(bigint_text_sql(x))


def decimal_text(x: str) -> Column:
    return F.expr(decimal_text_sql(x))


def digits_to_int(x: str) -> Column:
    return F.expr(digits_to_int_sql(x))


def duration_minutes(x: str) -> Column:
    return F.expr(duration_minutes_sql(x))


def vote_count(x: str) -> Column:
    return F.expr(vote_count_sql(x))


def long_date_year(x: str) -> Column:
    return F.expr(long_date_year_sql(x))


def year_with_fallback(date_x: str, year_x: str) -> Column:
    return F.expr(year_with_fallback_sql(date_x, year_x))


def title_id(x: str) -> Column:
    return F.expr(title_id_sql(x))


def money_amount(x: str) -> Column:
    return F.expr(money_amount_sql(x))


def money_currency(x: str) -> Column:
    return F.expr(money_currency_sql(x))
