"""Column rules on hand-written values, including odd ones, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.functions import codes, parse, text

NBSP = " "

CASES = {
    "strip_rank_prefix": (
        text.strip_rank_prefix,
        [("1. The Matrix", "The Matrix"), ("12.Up", "Up"), ("1917", "1917"), ("2.0", "0"), ("7. 2.0", "2.0"),
         ("1.", ""), ("\t3.\nX", "X"), (None, None)],
    ),
    "blank_to_null": (
        text.blank_to_null_col,
        [(" a ", "a"), ("  ", None), ("", None), ("\ta", "\ta"), (NBSP, NBSP), (None, None)],
    ),
    "normalize_code": (
        codes.normalize_code,
        [("pg13", "PG-13"), ("pg 13", "PG-13"), ("PG_13", "PG-13"), ("tvma", "TV-MA"), ("tv_ma", "TV-MA"),
         ("nc 17", "NC-17"), ("TV14", "TV14"), ("Not Rated", "NOTRATED"), (None, "NR"), ("", "NR"), (" \t", "NR"),
         ("PG-13", "PG-13")],
    ),
    "duration_minutes": (
        parse.duration_minutes,
        [("95", 95), ("95m", 95), ("1h 40m", 100), ("1h40m", 100), ("2h", 120), ("1h 90m", 150), ("2H", None),
         ("95 min", None), ("1h 40", None), ("1.5h", None), ("", None), (None, None), (" 95 ", 95),
         ("99999999999", None), ("95\n", None)],
    ),
    "digits_to_int": (
        parse.digits_to_int,
        [("95", 95), ("007", 7), ("095", 95), ("95m", None), ("95.0", None), ("-5", None), ("n/a", None),
         ("", None), (None, None), ("99999999999", None)],
    ),
    "vote_count": (
        parse.vote_count,
        [("123,456", 123456), ("808582.0", 808582), ("12.9", 12), ("926K", 926000), ("1.2k", 1200),
         ("1.2M", 1200000), ("4.1M", 4100000), ("32.3K", 32300), ("1B", None), (".5K", None), ("1 K", None),
         ("(926K)", None), ("-3", None), ("", None), (None, None), ("0.0000001M", 0), ("99999999999999999999", None)],
    ),
    "int_text": (
        parse.int_text,
        [("2019", 2019), (" 2019 ", 2019), ("n/a", None), ("2019.0", None), ("99999999999", None), ("+12", 12),
         ("-7", -7), ("2019\n", None), ("", None)],
    ),
    "decimal_text": (
        parse.decimal_text,
        [("7.5", 7.5), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("NaN", None), ("1.5d", None), ("abc", None),
         ("", None)],
    ),
    "title_id": (
        parse.title_id,
        [("/title/tt0133093/?ref_=tt9", "tt0133093"), ("/name/nm1", ""), ("https://x.org/title/tt5/", "tt5"),
         ("TT123", ""), (None, None)],
    ),
    "bin_start": (codes.bin_start, [(1999, 1990), (2000, 2000), (-15, -10), (None, None)]),
    "label_ranges": (
        codes.label_ranges,
        [(None, "Unknown"), (0, "Under 1h"), (59, "Under 1h"), (60, "60–89 min"), (89, "60–89 min"),
         (90, "90–119 min"), (119, "90–119 min"), (120, "120+ min")],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rule_values(spark, name, ansi):
    rule, pairs = CASES[name]
    kind = "int" if isinstance(next(i for i, _ in pairs if i is not None), int) else "string"
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(pairs)], f"i int, v {kind}")
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["i"]: r["o"] for r in df.select("i", rule("v").alias("o")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert [got[i] for i in range(len(pairs))] == [o for _, o in pairs]


@pytest.mark.parametrize(
    "date,year,expected",
    [("March 5, 2021", "2020", 2021), ("march 05, 2021", "2020", 2021), ("Mar 5, 2021", "2020", 2020),
     ("March 2021", "2020", 2020), ("2021", "2020", 2020), ("February 30, 2021", "2020", 2020),
     ("March 5, 2021 (GB)", "2020", 2020), (None, "2020", 2020), (None, "2012.0", None), (None, "2012–2013", None),
     ("February 29, 2020", None, 2020), ("February 29, 2021", None, None)],
)
def test_release_year(spark, date, year, expected):
    df = spark.createDataFrame([(date, year)], "d string, y string")
    assert df.select(parse.year_with_fallback("d", "y")).first()[0] == expected


def test_title_rules_are_idempotent(spark):
    df = spark.createDataFrame([(" pg 13 ",), ("tv_ma",), (None,)], "v string")
    once = df.select(codes.normalize_code("v").alias("v"))
    assert once.collect() == once.select(codes.normalize_code("v").alias("v")).collect()
