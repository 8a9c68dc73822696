"""Jobs over the details family against reference SQL and hand-written amounts."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tierflow.functions.parse import money_amount, money_currency
from tierflow.plans import details_jobs, details_sql

CASES = [
    (details_jobs.money_amounts, details_sql.MONEY_AMOUNTS_SQL),
    (details_jobs.details_enrichment, details_sql.DETAILS_ENRICHMENT_SQL),
    (details_jobs.ratings_master_records, details_sql.RATINGS_MASTER_RECORDS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_root, small_root, job, statement):
    for root in (odd_root, small_root):
        assert assert_same_rows(job(spark, root), root, statement) > 0


def test_money_texts(spark):
    expected = {
        "€1,234 (estimated)": (1234, "€"),
        "CA$5,000": (5000, "CA$"),
        "DKK 10,000": (10000, "DKK"),
        " $ 7 (ESTIMATED) ": (7, "$"),
        "12": (12, None),
        "9223372036854775807": (9223372036854775807, None),
        "$9223372036854775808": (None, None),
        "$1.5M": (None, None),
        "-$3": (None, None),
        "$1-$2": (None, None),
        "ABCD 5": (None, None),
        "$,5": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(x,) for x in expected], "x string")
    got = {r[0]: (r[1], r[2]) for r in df.select("x", money_amount("x"), money_currency("x")).collect()}
    assert got == expected


def test_film_under_two_titles_gives_two_rows(spark):
    # Made-up listings: one id under two titles, the first with an older and a newer budget.
    rows = [
        (2011, "/title/tt1/", "Alder", "$1", None, "March 5, 2011"),
        (2012, "/title/tt1/", "alder", "$2", "no figure", "March 5, 2011"),
        (2012, "/title/tt1/", "Birch", None, "£3", None),
        (2009, "/title/tt1/", "Cedar", "$9", None, None),
    ]
    details = spark.createDataFrame(
        rows, "file_year int, movie_link string, title string, budget string, gross_worldwide string, release_date string"
    ).selectExpr("*", "timestamp'2024-01-01' AS landed_at")
    gold = spark.createDataFrame([("m1", "tt1"), ("m2", None), ("m3", "tt2")], "netflixId string, imdbId string")
    got = [tuple(r) for r in details_jobs.details_enrichment_frame(gold, details).collect()]
    assert len(got) == 4 and set(got) == {
        ("m1", "tt1", 2, "$", None, None),
        ("m1", "tt1", None, None, 3, "£"),
        ("m2", None, None, None, None, None),
        ("m3", "tt2", None, None, None, None),
    }
