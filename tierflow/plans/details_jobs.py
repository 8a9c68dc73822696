"""Jobs that bring the ratings site's details family together with the other tables.

Several listings can describe one film. Each field is chosen on its own: the
smallest (preference, value) pair of the film's listings. That is a partial
aggregation, so a film with very many listings sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.parse import (
    decimal_text,
    duration_minutes,
    int_text,
    long_date_year,
    money_amount,
    money_currency,
    title_id,
    vote_count,
    year_with_fallback,
)
from tierflow.functions.text import blank_to_null_col, is_kept_title, match_key_sql, quoted_items
from tierflow.plans.movie_jobs import gold_plan
from tierflow.plans.movies import RATING_YEARS
from tierflow.plans.rule_jobs import clean_title
from tierflow.sources.tables import RATING_DETAILS, RATING_MERGED, RATING_MOVIES, read_source

MONEY_COLUMNS = ("budget", "opening_weekend_gross", "gross_worldwide", "gross_us_canada")


def money_amounts_frame(details: DataFrame) -> DataFrame:
    """Every details listing with its money texts read as amount and currency."""
    read = [
        part
        for c in MONEY_COLUMNS
        for part in (money_amount(c).alias(f"{c}_amount"), money_currency(c).alias(f"{c}_currency"))
    ]
    return details.select("file_year", "movie_link", "title", *read)


def money_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Budget and gross of every details listing as amount and currency."""
    return money_amounts_frame(read_source(spark, root, RATING_DETAILS))


def _latest(value: str, where: Column, *before: Column) -> Column:
    """The value of the latest listing among those that satisfy ``where``; ties go to the smallest value."""
    newest = [(-F.col("file_year")).alias("year"), (-F.unix_micros("landed_at")).alias("landed")]
    return F.min(F.when(where, F.struct(*before, *newest, F.col(value).alias("value"))))["value"]


def _linked(listings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Listings of the given year folders whose link holds a title id, as ``imdbId``."""
    linked = listings.where(F.col("file_year").isin(*years)).withColumn("imdbId", title_id("movie_link"))
    return linked.where(F.col("imdbId") != "")


def film_money(details: DataFrame, years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """Budget and worldwide gross per (title id, title, release year) of the details family."""
    kept = _linked(details, years).where(is_kept_title(clean_title("title")))
    picked = kept.groupBy(
        "imdbId", F.expr(match_key_sql(clean_title("title"))).alias("titleNorm"), long_date_year("release_date").alias("year")
    ).agg(
        _latest("budget", money_amount("budget").isNotNull()).alias("budget"),
        _latest("gross_worldwide", money_amount("gross_worldwide").isNotNull()).alias("gross"),
    )
    return picked.select(
        "imdbId",
        money_amount("budget").alias("budgetAmount"),
        money_currency("budget").alias("budgetCurrency"),
        money_amount("gross").alias("grossWorldwideAmount"),
        money_currency("gross").alias("grossWorldwideCurrency"),
    )


def details_enrichment_frame(gold: DataFrame, details: DataFrame) -> DataFrame:
    """Gold movies with the money fields of every film that has their ratings id; at least one row each."""
    joined = gold.join(film_money(details), "imdbId", "left")
    added = [c for c in joined.columns if c not in gold.columns]
    return joined.select(*gold.columns, *added)


def details_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Gold movies with budget and worldwide gross from the details family."""
    return details_enrichment_frame(gold_plan(spark, root), read_source(spark, root, RATING_DETAILS))


# Columns of a master record that are chosen one by one.
RECORD_TYPES = {
    "title": "string",
    "releaseYear": "int",
    "runtimeMinutes": "int",
    "imdbRating": "double",
    "imdbVotes": "bigint",
    "budget": "string",
    "grossWorldwide": "string",
}


def _record_fields(family: DataFrame) -> DataFrame:
    """One family's listings with typed record columns; NULL for a field that the family lacks."""
    has = set(family.columns)
    year = None
    if "release_date" in has:
        year = year_with_fallback("release_date", "year") if "year" in has else long_date_year("release_date")
    elif "year" in has:
        year = int_text("year")
    title = F.expr(clean_title("title"))
    found = {
        "title": F.when(is_kept_title(clean_title("title")), title),
        "releaseYear": year,
        "runtimeMinutes": duration_minutes("duration") if "duration" in has else None,
        "imdbRating": decimal_text("rating") if "rating" in has else None,
        "imdbVotes": vote_count("votes") if "votes" in has else None,
        "budget": blank_to_null_col("budget") if "budget" in has else None,
        "grossWorldwide": blank_to_null_col("gross_worldwide") if "gross_worldwide" in has else None,
    }
    typed = [(F.lit(None) if found[c] is None else found[c]).cast(t).alias(c) for c, t in RECORD_TYPES.items()]
    return family.select("imdbId", "file_year", "landed_at", *typed)


def master_records_frame(families: Sequence[tuple[str, DataFrame]], years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """One record per title id. Earlier families win; later ones fill the fields that these leave NULL."""
    parts = [
        _record_fields(_linked(df, years)).withColumns({"family": F.lit(name), "preference": F.lit(i)})
        for i, (name, df) in enumerate(families)
    ]
    listings = parts[0]
    for part in parts[1:]:
        listings = listings.unionByName(part)
    fields = [_latest(c, F.col(c).isNotNull(), F.col("preference")).alias(c) for c in RECORD_TYPES]
    return listings.groupBy("imdbId").agg(*fields, F.sort_array(F.collect_set("family")).alias("families"))


def ratings_master_records(spark: SparkSession, root: str) -> DataFrame:
    """One complete record per ratings id from the site's merged, movie and details listings."""
    return master_records_frame([(t, read_source(spark, root, t)) for t in (RATING_MERGED, RATING_MOVIES, RATING_DETAILS)])


def studio_box_office_frame(details: DataFrame, years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """Worldwide gross per production company and currency, and its ratio to the budgets in the same currency.

    A film counts in full for each of its companies, with its latest readable gross and budget.
    """
    linked = _linked(details, years)
    films = linked.groupBy("imdbId").agg(
        _latest("gross_worldwide", money_amount("gross_worldwide").isNotNull()).alias("gross"),
        _latest("budget", money_amount("budget").isNotNull()).alias("budget"),
    )
    money = films.where(F.col("gross").isNotNull()).select(
        "imdbId", money_amount("gross").alias("gross"), money_currency("gross").alias("currency"),
        F.when(money_currency("budget").eqNullSafe(money_currency("gross")), money_amount("budget")).alias("budget"),
    )
    companies = linked.select("imdbId", F.explode(quoted_items("production_companies")).alias("company")).distinct()
    total = lambda c: F.sum(c.cast("decimal(28,0)")).cast("decimal(38,0)")
    spent = total(F.col("budget"))
    earned = total(F.when(F.col("budget").isNotNull(), F.col("gross")))
    return companies.join(money, "imdbId").groupBy("company", "currency").agg(
        F.count(F.lit(1)).alias("films"), total(F.col("gross")).alias("gross"),
        F.when(spent != 0, earned.cast("double") / spent.cast("double")).alias("gross_per_budget"),
    )


def studio_box_office(spark: SparkSession, root: str) -> DataFrame:
    """What each production company's films grossed worldwide, by currency."""
    return studio_box_office_frame(read_source(spark, root, RATING_DETAILS))
