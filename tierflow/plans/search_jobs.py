"""Find movies and people by text: a word index of the catalogue, and the people behind directors' names in listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.parse import title_id
from tierflow.functions.text import quoted_items
from tierflow.operators.frame import blank_to_null, keep_category, project, union_all
from tierflow.plans.credit_jobs import numeric_credits
from tierflow.plans.movie_jobs import catalog_plan
from tierflow.plans.movies import RATING_YEARS
from tierflow.sources.tables import CATALOG_CREDITS, CATALOG_TITLES, RATING_MERGED, read_source

WORD = r"[\p{L}\p{M}\p{N}]+"


def word_index(documents: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """How often each word stands in the texts of each key, and how many keys have it.

    ``texts`` maps each text column to the column for its count. One row per
    word and key, with the number of the word's keys in ``movies``. Occurrences
    are counted before the shuffle, so frequent words cost one row per text.
    """
    parts = []
    for text, count in texts.items():
        words = documents.select(F.col(key), F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
        counts = [F.lit(int(c == count)).cast("long").alias(c) for c in texts.values()]
        parts.append(words.select(F.lower("word").alias("word"), key, *counts))
    held = union_all(parts).groupBy("word", key).agg(*[F.sum(c).alias(c) for c in texts.values()])
    return held.join(held.groupBy("word").agg(F.count(F.lit(1)).alias("movies")), "word")


def movie_word_index(spark: SparkSession, root: str) -> DataFrame:
    """Words of the titles and synopses of silver catalogue movies."""
    movies = catalog_plan(spark, root, with_description=True, with_director=False)
    return word_index(movies, "netflixId", {"title": "in_title", "description": "in_description"})


def _name(column: str) -> Column:
    return F.lower(F.trim(column))


def listing_directors_frame(titles: DataFrame, credits: DataFrame, merged: DataFrame, years: Sequence[int] = RATING_YEARS) -> DataFrame:
    """The person behind each director that a listing names, found through the film or else through the name alone.

    ``matched_by`` is ``film``, ``name``, ``ambiguous`` (several people have the name) or ``none``.
    """
    listed = merged.where(F.col("file_year").isin(*years)).withColumn("imdbId", title_id("movie_link")).where("imdbId <> ''")
    listed = listed.select("imdbId", F.explode(quoted_items("directors")).alias("d")).select("imdbId", F.lower("d").alias("director")).distinct()

    people = numeric_credits(credits)
    directed = keep_category(people, "role", "DIRECTOR").select("person", "id").distinct()
    names = people.where(F.col("name").isNotNull()).select("person", _name("name").alias("director")).distinct()
    names = names.join(directed.select("person").distinct(), "person", "left_semi")
    films = project(blank_to_null(titles.select("id", "imdb_id")), {"id": "id", "imdb_id": "imdbId"}).dropna().distinct()
    by_film = directed.join(films, "id").select("person", "imdbId").distinct().join(names, "person")
    by_film = by_film.groupBy("imdbId", "director").agg(F.min("person").alias("of_film"))
    by_name = names.groupBy("director").agg(F.min("person").alias("named"), F.count(F.lit(1)).alias("people"))

    found = listed.join(by_film, ["imdbId", "director"], "left").join(by_name, "director", "left")
    matched = (
        F.when(F.col("of_film").isNotNull(), "film").when(F.col("people") == 1, "name").when(F.col("people") > 1, "ambiguous").otherwise("none")
    )
    person = F.coalesce("of_film", F.when(F.col("people") == 1, F.col("named")))
    return found.select("imdbId", "director", person.alias("person_id"), matched.alias("matched_by"))


def listing_directors(spark: SparkSession, root: str) -> DataFrame:
    """Directors named in the ratings site's listings as people of the catalogue's credits."""
    return listing_directors_frame(*(read_source(spark, root, t) for t in (CATALOG_TITLES, CATALOG_CREDITS, RATING_MERGED)))
