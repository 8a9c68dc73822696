"""Audits of the match, the deduplication and the raw deliveries.

Each audit is a single aggregation (or a join feeding one), so it runs as a
partial aggregation on the executors and returns only its small summary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.functions.parse import (
    decimal_text,
    digits_to_int,
    duration_minutes,
    int_text,
    title_id,
    vote_count,
    year_with_fallback,
)
from tierflow.functions.text import is_kept_title
from tierflow.operators.dedup import keep_best
from tierflow.plans import movies
from tierflow.plans.movie_jobs import catalog_plan, ratings_plan
from tierflow.plans.rule_jobs import clean_title
from tierflow.sources.tables import (
    CATALOG_TITLES,
    RATING_MERGED,
    RAW_TABLES,
    read_source,
    run_folder,
    scratch_root,
)
from tierflow.sources.warehouse import Warehouse

MATCH_CASES = (
    "id_match", "title_year_match", "unmatched", "id_miss_title_hit",
    "fan_out_extra", "flagged_false", "empty_id_match",
)


def id_fallback_misses_frame(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies whose id found no ratings partner although a title-and-year partner exists."""
    with_id = catalog.where(F.col("imdbId").isNotNull())
    missed = with_id.join(
        ratings.where(F.col("imdbId").isNotNull()).select("imdbId").distinct(), "imdbId", "left_anti"
    )
    by_key = ratings.where(F.col("releaseYear").isNotNull()).select(
        "titleNorm", "releaseYear", F.col("imdbId").alias("ratings_imdb_id")
    )
    return missed.join(by_key, ["titleNorm", "releaseYear"]).select(
        "netflixId", "titleNorm", "releaseYear", "imdbId", "ratings_imdb_id"
    )


def match_case_census_frame(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Counts of the seven match cases of the unified table, always seven rows."""
    paired = movies.pair_catalog_ratings(catalog, ratings)
    matched = F.col("__arm").isNotNull()
    unified = paired.agg(
        F.count(F.when(F.col("__arm") == "id", 1)).alias("id_match"),
        F.count(F.when(F.col("__arm") == "key", 1)).alias("title_year_match"),
        F.count(F.when(~matched, 1)).alias("unmatched"),
        F.count(F.lit(1)).alias("unified_rows"),
        F.count(F.when(matched & F.col("r_imdbId").isNull(), 1)).alias("flagged_false"),
        F.count(F.when(matched & (F.col("r_imdbId") == ""), 1)).alias("empty_id_match"),
    )
    catalog_rows = catalog.agg(F.count(F.lit(1)).alias("catalog_rows"))
    misses = id_fallback_misses_frame(catalog, ratings).agg(F.count(F.lit(1)).alias("id_miss_title_hit"))
    # Every count becomes (case, signed value) rows; a small grouped sum combines them,
    # so fan_out_extra = unified rows - catalogue rows needs no join.
    direct = ", ".join(f"'{c}', `{c}`" for c in MATCH_CASES if c not in ("id_miss_title_hit", "fan_out_extra"))
    parts = [
        unified.select(F.expr(f"stack(5, {direct}) AS (match_case, row_count)")),
        unified.select(F.lit("fan_out_extra").alias("match_case"), F.col("unified_rows").alias("row_count")),
        catalog_rows.select(F.lit("fan_out_extra").alias("match_case"), (-F.col("catalog_rows")).alias("row_count")),
        misses.select(F.lit("id_miss_title_hit").alias("match_case"), F.col("id_miss_title_hit").alias("row_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("match_case").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def id_fan_out_frame(ratings: DataFrame) -> DataFrame:
    """Ratings ids held by two or more silver ratings rows, with their title|year pairs."""
    r = ratings.where(F.col("imdbId").isNotNull() & (F.col("imdbId") != ""))
    pair = F.concat(F.col("titleNorm"), F.lit("|"), F.coalesce(F.col("releaseYear").cast("string"), F.lit("")))
    return (
        r.groupBy("imdbId")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_set(pair)).alias("title_years"))
        .where(F.col("row_count") >= 2)
    )


def score_disagreement_frame(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Paired movies whose catalogue score and ratings-site rating differ by one point or more."""
    paired = movies.pair_catalog_ratings(catalog, ratings)
    diff = F.col("r_imdbRating") - F.col("imdbScore")
    # As decimals: 8.2 and 7.2 are a little less than one apart as doubles. Values beyond decimals stay doubles.
    exact = F.abs(F.col("r_imdbRating").try_cast("decimal(20,9)") - F.col("imdbScore").try_cast("decimal(20,9)"))
    return paired.where(F.coalesce(exact >= 1, F.abs(diff) >= 1)).select(
        "netflixId",
        F.col("r_imdbId").alias("imdbId"),
        F.col("imdbScore").alias("catalog_score"),
        F.col("r_imdbRating").alias("site_rating"),
        diff.alias("diff"),
    )


def unmatched_ratings_frame(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per folder year: silver ratings rows, those paired with a catalogue movie, and the rest."""
    ids = catalog.where(F.col("imdbId").isNotNull()).select("imdbId").distinct()
    keys = catalog.where(F.col("imdbId").isNull() & F.col("releaseYear").isNotNull()).select(
        "titleNorm", "releaseYear"
    ).distinct()
    by_id = ratings.join(ids, "imdbId", "left_semi").select("titleNorm", "releaseYear", "fileYear")
    by_key = ratings.join(keys, ["titleNorm", "releaseYear"], "left_semi").select(
        "titleNorm", "releaseYear", "fileYear"
    )
    # Silver ratings are unique on (titleNorm, releaseYear), so this counts each paired row once.
    paired = by_id.unionByName(by_key).dropDuplicates(["titleNorm", "releaseYear"])
    totals = ratings.groupBy("fileYear").agg(F.count(F.lit(1)).alias("ratings_rows"))
    hits = paired.groupBy("fileYear").agg(F.count(F.lit(1)).alias("paired"))
    return (
        totals.join(hits, "fileYear", "left")
        .withColumn("paired", F.coalesce(F.col("paired"), F.lit(0)).cast("bigint"))
        .withColumn("unpaired", F.col("ratings_rows") - F.col("paired"))
    )


def _catalog_ratings(spark: SparkSession, root: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Silver catalogue and ratings; computed once into the checkpoint folder when a job reads them repeatedly."""
    catalog, ratings = catalog_plan(spark, root, with_director=False), ratings_plan(spark, root)
    if materialize:
        scratch_root(spark)
        catalog, ratings = catalog.checkpoint(), ratings.checkpoint()
    return catalog, ratings


def match_case_census(spark: SparkSession, root: str) -> DataFrame:
    """How the silver catalogue movies matched the ratings site, by match case."""
    return match_case_census_frame(*_catalog_ratings(spark, root, materialize=True))


def id_fallback_misses(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies whose id found no partner although a title-and-year match exists."""
    return id_fallback_misses_frame(*_catalog_ratings(spark, root, materialize=True))


def id_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Ratings ids held by more than one silver ratings row."""
    return id_fan_out_frame(ratings_plan(spark, root))


def score_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Matched movies whose catalogue score and ratings-site rating differ by a point or more."""
    return score_disagreement_frame(*_catalog_ratings(spark, root))


def unmatched_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per folder year, silver ratings rows that no catalogue movie was paired with."""
    return unmatched_ratings_frame(*_catalog_ratings(spark, root, materialize=True))


COPIES_AT_ONCE = 10_000


def dedup_losers_frame(titles: DataFrame) -> DataFrame:
    """Every cleaned catalogue movie row that lost its (titleNorm, releaseYear) group.

    The winner of each group is found with a group-limited window, then every
    row is joined to its group's winner. Rows equal to the winner in every
    ordering column are copies of it: all but one of them are losers. This
    keeps a hot group out of a single task's sort.
    """
    rows = movies.typed_catalog_movies(titles)
    # Rows differing only in their description give identical output rows, so it is never read.
    order = movies.catalog_order(rows.columns, with_text=False)
    key_cols = ["titleNorm", "releaseYear"]
    order_cols = [c for c in movies.SILVER_CATALOG_COLUMNS if c not in ("director", movies.TIE_TEXT)]
    if "landedAt" in rows.columns:
        order_cols.append("landedAt")
    winners = keep_best(rows, key_cols, order).select(
        *[F.col(c).alias(f"w_{c}") for c in order_cols]
    )
    cond = [
        F.col("titleNorm") == F.col("w_titleNorm"),
        F.col("releaseYear").eqNullSafe(F.col("w_releaseYear")),
    ]
    joined = rows.join(winners, cond)
    same = F.lit(True)
    for c in order_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"w_{c}"))
    out = [
        F.col("netflixId").alias("loser_id"),
        F.col("w_netflixId").alias("winner_id"),
        "titleNorm",
        "releaseYear",
        F.col("imdbScore").alias("loser_score"),
        F.col("w_imdbScore").alias("winner_score"),
    ]
    others = joined.where(~same).select(*out)
    copies = (
        joined.where(same)
        .select(*out)
        .groupBy("loser_id", "winner_id", "titleNorm", "releaseYear", "loser_score", "winner_score")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    # Expanded in two steps, so that no array is as long as the number of copies.
    blocks = copies.withColumn("_first", F.explode(F.sequence(F.lit(0), F.col("n") - 2, F.lit(COPIES_AT_ONCE))))
    block = F.least(F.col("n") - 1 - F.col("_first"), F.lit(COPIES_AT_ONCE)).cast("int")
    extra = blocks.select("*", F.explode(F.array_repeat(F.lit(1), block)).alias("_c")).drop("n", "_first", "_c")
    return others.unionByName(extra)


def dedup_losers(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movie rows that lost the deduplication to another row with the same title and year."""
    return dedup_losers_frame(read_source(spark, root, CATALOG_TITLES))


def quarantine_frame(titles: DataFrame) -> DataFrame:
    """Catalogue rows the silver cleaning rejects before deduplication, with the reason."""
    kind = F.upper(F.trim(F.col("type")))
    reason = F.when(kind.isNull() | (kind != "MOVIE"), F.lit("not_movie")).when(
        ~is_kept_title(clean_title("title")), F.lit("junk_title")
    )
    return titles.select(
        "id", reason.alias("reason"), F.col("title").alias("raw_title"), F.col("type").alias("raw_type"), "landed_at"
    ).where(F.col("reason").isNotNull())


def quarantine_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the rejected catalogue rows as a quarantine table beside silver and return it."""
    wh = Warehouse(warehouse or run_folder(spark, "warehouse"))
    return wh.overwrite(quarantine_frame(read_source(spark, root, CATALOG_TITLES)), "silver", "quarantine_titles")


def duplicate_row_audit_frame(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and repeats of each table, one scan per table.

    Grouping by every column gives one row per distinct row with its copies;
    summing the copies gives the row count in the same pass.
    """
    parts = [
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, root, name) for name in RAW_TABLES}


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each of the five raw tables."""
    return duplicate_row_audit_frame(_raw_tables(spark, root))


LATE_SECONDS = 2 * 86400


def late_arrival_frame(merged: DataFrame) -> DataFrame:
    """Per folder year: rows, first landing, rows landing over two days later, and the largest delay in days."""
    first = merged.groupBy("file_year").agg(F.min("landed_at").alias("first_landed"))
    delay = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("first_landed"))
    return (
        merged.select("file_year", "landed_at")
        .join(F.broadcast(first), "file_year")  # one row per year folder
        .groupBy("file_year", "first_landed")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(delay > F.lit(LATE_SECONDS * 1_000_000), 1)).alias("late_rows"),
            F.max(delay).alias("max_delay"),
        )
        .select(
            "file_year",
            "rows",
            "first_landed",
            "late_rows",
            F.floor(F.col("max_delay") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"),
        )
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ratings-site year folder, rows that landed more than two days after the folder's first delivery."""
    return late_arrival_frame(read_source(spark, root, RATING_MERGED))


def resent_versions_frame(titles: DataFrame) -> DataFrame:
    """Catalogue ids delivered as two or more distinct rows, with their landing span and score change."""
    versions = titles.distinct()
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            (F.count_distinct("imdb_score") + F.max(F.col("imdb_score").isNull().cast("int"))).alias("scores"),
        )
        .where(F.col("versions") >= 2)
        .select("id", "versions", "first_landed", "last_landed", (F.col("scores") >= 2).alias("score_changed"))
    )


def resent_versions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids delivered more than once with different content, and when."""
    return resent_versions_frame(read_source(spark, root, CATALOG_TITLES))


def folder_year_mismatch_frame(merged: DataFrame) -> DataFrame:
    """Ratings listings whose resolved release year is NULL or differs from their folder year."""
    resolved = year_with_fallback("release_date", "year")
    return (
        merged.select("file_year", resolved.alias("releaseYear"))
        .where(F.col("releaseYear").isNull() | (F.col("releaseYear") != F.col("file_year")))
        .groupBy("file_year", "releaseYear")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def folder_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Count ratings listings whose resolved release year differs from their year folder."""
    return folder_year_mismatch_frame(read_source(spark, root, RATING_MERGED))


def null_profile_frame(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, blank strings and distinct non-NULL values.

    Each table is turned into (column, value) rows, which are counted per value
    first. So a frequent value sends one row per task.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        cells = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                F.col(f"`{f.name}`").cast("string").alias("value"),
            )
            for f in fields
        ]
        per_value = (
            df.select(F.inline(F.array(*cells)))
            .groupBy("column_name", "is_text", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        blank = F.col("is_text") & (F.trim("value") == "")
        found = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.sum(F.when(blank, F.col("n"))).alias("blanks"),
            F.count("value").alias("distinct_values"),
        )
        # An empty table still has its columns in the profile.
        columns = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
        parts.append(columns.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank values of every column of the five raw tables."""
    return null_profile_frame(_raw_tables(spark, root))


def pipeline_funnel_frame(titles: DataFrame, credits: DataFrame, merged: DataFrame) -> DataFrame:
    """Catalogue rows left after each silver step, ending with unified and gold rows.

    Steps: raw rows, movies, movies with a usable title, one per title and
    year, unified rows after the ratings match. Each count is one partial
    aggregation; the counts are unioned, never joined.
    """
    clean = movies.clean_catalog_titles(titles)
    is_movie = F.upper(F.col("type")) == "MOVIE"
    kept = is_kept_title("cleanTitle")
    steps = clean.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(is_movie, 1)).alias("movies"),
        F.count(F.when(is_movie & kept, 1)).alias("usable_titles"),
    )
    catalog = movies.silver_catalog(titles, None, with_description=False)
    unified = movies.silver_unified(catalog, movies.silver_ratings(merged))
    parts = [
        steps.select(F.expr("stack(3, 1, 'raw_rows', raw_rows, 2, 'movies', movies, 3, 'usable_titles', usable_titles)")),
        catalog.agg(F.lit(4), F.lit("deduplicated"), F.count(F.lit(1))),
        unified.agg(F.lit(5), F.lit("unified"), F.count(F.lit(1))),
    ]
    named = [p.toDF("step", "stage", "rows") for p in parts]
    out = named[0]
    for p in named[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int"), "stage", F.col("rows").cast("bigint"))


def pipeline_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many catalogue rows survive each step from the raw table to the unified movies."""
    return pipeline_funnel_frame(
        read_source(spark, root, CATALOG_TITLES),
        read_source(spark, root, "catalog_credits"),
        read_source(spark, root, RATING_MERGED),
    )


def _link_failed(column: str) -> Column:
    return title_id(column) == ""


# (table, column, rule that returns NULL on rejection)
PARSE_CHECKS: Sequence[tuple[str, str, Callable[[str], Column] | None]] = (
    (CATALOG_TITLES, "release_year", int_text),
    (CATALOG_TITLES, "runtime", digits_to_int),
    (CATALOG_TITLES, "imdb_score", decimal_text),
    (CATALOG_TITLES, "imdb_votes", vote_count),
    (RATING_MERGED, "year", int_text),
    (RATING_MERGED, "duration", duration_minutes),
    (RATING_MERGED, "rating", decimal_text),
    (RATING_MERGED, "votes", vote_count),
    (RATING_MERGED, "movie_link", None),
)


def parse_failure_audit_frame(tables: Mapping[str, DataFrame], top: int = 5) -> DataFrame:
    """Filled and rejected values per checked (table, column), with the most frequent rejects."""
    parts = []
    for table, column, rule in PARSE_CHECKS:
        raw = F.col(column)
        filled = raw.isNotNull() & (F.trim(raw) != "")
        failed = _link_failed(column) if rule is None else rule(column).isNull()
        parts.append(
            tables[table].select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                raw.alias("raw"),
                filled.alias("filled"),
                (filled & failed).alias("failed"),
            )
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    # One row per distinct raw value first: repeats collapse before anything is ranked.
    per_value = values.groupBy("table_name", "column_name", "raw", "filled", "failed").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_value.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).cast("bigint").alias("filled"),
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).cast("bigint").alias("failed"),
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("n").desc(), F.col("raw").asc())
    tops = (
        per_value.where(F.col("failed"))
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= top)
        .groupBy("table_name", "column_name")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "raw"))).alias("tops"))
        .select("table_name", "column_name", F.transform("tops", lambda s: s["raw"]).alias("top_failures"))
    )
    # An empty table still has its rows in the report.
    checks = values.sparkSession.createDataFrame([c[:2] for c in PARSE_CHECKS], "table_name string, column_name string")
    found = totals.join(tops, ["table_name", "column_name"], "left")
    return checks.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(F.col("top_failures"), F.array().cast("array<string>")).alias("top_failures"),
    )


def parse_failure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column and parsing rule, how many filled values the rule rejects, with the top rejects."""
    return parse_failure_audit_frame(
        {CATALOG_TITLES: read_source(spark, root, CATALOG_TITLES), RATING_MERGED: read_source(spark, root, RATING_MERGED)}
    )
