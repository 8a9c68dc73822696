"""Bronze layer: landed CSV files stored as raw text tables with safe names and lineage.

Landing layout (all paths below one landing folder)::

    catalog/titles.csv
    catalog/credits.csv
    ratings/<year>/merged_movies_data_<year>.csv
    ratings/<year>/movies_<year>.csv
    ratings/<year>/advanced_movies_details_<year>.csv
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.names import sanitize_names
from tierflow.operators.aggregate import table_census
from tierflow.plans.movies import RATING_YEARS
from tierflow.sources.csv import FILE_URI, add_lineage, base_name, read_header, read_raw_csv, read_yearly_csv, yearly_paths
from tierflow.sources.warehouse import Warehouse

BRONZE = "bronze"
TITLES_RAW = "titles_raw"
CREDITS_RAW = "credits_raw"
MERGED_RAW = "merged_raw"
MOVIES_RAW = "movies_raw"
DETAILS_RAW = "details_raw"
BRONZE_TABLES = (TITLES_RAW, CREDITS_RAW, MERGED_RAW, MOVIES_RAW, DETAILS_RAW)

MERGED_PATTERN = "merged_movies_data_{year}.csv"
MOVIES_PATTERN = "movies_{year}.csv"
DETAILS_PATTERN = "advanced_movies_details_{year}.csv"


@dataclass(frozen=True)
class Landing:
    """Where the landed files of one delivery sit."""

    root: str

    @property
    def titles(self) -> str:
        return f"{self.root.rstrip('/')}/catalog/titles.csv"

    @property
    def credits(self) -> str:
        return f"{self.root.rstrip('/')}/catalog/credits.csv"

    @property
    def ratings(self) -> str:
        return f"{self.root.rstrip('/')}/ratings"


def bronze_file_frame(spark: SparkSession, path: str, source: str, loaded_at: datetime | None = None) -> DataFrame:
    """One CSV file as raw text with safe column names and lineage."""
    df = read_raw_csv(spark, path)
    header = read_header(spark, path)
    if len(header) != len(df.columns) - 1:
        raise ValueError(f"{path} has {len(header)} header names for {len(df.columns) - 1} columns")
    df = df.toDF(*sanitize_names(header), FILE_URI)
    return add_lineage(df, source, loaded_at)


def bronze_file(
    spark: SparkSession, path: str, warehouse: Warehouse, table: str, source: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Load one CSV file into a bronze table, replacing its rows and schema."""
    return warehouse.overwrite(bronze_file_frame(spark, path, source, loaded_at), BRONZE, table, replace_schema=True)


def bronze_yearly(
    spark: SparkSession,
    root: str,
    pattern: str,
    years: Sequence[int],
    warehouse: Warehouse,
    table: str,
    source: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load one yearly file family into a bronze table, columns aligned by name, replacing rows and schema."""
    df = read_yearly_csv(spark, root, pattern, years, source, loaded_at)
    return warehouse.overwrite(df, BRONZE, table, replace_schema=True)


def load_bronze(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    years: Sequence[int] = RATING_YEARS,
    loaded_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load the five bronze tables of a landing and return them as stored."""
    when = loaded_at or datetime.now(timezone.utc)
    return {
        TITLES_RAW: bronze_file(spark, landing.titles, warehouse, TITLES_RAW, "catalog_titles", when),
        CREDITS_RAW: bronze_file(spark, landing.credits, warehouse, CREDITS_RAW, "catalog_credits", when),
        MERGED_RAW: bronze_yearly(spark, landing.ratings, MERGED_PATTERN, years, warehouse, MERGED_RAW, "rating_merged", when),
        MOVIES_RAW: bronze_yearly(spark, landing.ratings, MOVIES_PATTERN, years, warehouse, MOVIES_RAW, "rating_movies", when),
        DETAILS_RAW: bronze_yearly(
            spark, landing.ratings, DETAILS_PATTERN, years, warehouse, DETAILS_RAW, "rating_details", when
        ),
    }


def bronze_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each bronze table."""
    return table_census(tables)


def reconcile_counts(spark: SparkSession, pairs: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Raw CSV records against stored rows for each ``(dataset, csv_path, stored_table)``.

    The raw side is counted with the bronze reader itself, so a quoted
    newline does not start a record. Only counts leave the executors.
    """
    parts = []
    for dataset, path, stored in pairs:
        parts.append(read_raw_csv(spark, path).agg(F.lit(dataset).alias("dataset"), F.count(F.lit(1)).alias("raw_rows"), F.lit(0).cast("bigint").alias("stored_rows")))
        parts.append(stored.agg(F.lit(dataset).alias("dataset"), F.lit(0).cast("bigint").alias("raw_rows"), F.count(F.lit(1)).alias("stored_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.groupBy("dataset")
        .agg(F.sum("raw_rows").cast("bigint").alias("raw_rows"), F.sum("stored_rows").cast("bigint").alias("stored_rows"))
        .withColumn("removed", F.col("raw_rows") - F.col("stored_rows"))
    )


def schema_drift_rows(spark: SparkSession, root: str, pattern: str, years: Sequence[int]) -> list[tuple]:
    """Per yearly file: its sanitised header, the family names it lacks, and whether it reorders them."""
    headers = [(y, sanitize_names(read_header(spark, p))) for y, p in zip(years, yearly_paths(root, pattern, years))]
    union = {n for _, h in headers for n in h}
    first = headers[0][1] if headers else []
    rows = []
    for year, header in headers:
        present = set(header)
        mine = [n for n in header if n in first]
        theirs = [n for n in first if n in present]
        rows.append((int(year), header, sorted(union - present), mine != theirs))
    return rows


def schema_drift_report(spark: SparkSession, root: str, pattern: str, years: Sequence[int]) -> DataFrame:
    """Each yearly file's header against the union of headers of its family."""
    schema = "fileYear int, header array<string>, missing array<string>, reordered boolean"
    return spark.createDataFrame(schema_drift_rows(spark, root, pattern, years), schema)


def lineage_file_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows per source file, with the file's base name and folder year."""
    return bronze.groupBy("fileName", "fileYear").agg(F.count(F.lit(1)).alias("rows")).select(
        base_name(F.col("fileName")).alias("file_name"), "fileYear", "rows"
    )
