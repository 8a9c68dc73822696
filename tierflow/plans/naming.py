"""Reports on column names: sanitising raw headers, camel-casing, and collisions.

Names are schema metadata, so the rules run on the Spark driver; the small
result is returned as a DataFrame like every other job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.names import camel_case, header_collisions, sanitize_name, sanitize_names


def sanitized_names_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(position, raw_name, clean_name)`` for each column of ``df``.

    Raises :class:`~tierflow.functions.names.HeaderCollisionError` naming both
    raw headers when two clean names are equal ignoring case.
    """
    raw = df.columns
    clean = sanitize_names(raw)
    rows = [(i + 1, r, c) for i, (r, c) in enumerate(zip(raw, clean))]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")


def camel_case_report(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(raw_name, camel_name)`` for each distinct name."""
    rows = [(n, camel_case(n)) for n in dict.fromkeys(names)]
    return spark.createDataFrame(rows, "raw_name string, camel_name string")


def header_collision_report(spark: SparkSession, header: Sequence[str]) -> DataFrame:
    """One row per lower-cased clean name shared by two or more raw headers; empty when the header is safe."""
    rows = [(key, raws, len(raws)) for key, raws in header_collisions(header)]
    return spark.createDataFrame(rows, "clean_name string, raw_names array<string>, header_count int")


__all__ = ["camel_case_report", "header_collision_report", "sanitize_name", "sanitized_names_report"]
