"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` equal parts, by the CRC-32 of its key as text. A NULL key: no."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, picked by a hash of ``key``, so that every run picks the same ones.

    ``rows`` should hold narrow columns only: the picked rows pass through one task.
    """
    return rows.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(most)


def hashed_sample(rows: DataFrame, key: str, size: int, count: int) -> DataFrame:
    """About ``size`` of ``count`` rows, at most twice as many. A filter on a hash of ``key`` picks them, without a sort."""
    share = F.lit(min(1.0, size / max(count, 1)))
    return rows.where((F.xxhash64(F.lit("sample"), F.col(key)) / F.lit(2.0**64) + 0.5) < share).limit(2 * size)
