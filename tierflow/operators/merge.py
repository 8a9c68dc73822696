"""Which rows of a delivery change a table that keeps the best row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dedup import keep_best

STORED = "__stored"


def rows_with_keys(rows: DataFrame, asked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``asked``. NULL is a key value like others."""
    wanted = asked.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    return rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], "left_semi")


def winning_rows(stored: DataFrame, arriving: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Arriving rows that come before the stored row of their key, at most one for each key.

    On a tie the stored row stays, so rows that arrive again win nothing.
    """
    best = keep_best(arriving, keys, order).withColumn(STORED, F.lit(0))
    both = rows_with_keys(stored, arriving, keys).withColumn(STORED, F.lit(1)).unionByName(best)
    return keep_best(both, keys, [*order, f"-{STORED}"]).where(F.col(STORED) == 0).drop(STORED)
