"""Keep one row per key.

``keep_best`` is ``row_number() == 1`` over a window partitioned by the key.
Spark plans it with a ``WindowGroupLimit`` on both sides of the shuffle, so
each map task forwards at most one row per key and a hot key costs one row
per task, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    texts = {c: F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last() for c in order_by if isinstance(c, str)}
    return [texts[c] if isinstance(c, str) else c for c in order_by]


def order_sql(order_by: Sequence[str]) -> str:
    """The ORDER BY list of an order given as names."""
    return ", ".join(f"`{c.lstrip('-')}` {'DESC' if c.startswith('-') else 'ASC'} NULLS LAST" for c in order_by)


def keep_best(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One whole row per ``keys``: the first under ``order_by``.

    A column name sorts ascending, with a minus before it descending; NULLs come last.
    NULL key values form one group, as in a GROUP BY.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its key under ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn(name, F.row_number().over(w))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Alias of :func:`keep_best` for lookups such as one director per title."""
    return keep_best(df, keys, order_by)
