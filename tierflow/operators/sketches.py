"""Approximate distinct counts, quantiles and heavy keys.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``).
  A sketch has a fixed size, so a group holding a third of the table costs
  the same memory as any other, and partial sketches merge after the shuffle.
  At ``lg_k = 14`` the relative standard error is about 0.8%; below a few
  thousand values the sketch keeps exact coupons, so small counts are exact.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary); its
  rank error is at most ``n / accuracy``.
* Heavy keys are counted exactly with a partial aggregation, which ships
  one row per key per task, and filtered against a share of the total row
  count taken from a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10000


def approx_distinct(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as a double (0 when there are none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(col: Column, quantiles: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of values of the group at the given quantiles (each an actual value of the group)."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def heavy_keys(df: DataFrame, key: Column, share: float, name: str = "key", count_name: str = "rows") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= total * F.lit(share))
