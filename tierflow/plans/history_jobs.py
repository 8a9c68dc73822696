"""The history of the catalogue: every version of a title with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.sources.tables import CATALOG_TITLES, read_source


def version_history(deliveries: DataFrame, key: str, landed: str) -> DataFrame:
    """One row per version of ``key``, valid from its first delivery until the next version's.

    A delivery equal to the one before it starts no version. Of several rows
    with one key and time, the greatest counts, compared column by column with
    NULL lowest. They are reduced to it before the shuffle. The periods depend
    on the landing times only, not on the order of the rows.
    """
    content = [c for c in deliveries.columns if c not in (key, landed)]
    one_each = deliveries.groupBy(key, landed).agg(F.max(F.struct(*content)).alias("version"))
    in_time = Window.partitionBy(key).orderBy(landed)
    # The struct itself is never NULL, so a NULL before it marks the first delivery.
    changed = one_each.withColumn("before", F.lag("version").over(in_time)).where(
        ~F.col("version").eqNullSafe(F.col("before"))
    )
    return changed.select(
        key, "version.*", F.col(landed).alias("valid_from"), F.lead(landed).over(in_time).alias("valid_to")
    )


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each catalogue title with the period in which it was current."""
    return version_history(read_source(spark, root, CATALOG_TITLES), "id", "landed_at")
