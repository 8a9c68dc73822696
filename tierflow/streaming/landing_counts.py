"""Running counts of listings per landing day, with late rows, from a stream in any order.

A row is late when it lands more than two days after the earliest landing of
its year folder. That earliest landing may still move while rows stream in, so
lateness is only decided when the counts are read. Each micro-batch is counted
by folder and landing time, and these small counts are stored, each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.sources.warehouse import Warehouse
from tierflow.streaming.jobs import deliver_stream

LATE_AFTER = "INTERVAL 2 DAYS"
COUNTS = ("silver", "landing_counts")


def count_landings(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the rows of every micro-batch and add the counts to the stored ones."""

    def add(batch: DataFrame, delivery: tuple[str, int]) -> None:
        counted = batch.groupBy(F.col("file_year").cast("int").alias("file_year"), "landed_at").agg(F.count(F.lit(1)).alias("rows"))
        warehouse.append(counted, *COUNTS, delivery)
        warehouse.compact(batch.sparkSession, *COUNTS)

    return deliver_stream(stream, checkpoint, add, available_now)


def read_landing_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``(landing_day, file_year, rows, late_rows)`` of all rows so far; days are those of UTC."""
    counts = warehouse.read(spark, *COUNTS)
    earliest = counts.groupBy(F.col("file_year").alias("year")).agg(F.min("landed_at").alias("first"))
    late = F.col("landed_at") > F.col("first") + F.expr(LATE_AFTER)
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(landed_at) / 86400000000) AS INT))")
    return (
        counts.join(earliest, F.col("file_year").eqNullSafe(F.col("year")))
        .groupBy(day.alias("landing_day"), "file_year")
        .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows"))
    )
