"""Streaming versions of the ingestion and deduplication jobs.

All streams keep a checkpoint folder; a stopped stream restarts from it
and neither loses nor repeats rows:

* the file sink records every committed batch in its own log, so a batch
  replayed after a stop is written once;
* stored tables remember which batches of which stream they have, so a
  replayed batch changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.functions.names import sanitize_names
from tierflow.sources.csv import CSV_OPTIONS, LINEAGE, YEAR_FOLDER
from tierflow.sources.tables import read_text
from tierflow.sources.warehouse import Warehouse


def text_schema(columns: Sequence[str]) -> StructType:
    """Declared all-text schema for a CSV stream (a stream never infers its schema)."""
    return StructType([StructField(c, StringType()) for c in columns])


def yearly_csv_stream(
    spark: SparkSession,
    root: str,
    pattern: str,
    years: Sequence[int],
    columns: Sequence[str],
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New CSV files of the listed year folders as a stream of raw text rows with ``fileYear`` and lineage.

    ``pattern`` is a file-name glob such as ``merged_movies_data_*.csv``;
    folders of other years are never listed.
    """
    folders = ",".join(str(y) for y in years)
    reader = spark.readStream.schema(text_schema(columns)).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(f"{root.rstrip('/')}/{{{folders}}}/{pattern}")
    df = df.toDF(*sanitize_names(list(columns)))
    path = F.col("_metadata.file_path")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in LINEAGE + ("fileYear",)]
    return df.select(
        *kept,
        F.regexp_extract(path, YEAR_FOLDER, 1).cast("int").alias("fileYear"),
        F.current_timestamp().alias("ingestionDate"),
        F.lit(source).alias("source"),
        path.alias("fileName"),
    )


def append_exactly_once(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink (exactly once per record)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def table_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder`` as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Drop exact repeated rows across all batches (NULL equal to NULL).

    No watermark: a repeat arriving any time later is still dropped, so the
    state holds one entry per distinct row; use a RocksDB state store for
    large tables.
    """
    return stream.dropDuplicates()


def deliver_stream(
    stream: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, tuple[str, int]], object], available_now: bool = True
) -> StreamingQuery:
    """Hand every micro-batch to ``deliver``, with the stream and the number of the batch as its delivery id.

    The id of a stream belongs to its checkpoint. So a batch that is repeated
    after a stop has the same delivery id, and batches of other streams don't.
    """

    def each(batch: DataFrame, number: int) -> None:
        stream_id = json.loads(read_text(batch.sparkSession, f"{checkpoint}/metadata"))["id"]
        deliver(batch, (f"stream {stream_id}", number))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_stream(
    stream: DataFrame, warehouse: Warehouse, layer: str, table: str, checkpoint: str,
    keys: Sequence[str] = (), order: Sequence[str] = (), available_now: bool = True,
) -> StreamingQuery:
    """Add every micro-batch to a stored table, each exactly once. With ``keys`` the table keeps each key's best row."""
    add = lambda batch, delivery: warehouse.append(batch, layer, table, delivery, keys, order)
    return deliver_stream(stream, checkpoint, add, available_now)
