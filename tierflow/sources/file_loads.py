"""Load a folder of files again and again, reading only what is new.

A ledger is stored beside the table. It lists the files that the table holds,
with their size, their time and the number of the load that read them. A load
compares it with the files that are there now and reads only new and changed
ones. The rows of files that are gone or were read again stay in old batches,
but the ledger no longer lists them, so nobody sees them. Rows and ledger are
published together.

A file that changes without a new size or time isn't noticed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sources.csv import YEAR_FOLDER
from tierflow.sources.warehouse import Warehouse

FILE_BELOW_ROOT = r"([^/]+/[^/]+)$"


def files_in_years(spark: SparkSession, root: str, pattern: str, years: Sequence[int]) -> DataFrame:
    """``(path, file, length, modified)`` of the files ``<root>/<year>/<pattern>``. Their contents aren't read."""
    found = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=pattern).load(root)
    found = found.where(F.regexp_extract("path", YEAR_FOLDER, 1).isin(*map(str, years)))
    return found.select("path", F.regexp_extract("path", FILE_BELOW_ROOT, 1).alias("file"), "length", F.col("modificationTime").alias("modified"))


def load_changes(spark: SparkSession, warehouse: Warehouse, layer: str, table: str, files: DataFrame, read: Callable[[list[str]], DataFrame]) -> int:
    """Bring a table up to date with ``files``; return how many were read.

    ``read`` gets paths and returns their rows with a column ``file``. The
    first load creates the table. If no file has changed, nothing is written.
    """
    stage, ledger = warehouse.stage(spark), f"{table}_files"
    stored = f"{layer}.{ledger}" in stage.snapshot(spark).tables
    now = [tuple(r) for r in files.select("file", "length", "modified", "path").collect()]
    known = {r.file: (r.length, r.modified, r.loadNumber) for r in stage.read(spark, layer, ledger).collect()} if stored else {}
    changed = [path for file, length, modified, path in now if known.get(file, ())[:2] != (length, modified)]
    if stored and not changed and len(now) == len(known):
        return 0
    number = max((load for *_, load in known.values()), default=0) + 1
    if changed:
        stage.append(read(changed).withColumn("loadNumber", F.lit(number)), layer, table)
    listed = [(file, length, modified, number if path in set(changed) else known[file][2]) for file, length, modified, path in now]
    stage.overwrite(spark.createDataFrame(listed, "file string, length long, modified timestamp, loadNumber int"), layer, ledger)
    stage.publish(spark)
    return len(changed)


def loaded_rows(spark: SparkSession, warehouse: Warehouse, layer: str, table: str) -> DataFrame:
    """The rows of all files as last loaded, with ``file`` and ``loadNumber``."""
    snapshot = warehouse.snapshot(spark)
    current = snapshot.read(spark, layer, f"{table}_files").select("file", "loadNumber")
    return snapshot.read(spark, layer, table).join(current, ["file", "loadNumber"], "left_semi")
