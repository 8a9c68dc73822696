"""Source tables, small shared files, and the folder for intermediate tables.

Source tables are Parquet files or folders named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_TITLES = "catalog_titles"
CATALOG_CREDITS = "catalog_credits"
RATING_MERGED = "rating_merged"
RATING_MOVIES = "rating_movies"
RATING_DETAILS = "rating_details"
RAW_TABLES = (CATALOG_TITLES, CATALOG_CREDITS, RATING_MERGED, RATING_MOVIES, RATING_DETAILS)


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_SCHEMAS: dict[tuple[str, int, int], str] = {}
#: Folders that ``run_folder`` gave out.
_RUN_FOLDERS: set[str] = set()


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table; column pruning and filters reach the Parquet reader.

    For a single-file table the schema read from its footer is remembered per
    path, modification time and length, so repeated reads of an unchanged
    file skip the schema-inference job.
    """
    path = source_path(root, name)
    jvm, fs, hpath = _jvm_fs(spark, path)
    status = fs.getFileStatus(hpath)
    if not status.isFile():
        # A folder's modification time is not kept by every store: infer every time.
        return spark.read.parquet(path)
    key = (path, int(status.getModificationTime()), int(status.getLen()))
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema.json()
    return spark.read.schema(StructType.fromJson(json.loads(_SCHEMAS[key]))).parquet(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole text, or return False if there is one already.

    Of several writers at once only one succeeds.
    """
    jvm, fs, target = _jvm_fs(spark, path)
    fs.mkdirs(target.getParent())
    unfinished = f"{path}.{uuid.uuid4().hex}.tmp"
    if fs.getScheme() == "file":
        with open(local_path(unfinished), "x", encoding="utf-8") as file:
            file.write(text)
        try:
            # Unlike renaming, linking fails if the target exists.
            os.link(local_path(unfinished), local_path(path))
        except FileExistsError:
            return False
        finally:
            os.unlink(local_path(unfinished))
        return True
    source = jvm.org.apache.hadoop.fs.Path(unfinished)
    out = fs.create(source, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        fs.delete(source, False)
        return False
    return True


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    _, fs, path = _jvm_fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    jvm, fs, target = _jvm_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which also holds intermediate tables.

    Read from the session. Where it is unset, a local run gets a private
    temporary folder, and a cluster raises ValueError.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        current = tempfile.mkdtemp(prefix="tierflow-checkpoint-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables and files."""
    base = scratch_root(spark)
    folder = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _RUN_FOLDERS.add(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that came from ``run_folder`` in this run, once nothing reads it any more."""
    if folder not in _RUN_FOLDERS:
        raise ValueError(f"{folder} was not made in this run")
    _RUN_FOLDERS.remove(folder)
    _, fs, path = _jvm_fs(spark, folder)
    fs.delete(path, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files are removed when it ends, not when Spark happens to collect garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_path(path: str) -> str:
    """The plain path of a ``file:`` URI or a plain path."""
    return path[len("file:"):] if path.startswith("file:") else path
