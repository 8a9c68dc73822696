"""The warehouse: snapshots, schema guard, batches, formats and file counts."""

from __future__ import annotations

import math
import os
import random

import pytest

from tierflow.operators.frame import cast_columns
from tierflow.functions.parse import int_text
from tierflow.sources.tables import create_text, read_text


def test_cast_columns_strict(spark):
    from pyspark.errors import PySparkException

    # Made-up values: one integer, one blank, one that does not fit.
    df = spark.createDataFrame([("1",), (" ",), ("x",)], "y string")
    assert [r["y"] for r in cast_columns(df, {"y": int_text}).collect()] == [1, None, None]
    with pytest.raises(PySparkException):
        cast_columns(df, {"y": int_text}, strict=True).collect()
    assert cast_columns(df.where("y <> 'x'"), {"y": int_text}, strict=True).count() == 2


def test_only_one_writer_creates_a_file(spark, tmp_path):
    path = f"file:{tmp_path}/folder/name"
    assert create_text(spark, path, "é") and not create_text(spark, path, "b") and read_text(spark, path) == "é"
    assert os.listdir(tmp_path / "folder") == ["name"]
