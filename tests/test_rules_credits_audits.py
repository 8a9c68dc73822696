"""Rule, credits and audit jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest
from tierflow.plans import rule_jobs as rules


def test_typed_casts_strict_mode_fails_on_bad_text(spark):
    from pyspark.errors import PySparkException

    # Made-up rows: one castable, one with a year written as a decimal.
    rows = [("a", "2019", "7.5", "1.0", "2.0"), ("b", "2019.0", "7.5", "1.0", "2.0")]
    df = spark.createDataFrame(rows, "id string, release_year string, imdb_score string, tmdb_popularity string, tmdb_score string")
    assert rules.typed_casts_frame(df).where("id = 'b'").first()["release_year"] is None
    with pytest.raises(PySparkException):
        rules.typed_casts_frame(df, strict=True).collect()
