"""Column-name rules and their reports."""

from __future__ import annotations

import pytest
from tierflow.plans import naming


def test_reports(spark):
    df = spark.createDataFrame([(1, 2)], "` id ` int, `2020 x` int")
    assert [tuple(r) for r in naming.sanitized_names_report(spark, df).collect()] == [(1, " id ", "id"), (2, "2020 x", "c_2020_x")]
    rows = naming.header_collision_report(spark, ["title", "movie_link", "movie link", "Movie-Link", "Title "]).collect()
    assert {r["clean_name"]: (r["raw_names"], r["header_count"]) for r in rows} == {
        "title": (["title", "Title "], 2),
        "movie_link": (["movie_link", "movie link", "Movie-Link"], 3),
    }
    assert naming.header_collision_report(spark, ["a", "b"]).count() == 0
    assert naming.camel_case_report(spark, ["a_b", "a_b", "X"]).count() == 2
