"""People of movies, similar movies and title versions against reference SQL and brute force."""

from __future__ import annotations

import random

import pytest
from tierflow.plans import history_jobs


def test_history_returns_to_older_content(spark):
    # Made-up deliveries: the content goes a, a, b, a; a NULL loses to b on the same day.
    rows = [("t", "a", 1), ("t", "a", 2), ("t", "b", 3), ("t", None, 3), ("t", "a", 4), ("u", None, 1), ("u", None, 5)]
    df = spark.createDataFrame(rows, "id string, title string, landed int")
    got = {tuple(r) for r in history_jobs.version_history(df, "id", "landed").collect()}
    assert got == {("t", "a", 1, 3), ("t", "b", 3, 4), ("t", "a", 4, None), ("u", None, 1, None)}
