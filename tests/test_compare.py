"""Comparing tables as bags of rows."""

from __future__ import annotations

from tierflow.operators.compare import change_counts, fingerprints, row_changes

# Made-up rows: repeats, NULLs in different places, and texts that read alike when joined.
OLD = [("a", None, 1.0), ("a", None, 1.0), (None, "a", 1.0), ("ab", "c", 2.0)]
NEW = [("a", None, 1.0), (None, "a", 1.0), ("a", "bc", 2.0), (None, None, None)]
SCHEMA = "x string, y string, z double"


def test_changes_turn_one_table_into_the_other(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    changes = {tuple(r) for r in row_changes(old, new).collect()}
    assert changes == {("delete", 1, "a", None, 1.0), ("delete", 1, "ab", "c", 2.0), ("insert", 1, "a", "bc", 2.0), ("insert", 1, None, None, None)}
    assert row_changes(old, old.repartition(3)).count() == 0


def test_counts_over_several_states(spark):
    states = [spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW, [], OLD)]
    assert [tuple(r) for r in change_counts(states).collect()] == [(0, 4, 4, 0), (1, 4, 2, 2), (2, 0, 0, 4), (3, 4, 4, 0)]
    assert [tuple(r) for r in change_counts([s.limit(0) for s in states[:2]]).collect()] == [(0, 0, 0, 0), (1, 0, 0, 0)]
    assert change_counts(states[:2], ignore=["x", "y", "z"]).collect()[1][2:] == (0, 0)


def test_fingerprints_show_one_changed_value(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame([*OLD[:3], ("ab", "d", 2.0)], SCHEMA)
    found = {r.table_name: r[1:] for r in fingerprints({"old": old, "mixed": old.repartition(4), "new": new, "none": old.limit(0)}).collect()}
    assert found["old"] == found["mixed"] and found["old"][0] == found["new"][0] and found["old"][1] != found["new"][1]
    assert found["none"] == (0, "0")
