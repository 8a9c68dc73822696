"""The tagged-key match equals the plain id-else-key OR join on random rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierflow.operators.dedup import keep_best
from tierflow.operators.match import match_with_fallback

IDS = st.sampled_from([None, "", "tt1", "tt2", "tt3"])
NAMES = st.sampled_from([None, "a", "b", "c"])
YEARS = st.sampled_from([None, 2000, 2001])

LEFT = st.lists(st.tuples(IDS, NAMES, YEARS), max_size=12)
RIGHT = st.lists(st.tuples(IDS, NAMES, YEARS, st.integers(0, 3)), max_size=12)


def brute_force(left, right):
    out = []
    for i, (lid, lname, lyear) in enumerate(left):
        hits = [
            r
            for r in right
            if (lid is not None and lid == r[0])
            or (lid is None and lname is not None and lname == r[1] and lyear is not None and lyear == r[2])
        ]
        if hits:
            out += [(i, lid, lname, lyear, *h) for h in hits]
        else:
            out.append((i, lid, lname, lyear, None, None, None, None))
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=LEFT, right=RIGHT)
def test_match_equals_or_join(spark, left, right):
    l_df = spark.createDataFrame([(i, *row) for i, row in enumerate(left)], "i int, id string, name string, year int")
    r_df = spark.createDataFrame(right, "id string, name string, year int, v int")
    got = match_with_fallback(l_df, r_df, "id", "id", ["name", "year"]).drop("__arm")
    assert Counter(tuple(r) for r in got.collect()) == brute_force(left, right)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(NAMES, YEARS, st.integers(0, 5), st.integers(0, 5)), max_size=30),
       parts=st.integers(1, 6))
def test_keep_best_one_row_per_key_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "name string, year int, score int, tie int").repartition(parts)
    best = keep_best(df, ["name", "year"], ["score", "tie"]).collect()
    keys = Counter((r["name"], r["year"]) for r in best)
    assert set(keys.values()) <= {1}
    assert set(keys) == {(n, y) for n, y, _, _ in rows}
    for r in best:
        group = [(s, t) for n, y, s, t in rows if (n, y) == (r["name"], r["year"])]
        assert (r["score"], r["tie"]) == min(group)
