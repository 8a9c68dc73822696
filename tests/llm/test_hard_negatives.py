"""Hard negatives against scoring every vector for every anchor."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import hard_negatives as hn


def _mined(rows, anchors, positives=5, negatives=10):
    out = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_every_vector(spark, monkeypatch, small):
    if small:
        for name, value in (("SAMPLE_ROWS", 50), ("SHARD_ROWS", 60), ("SCORED_AT_ONCE", 16), ("ANCHOR_BLOCK", 10), ("ROWS_PER_CELL", 4)):
            monkeypatch.setattr(hn, name, value)
    made = np.random.default_rng(8)
    centres = made.normal(size=(6, 9))
    vectors = np.floor(64 * (centres[made.integers(0, 6, 900)] + 0.5 * made.normal(size=(900, 9)))).astype(int)
    vectors[200:500] = vectors[200]
    vectors[10] = 0
    rows = [(i, int(i * 7 % 4), v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, label int, v array<int>").withColumn("v", F.col("v").cast("array<double>"))
    found = hn.hard_negatives(frame, F.col("id") % 30 == 10)
    assert {tuple(r) for r in found.collect()} == _mined(rows, set(range(10, 900, 30)))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, "a", [1.0, 0.5, 0.0]), (1, "a", [1.0, 0.5]), (2, "b", [0.5, 0.25, 9.0]), (2, "b", [0.5, 0.25, 9.0]), (3, "b", None), (4, None, [1.0]),
        (5, "b", [nan, 1.0]), (6, "b", [inf]), (7, "b", [None, 1.0]), (None, "b", [1.0]), (8, "c", []), (0, "a", [1.0, 0.5, 0.0]),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "key long, kind string, vector array<float>, id string")
    vectors = hn.scaled_vectors(frame, "key", "kind", "vector", 10)
    assert {r.id for r in vectors.collect()} == {0, 1, 2, 8}
    found = [tuple(r) for r in hn.hard_negatives(vectors, F.col("id") == 0).collect()]
    # A repeated candidate is found as often as it occurs.
    assert sorted(found) == [(0, 1, 1, 2, 125, 60), (0, 1, 2, 2, 125, 60)]
    assert hn.hard_negatives(vectors.limit(0), F.col("id") == 0).count() == 0
    assert hn.hard_negatives(vectors, F.col("id") == 99).count() == 0
    with pytest.raises(ValueError, match="exact"):
        hn.build_index(vectors.withColumn("v", F.array(F.lit(1e9))))
