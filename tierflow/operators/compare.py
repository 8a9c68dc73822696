"""Compare tables as bags of rows: repeats count, the order of rows doesn't, and NULL equals NULL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.frame import union_all


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns ``before`` into ``after``: ``change`` (delete or insert), ``copies``, and the columns of the row.

    One row for each distinct row that the two hold a different number of
    times. Equal rows are counted before the shuffle.
    """
    both = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    counted = both.groupBy(*[F.col(f"`{c}`") for c in before.columns]).agg(F.sum("__n").alias("__n")).where(F.col("__n") != 0)
    change = F.when(F.col("__n") < 0, "delete").otherwise("insert")
    return counted.select(change.alias("change"), F.abs("__n").alias("copies"), *[F.col(f"`{c}`") for c in before.columns])


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row. Which columns are NULL counts, too."""
    named = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(seed), *named, *[c.isNull() for c in named])


def change_counts(states: Sequence[DataFrame], ignore: Sequence[str] = ()) -> DataFrame:
    """Rows of each state of a table, and how many were added and removed since the one before it.

    Returns ``(state, row_count, rows_added, rows_removed)``; states count from
    0, and the first follows an empty one. Rows are told apart by two 64-bit
    hashes of all columns but ``ignore``, so long texts are not shuffled.
    """
    columns = [c for c in states[0].columns if c not in ignore]
    parts = [s.select(row_hash(columns).alias("a"), row_hash(columns, 1).alias("b"), F.lit(i).alias("state")) for i, s in enumerate(states)]
    held = [F.count(F.when(F.col("state") == i, 1)).alias(f"n{i}") for i in range(len(states))]
    counted = union_all(parts).groupBy("a", "b").agg(*held)
    sums = []
    for i in range(len(states)):
        more = F.col(f"n{i}") - (F.col(f"n{i - 1}") if i else F.lit(0))
        changed = [F.sum(F.greatest(sign * more, F.lit(0))) for sign in (1, -1)]
        total = [F.coalesce(c, F.lit(0)).cast("long") for c in (F.sum(f"n{i}"), *changed)]
        sums.append(F.struct(F.lit(i).alias("state"), *[t.alias(n) for t, n in zip(total, ("row_count", "rows_added", "rows_removed"))]))
    return counted.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))


def fingerprints(tables: Mapping[str, DataFrame], ignore: Sequence[str] = ()) -> DataFrame:
    """``(table_name, row_count, fingerprint)``: tables with the same rows have the same fingerprint, in any order.

    The fingerprint is the sum of the hashes of all rows, so one changed value shows even if the counts agree.
    """
    parts = []
    for name, table in tables.items():
        hashed = table.select(row_hash([c for c in table.columns if c not in ignore]).cast("decimal(20,0)").alias("h"))
        parts.append(hashed.agg(F.lit(name).alias("table_name"), F.count("h").alias("row_count"), F.coalesce(F.sum("h"), F.lit(0)).cast("string").alias("fingerprint")))
    return union_all(parts)
