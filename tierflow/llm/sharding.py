"""Assigning rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is
no table of ranges to keep. When a shard is appended, it takes an even share
of the keys from all others, and no other key moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_STEP = np.uint64(2862933555777941757)


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (from 0) of each unsigned 64-bit key, by the published jump algorithm, for all keys at once."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving, target = np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(moving):
        shard[moving] = target
        with np.errstate(over="ignore"):
            state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((target + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key of any type, from 0 to ``shards - 1``. NULL keys share one shard."""

    @arrow_udf("int")
    def shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_shards(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def number_in_group(rows: DataFrame, group: str, key: str, name: str, parts: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    Each group is cut into ``parts`` parts by a hash of ``key``, and these are
    numbered at the same time; each part begins where the one before it ends.
    There should be few groups: their parts' row counts go to every task.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(parts)).alias("_part")
    sizes = rows.select(group, part).groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return (
        rows.select("*", part)
        .withColumn("_place", place)
        .join(F.broadcast(begins), [group, "_part"])
        .withColumn(name, F.col("_begin") + F.col("_place"))
        .drop("_part", "_place", "_begin")
    )
