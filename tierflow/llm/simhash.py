"""Near-duplicate texts by SimHash fingerprints and BK-trees.

1. Each text gets a 64-bit fingerprint: a bit is set if it is set in more
   than half of the hashes of the text's word shingles.
2. Equal fingerprints are merged, so copies cost nothing from here on.
3. Two fingerprints that differ in at most ``radius`` bits agree in one of
   ``radius + 1`` bit ranges. Fingerprints are dealt out by the value of each
   range, and those that share a value are searched with a BK-tree, whose
   children are keyed by their distance from the parent. Only edges whose key
   can lead to a match are followed.
4. Linked fingerprints are joined into components across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierflow.llm.text_arrays import TextBlock, text_blocks
from tierflow.operators.graph import connected_components
from tierflow.sources.tables import scratch_root

HASH_SEED = 42
LEAF_SIZE = 24
SHARD_ROWS = 50_000
#: Prints that may share the value of a bit range before they are dealt out further.
SHARED_ROWS = 20_000
#: Share of all texts from which a fingerprint counts as common.
COMMON_SHARE = 0.001


def _single_spaced(block: TextBlock) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a block with one space after each, and where they start and end."""
    sizes = block.ends - block.starts
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if len(sizes) else sizes
    spaced = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spaced[np.repeat(starts, sizes) + within] = block.data[np.repeat(block.starts, sizes) + within]
    return spaced.tobytes(), starts, starts + sizes


def _majority_bits(hashes: np.ndarray) -> int:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit integer; 0 for a text without words."""
    out, digest = np.zeros(len(texts), np.int64), xxhash.xxh64_intdigest
    for block in text_blocks(texts):
        spaced, starts, ends = _single_spaced(block)
        starts, ends = starts.tolist(), ends.tolist()
        for row, (a, b) in enumerate(zip(block.word_offsets.tolist(), block.word_offsets[1:].tolist())):
            if a < b:
                size = min(shingle, b - a)
                hashes = [digest(spaced[i:j], HASH_SEED) for i, j in zip(starts[a : b - size + 1], ends[a + size - 1 : b])]
                out[block.first_row + row] = _majority_bits(np.array(hashes, "<u8"))
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash fingerprint of each whole text over shingles of ``shingle`` words.

    A-Z count as a-z. A text with fewer words is one shingle; one without
    words (also NULL) has fingerprint 0.
    """

    @arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle))

    return of_texts(text)


class Components:
    """Sets of linked items, numbered 0 to ``size - 1``; the smaller set joins the larger."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.members: dict[int, np.ndarray] = {}

    def link(self, items: np.ndarray) -> None:
        labels = np.unique(self.label[items])
        if len(labels) < 2:
            return
        sets = sorted((self.members.pop(int(i), np.array([i])) for i in labels), key=len)
        label = int(self.label[sets[-1][0]])
        for joined in sets[:-1]:
            self.label[joined] = label
        self.members[label] = np.concatenate(sets)


def link_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """A component label for each of ``prints`` (distinct, unsigned), linking those within ``radius`` bits.

    Builds the BK-tree and searches it with all prints in the same walk: each
    visit measures one node against all prints that may lie near its subtree.
    """
    components = Components(len(prints))
    everything = np.arange(len(prints))
    open_nodes = [(everything, everything)]
    while open_nodes:
        below, seekers = open_nodes.pop()
        if len(below) <= LEAF_SIZE:
            near = np.bitwise_count(prints[below][:, None] ^ prints[seekers][None, :]) <= radius
            for item, row in zip(below, near):
                components.link(np.append(seekers[row], item))
            continue
        node, below = below[0], below[1:]
        distance = np.bitwise_count(prints[seekers] ^ prints[node]).astype(np.int16)
        components.link(np.append(seekers[distance <= radius], node))
        key = np.bitwise_count(prints[below] ^ prints[node]).astype(np.int16)
        for edge in np.unique(key):
            follow = seekers[np.abs(distance - edge) <= radius]
            if len(follow):
                open_nodes.append((below[key == edge], follow))
    return components.label


def _link_shard(shard: pa.Table, radius: int) -> pa.Table:
    """Links among prints that share a bit range's value: each linked print with one print of its set."""
    shared, prints = (shard[c].to_numpy() for c in ("shared", "print"))
    order = np.argsort(shared, kind="stable")
    shared, prints = shared[order], prints[order]
    borders = np.flatnonzero(np.diff(shared, prepend=shared[0] - 1, append=shared[-1] + 1))
    found_src, found_dst = [], []
    for a, b in zip(borders[:-1], borders[1:]):
        if b - a > 1:
            own = prints[a:b]
            label = link_within(own.view(np.uint64), radius)
            linked = np.flatnonzero(label != np.arange(b - a))
            found_src.append(own[linked])
            found_dst.append(own[label[linked]])
    none = np.zeros(0, np.int64)
    return pa.table({"src": np.concatenate([none, *found_src]), "dst": np.concatenate([none, *found_dst])})


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column, ``print``. Not every pair is returned, but each
    is connected through the links.
    """
    ranges = _bit_ranges(range(64), radius + 1)
    shared = [F.struct(F.lit(i).alias("range"), _masked(bits).alias("shared")) for i, bits in enumerate(ranges)]
    dealt = prints.select("print", F.inline(F.array(*shared)))
    shards = max(16, prints.count() // SHARD_ROWS)

    # Too many prints may share a value. Within the radius, they also agree in one of as many ranges of their other bits.
    hot = dealt.groupBy("range", "shared").agg(F.count("print").alias("n")).where(F.col("n") > SHARED_ROWS).drop("n").checkpoint()
    if hot.take(1):
        others = [_bit_ranges([b for b in range(64) if b not in bits], radius + 1) for bits in ranges]
        again = [[F.xxhash64("shared", F.lit(j), _masked(bits)) for j, bits in enumerate(own)] for own in others]
        pieces = F.array(*[F.array(*own) for own in again])[F.col("range")]
        split = dealt.join(hot, ["range", "shared"], "left_semi").select("print", "range", F.explode(pieces).alias("shared"))
        dealt = dealt.join(hot, ["range", "shared"], "left_anti").select("print", "range", "shared").unionAll(split)
    return (
        dealt.withColumn("shard", F.pmod(F.xxhash64("shared"), F.lit(shards)))
        .groupBy("range", "shard")
        .applyInArrow(lambda shard: _link_shard(shard, radius), "src long, dst long")
    )


def _bit_ranges(bits: Sequence[int], count: int) -> list[Sequence[int]]:
    edges = [len(bits) * i // count for i in range(count + 1)]
    return [bits[a:b] for a, b in zip(edges, edges[1:])]


def _masked(bits: Iterable[int]) -> Column:
    mask = sum(1 << bit for bit in bits)
    return F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def near_duplicates(texts: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns ``(key, print, component)`` for each row of ``texts``, where
    ``component`` is the smallest key that is reachable, the row's own
    included. NULL, empty and blank texts have fingerprint 0 and form one
    group, with all that links to it. Rows with a NULL key belong to a group
    but don't name it.
    """
    spark = texts.sparkSession
    scratch_root(spark)
    printed = texts.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    owners = printed.groupBy("print").agg(F.min("key").alias("owner"), F.count(F.lit(1)).alias("n")).checkpoint()
    links = fingerprint_links(owners.select("print"), radius).distinct().checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("print")).distinct()
    nodes = owners.join(linked, "print").select(F.col("print").alias("node"), F.col("owner").alias("seed"))
    labels = connected_components(nodes, links).select(F.col("node").alias("print"), "label")
    components = owners.join(labels, "print", "left").select("print", "n", F.coalesce("label", "owner").alias("component")).checkpoint()
    # At most 1 / COMMON_SHARE prints can be common. They go to every task, so their many copies needn't meet in one.
    common = components.where(F.col("n") >= COMMON_SHARE * F.lit(max(printed.count(), 1)))
    copies = printed.join(F.broadcast(common), "print")
    others = printed.join(F.broadcast(common), "print", "left_anti").join(components, "print")
    return copies.unionByName(others).select(F.col("key").alias(key), "print", "component")
