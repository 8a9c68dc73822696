"""Mine hard negatives for contrastive training with an inverted multi-index.

A hard negative looks like an anchor but has another label. To be useful it
must score below the anchor's true positives, yet not by much: its inner
product with the anchor has to fall into a window below that of a positive.

The vectors are indexed by cells. Their two halves have a codebook each, and a
cell holds the vectors of one pair of code words. The inner product with the
anchor is the sum of both halves', and no half's can exceed that of its code
word by more than the anchor's length times the radius of the code word. So a
heap can visit the cells by the best score that they may hold. It stops when no
cell left can change any window; the results are exact.

Codebooks are fitted on a bounded sample, but all vectors are indexed. They are
dealt out to shards by the first half's code word. The sample also gives every
window a score that its last result reaches at least; anchors only go to shards
that can hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.sampling import hashed_sample
from tierflow.sources.tables import scratch_root

SAMPLE_ROWS = 16_384
ROWS_PER_CELL = 64
MOST_CODES = 256
SHARD_ROWS = 32_768
LEAST_SHARDS = 12
ANCHOR_BLOCK = 32_768
#: Vectors scored at a time; the bounds of a search are checked in between.
SCORED_AT_ONCE = 1_024
#: Inner products up to this size are exact in double precision.
EXACT = 1 << 53
NEVER = -(1 << 62)
FOUND = "anchor long, place int, id long, score long"


def scaled_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``(id, label, v)`` with every component as the integer ``floor(scale * x)``.

    Rows with a NULL key, label or vector, or with a component that is NULL
    or not a finite number, take no part.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    return kept.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("v"))


def _matrix(vectors: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)


def _code_words(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centres; a centre without points stays where it is."""
    points = points.astype(np.float64)
    different = np.unique(points, axis=0)
    centres = np.random.default_rng(11).permutation(different)[:count]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


@dataclass
class Codebooks:
    """Code words of both halves, with the radius around each that holds all of its vectors."""

    words: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    #: Length of the first half.
    middle: int

    @property
    def length(self) -> int:
        return self.middle + self.words[1].shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.middle], vectors[:, self.middle :]

    def bounds(self, vectors: np.ndarray, radii: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each half, the least and the greatest inner product of each vector with what each code word holds."""
        for half, words, radius in zip(self.halves(vectors), self.words, radii):
            centre, reach = half @ words.T, np.linalg.norm(half, axis=1)[:, None] * radius
            reach = reach * (1 + 1e-9) + 1e-6 + 1e-12 * np.abs(centre)
            yield centre - reach, centre + reach


@dataclass
class MultiIndex:
    """An index over all vectors: ``rows`` has ``(shard, id, label, v, first, second, r1, r2)``."""

    rows: DataFrame
    books: Codebooks
    #: Which first code words each shard holds.
    shard_codes: list[np.ndarray]
    sample_ids: np.ndarray
    sample_labels: np.ndarray
    sample_vectors: np.ndarray


def build_index(vectors: DataFrame) -> MultiIndex | None:
    """Index the rows ``(id, label, v)``; None if there are none. Short vectors are filled up with zeros.

    Raises ValueError if inner products may be too large to be exact.
    """
    spark = vectors.sparkSession
    scratch_root(spark)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count, size, longest = vectors.agg(F.count("id"), F.max(F.size("v")), F.max(square)).first()
    if not count:
        return None
    if longest >= EXACT:
        raise ValueError("the vectors are too long for exact inner products")
    length = max(size, 2)
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("v"))).cast("array<int>")
    rows = vectors.select("id", "label", filled.alias("v"))

    picked = hashed_sample(rows, "id", SAMPLE_ROWS, count).toArrow()
    sample, middle = _matrix(picked["v"], length), length // 2
    codes = int(np.clip((count / ROWS_PER_CELL) ** 0.5, 4, MOST_CODES))
    words = _code_words(sample[:, :middle], codes), _code_words(sample[:, middle:], codes)
    books = Codebooks(words, tuple(np.zeros(len(w)) for w in words), middle)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for half, centres in zip(books.halves(_matrix(batch["v"], length)), words):
                code = _nearest(half, centres)
                columns.append((pa.array(code, pa.int32()), pa.array(np.linalg.norm(half - centres[code], axis=1))))
            (first, r1), (second, r2) = columns
            yield pa.RecordBatch.from_arrays([*batch.columns, first, second, r1, r2], [*batch.schema.names, "first", "second", "r1", "r2"])

    label_type = rows.schema["label"].dataType.simpleString()
    coded = rows.mapInArrow(encode, f"id long, label {label_type}, v array<int>, first int, second int, r1 double, r2 double").checkpoint()
    sizes = np.zeros(len(words[0]), np.int64)
    for code, n, radius in coded.groupBy("first").agg(F.count("id"), F.max("r1")).collect():
        sizes[code], books.radii[0][code] = n, radius
    for code, radius in coded.groupBy("second").agg(F.max("r2")).collect():
        books.radii[1][code] = radius

    # Small code words share a shard; a large one is split over several.
    most = max(1, min(SHARD_ROWS, count // LEAST_SHARDS))
    shard_codes: list[list[int]] = [[]]
    first_shard, parts, filled_rows = np.zeros(len(sizes), int), np.ones(len(sizes), int), 0
    for code in np.flatnonzero(sizes):
        parts[code] = -(-sizes[code] // most)
        if filled_rows and filled_rows + sizes[code] > most:
            shard_codes.append([])
            filled_rows = 0
        first_shard[code] = len(shard_codes) - 1
        shard_codes[-1].append(code)
        shard_codes += [[code] for _ in range(parts[code] - 1)]
        filled_rows += sizes[code] // parts[code]
    number = F.array(*map(F.lit, first_shard.tolist()))[F.col("first")]
    split = F.array(*map(F.lit, parts.tolist()))[F.col("first")]
    dealt = coded.withColumn("shard", (number + F.pmod(F.xxhash64("id"), split)).cast("int"))
    return MultiIndex(dealt, books, [np.array(c, int) for c in shard_codes], picked["id"].to_numpy(), np.array(picked["label"].to_pylist(), object), sample)


def _best_first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _wanted(labels: np.ndarray, ids: np.ndarray, anchor: int, label, same_label: bool) -> np.ndarray:
    return ((labels == label) == same_label) & (ids != anchor)


class Shard:
    """The cells of one shard, searched for one anchor at a time."""

    def __init__(self, table: pa.Table, books: Codebooks):
        vectors = _matrix(table["v"], books.length)
        first, second = table["first"].to_numpy(), table["second"].to_numpy()
        order = np.lexsort((second, first))
        self.books, self.vectors, self.ids = books, vectors[order], table["id"].to_numpy()[order]
        self.labels = np.array(table["label"].to_pylist(), object)[order]
        cells, begin = np.unique(first[order] * len(books.words[1]) + second[order], return_index=True)
        self.cells = {int(cell): span for cell, span in zip(cells, zip(begin, np.append(begin[1:], len(order))))}
        self.codes = np.unique(first), np.unique(second)
        # The shard's own radii are at most those of the whole index.
        self.radii = tuple(np.zeros(len(w)) for w in books.words)
        for radius, code, own in zip(self.radii, (first, second), ("r1", "r2")):
            np.maximum.at(radius, code, table[own].to_numpy())

    def cells_by_bound(self, bounds: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, float, int]]:
        """Pairs of code words as ``(greatest score, least score, cell)``, by the greatest score that they may hold."""
        (low1, high1), (low2, high2) = bounds
        one = self.codes[0][np.argsort(-high1[self.codes[0]])]
        two = self.codes[1][np.argsort(-high2[self.codes[1]])]
        # Each pair is reached once: from the left in its row, and only the first of a row from above.
        heap = [(-(high1[one[0]] + high2[two[0]]), 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            yield -bound, low1[one[i]] + low2[two[j]], int(one[i] * len(low2) + two[j])
            if j + 1 < len(two):
                heappush(heap, (-(high1[one[i]] + high2[two[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(one):
                heappush(heap, (-(high1[one[i + 1]] + high2[two[0]]), i + 1, 0))

    def search(self, anchor: int, label, vector: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> list:
        """For each window from ``low`` to ``high``, the ids and scores of its ``count`` best vectors."""
        low = low.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(low)
        waiting: list[tuple[int, int]] = []

        def score() -> None:
            rows = np.concatenate([np.arange(*span) for span in waiting])
            waiting.clear()
            rows = rows[_wanted(self.labels[rows], self.ids[rows], anchor, label, same_label)]
            ids, scores = self.ids[rows], self.vectors[rows] @ vector
            for window in np.flatnonzero(low <= high):
                inside = (scores >= low[window]) & (scores <= high[window])
                if inside.any():
                    ids_now, scores_now = (np.append(a, b[inside]) for a, b in zip(best[window], (ids, scores)))
                    kept = _best_first(ids_now, scores_now, count)
                    best[window] = ids_now[kept], scores_now[kept]
                    if len(kept) == count:
                        low[window] = max(low[window], scores_now[kept[-1]])

        bounds = [(a[0], b[0]) for a, b in self.books.bounds(vector[None], self.radii)]
        for greatest, least, cell in self.cells_by_bound(bounds):
            if greatest < low.min():
                break
            span = self.cells.get(cell)
            if span and ((greatest >= low) & (least <= high)).any():
                waiting.append(span)
                if sum(end - begin for begin, end in waiting) >= SCORED_AT_ONCE:
                    score()
        if waiting:
            score()
        return best


def search(index: MultiIndex, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` vectors in every window of every anchor: ``(anchor, place, id, score)``.

    ``asked`` has one row ``(id, label, v, low, high)`` for each anchor; ``low``
    and ``high`` are arrays with the borders of its windows, and ``place`` is the
    place of a window in them. Only vectors with the anchor's label count, or only
    those with another one. Those with the anchor's id don't. A vector that is
    indexed twice can be found twice. Of equal scores, smaller ids come first.
    """
    books, codes = index.books, index.shard_codes
    ids, labels, sample = index.sample_ids, index.sample_labels, index.sample_vectors
    blocks = 1 + asked.count() // ANCHOR_BLOCK

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["v"], books.length)
            (low1, high1), (low2, high2) = books.bounds(vectors, books.radii)
            least = np.stack([low1[:, c].min(axis=1) for c in codes], axis=1) + low2.min(axis=1)[:, None]
            greatest = np.stack([high1[:, c].max(axis=1) for c in codes], axis=1) + high2.max(axis=1)[:, None]
            rows, shards, lows = [], [], []
            for row, (anchor, label, low, high) in enumerate(zip(*(batch[c].to_pylist() for c in ("id", "label", "low", "high")))):
                low, high = np.array(low, float), np.array(high, float)
                known = sample[_wanted(labels, ids, anchor, label, same_label)] @ vectors[row]
                for window in range(len(low)):
                    inside = known[(known >= low[window]) & (known <= high[window])]
                    if len(inside) >= count:
                        low[window] = np.partition(inside, -count)[-count]
                reached = (greatest[row][:, None] >= low) & (least[row][:, None] <= high) & (low <= high)
                found = np.flatnonzero(reached.any(axis=1))
                rows += [row] * len(found)
                shards += found.tolist()
                lows += [low.astype(np.int64).tolist()] * len(found)
            sent = batch.take(pa.array(rows, pa.int64()))
            columns = [pa.array(shards, pa.int32()), *(sent[c] for c in ("id", "label", "v")), pa.array(lows, pa.list_(pa.int64())), sent["high"]]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "id", "label", "v", "low", "high"])

    def find(members: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(anchors):
            shard, vectors = Shard(members, books), _matrix(anchors["v"], books.length)
            for row, (anchor, label, low, high) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "low", "high")))):
                best = shard.search(anchor, label, vectors[row], np.array(low, float), np.array(high, float), same_label, count)
                found += [(anchor, place, i, s) for place, (own, scores) in enumerate(best) for i, s in zip(own.tolist(), scores.tolist())]
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table({n: pa.array(map(int, c), k) for n, c, k in zip(("anchor", "place", "id", "score"), columns, kinds)})

    label_type = index.rows.schema["label"].dataType.simpleString()
    sent = asked.select("id", "label", "v", "low", "high").mapInArrow(
        send, f"shard int, id long, label {label_type}, v array<int>, low array<long>, high array<long>"
    )
    # Anchors beyond one block meet the shard again in another task.
    members = index.rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    anchors = sent.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = members.groupBy("shard", "block").cogroup(anchors.groupBy("shard", "block")).applyInArrow(find, FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _hundredth(value: Column) -> Column:
    """A hundredth of an integer, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """The hardest useful negatives for each anchor and positive: ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``.

    ``vectors`` has integer components, as ``scaled_vectors`` gives them. An anchor's positives are the ``positives``
    best others with its label. Negatives have another label and a score from ``least_percent`` to ``most_percent``
    of the positive's. Best means the largest inner product with the anchor, then the smaller id. If anchors share an
    id, one of them counts. A table without anchors or without positives gives an empty one.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], schema)
    one_each = index.rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "v")).alias("own"))
    anchors = one_each.select("id", "own.label", "own.v").checkpoint()
    anywhere = anchors.withColumns({"low": F.array(F.lit(NEVER)), "high": F.array(F.lit(-NEVER))})
    nearest = search(index, anywhere, True, positives).select(
        F.col("anchor").alias("id"), F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    low = -_hundredth(-least_percent * F.col("positive_score"))
    high = _hundredth(most_percent * F.col("positive_score"))
    windows = F.sort_array(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("w")
    asked = anchors.join(nearest.groupBy("id").agg(windows), "id").select("id", "label", "v", "w.low", "w.high")
    found = search(index, asked, False, negatives).select(
        F.col("anchor").alias("anchor_id"), (F.col("place") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    paired = found.join(nearest.withColumnRenamed("id", "anchor_id"), ["anchor_id", "place"])
    return paired.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
