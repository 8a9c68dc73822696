"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt out to shards by the nearest of some pivots. In each shard, a
tree splits them by their distance from a vantage point into a near and a far
half, again and again. A search leaves out a half, or a whole shard, if the
triangle inequality, given the nearest vectors known so far, says that it can
hold no nearer one.

A further coordinate gives all vectors the same length. Then the largest
inner product is the smallest distance, for which the inequality holds.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.sampling import hashed_sample
from tierflow.sources.tables import scratch_root

LEAF_SIZE = 128
SHARD_ROWS = 65_536
LEAST_SHARDS = 16
#: Pivots at most; cells with more vectors than a shard takes have several shards.
MOST_CELLS = 1_024
SAMPLE_ROWS = 8_192
QUERY_BLOCK = 65_536
QUERIES_AT_ONCE = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, summed in the same order for each pair, so that equal vectors have equal ones."""
    return np.einsum("ad,bd->ab", a, b)


class VantageTree:
    """One shard's tree. Node ``i`` covers the points from ``begin[i]`` to ``end[i]``; leaves have no vantage point."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, radius: np.ndarray, longest: float):
        #: Columns of ``nodes``: begin, end, vantage point, near child, far child; the last three -1 in a leaf.
        self.ids, self.vectors, self.nodes, self.radius, self.longest = ids, vectors, nodes, radius, float(longest)

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, longest: float, copies: int) -> VantageTree:
        """``longest`` is at least the length of every vector. Of equal vectors, only the ``copies`` smallest ids
        are kept: others can't be among so many nearest."""
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        first = np.flatnonzero(new)
        rank = np.arange(len(ids)) - first[np.cumsum(new) - 1]
        ids, vectors = ids[rank < copies], vectors[rank < copies]
        lifted = _lifted(vectors, longest)

        random, order = np.random.default_rng(5), np.arange(len(ids))
        nodes, radius, open_nodes = [[0, len(ids), -1, -1, -1]], [0.0], [0]
        while open_nodes:
            node = open_nodes.pop()
            begin, end = nodes[node][:2]
            if end - begin <= LEAF_SIZE:
                continue
            own = order[begin:end]
            vantage = int(random.choice(own))
            distance = np.linalg.norm(lifted[own] - lifted[vantage], axis=1)
            border = float(np.median(distance))
            near = distance <= border
            if near.all():
                near = distance < border
                border = float(distance[near].max(initial=0.0))
            if not near.any():
                continue
            order[begin:end] = np.concatenate([own[near], own[~near]])
            middle = begin + int(near.sum())
            nodes[node][2:] = [vantage, len(nodes), len(nodes) + 1]
            radius[node] = border
            open_nodes += [len(nodes), len(nodes) + 1]
            nodes += [[begin, middle, -1, -1, -1], [middle, end, -1, -1, -1]]
            radius += [0.0, 0.0]
        place = np.argsort(order)
        nodes = np.array(nodes)
        inner = nodes[:, 2] >= 0
        nodes[inner, 2] = place[nodes[inner, 2]]
        return VantageTree(ids[order], vectors[order], nodes, np.array(radius), longest)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, vectors=self.vectors, nodes=self.nodes, radius=self.radius, longest=self.longest)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> VantageTree:
        return VantageTree(**np.load(io.BytesIO(data)))

    def search(self, own_ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest of each query, nearest first; id -1 where there are fewer.

        A half is left out if it lies further away than ``factor`` times the distance of the last of the nearest.
        """
        squares = (queries**2).sum(axis=1) + self.longest**2
        best = np.full((len(queries), count), -np.inf)
        best_ids = np.full((len(queries), count), -1, np.int64)
        # First only down to the nearest leaf, for a bound that the full search starts with.
        for bounded in (False, True):
            start = best[:, -1].copy()
            best[:], best_ids[:] = -np.inf, -1
            open_nodes = [(0, np.arange(len(queries)))]
            while open_nodes:
                node, asking = open_nodes.pop()
                begin, end, vantage, near_child, far_child = self.nodes[node]
                if vantage < 0:
                    self._look(begin, end, asking, own_ids, queries, best, best_ids)
                    continue
                product = _products(queries[asking], self.vectors[vantage][None])[:, 0]
                gap = np.sqrt(np.maximum(squares[asking] - 2 * product, 0)) - self.radius[node]
                if bounded:
                    last = np.maximum(best[asking, -1], start[asking])
                    reach = factor * np.sqrt(np.maximum(squares[asking] - 2 * last, 0)) + 1e-9
                    inside, outside = gap <= reach, -gap <= reach
                else:
                    inside, outside = gap <= 0, gap > 0
                open_nodes += [(child, asking[go]) for child, go in ((far_child, outside), (near_child, inside)) if go.any()]
        return best_ids, best

    def _look(self, begin, end, asking, own_ids, queries, best, best_ids) -> None:
        ids = self.ids[begin:end]
        products = _products(queries[asking], self.vectors[begin:end])
        products[ids[None, :] == own_ids[asking, None]] = -np.inf
        better = np.flatnonzero((products >= best[asking, -1:]).any(axis=1))
        if not len(better):
            return
        rows = asking[better]
        merged = np.concatenate([best[rows], products[better]], axis=1)
        merged_ids = np.concatenate([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((merged_ids, -merged), axis=-1)[:, : best.shape[1]]
        best[rows], best_ids[rows] = np.take_along_axis(merged, order, 1), np.take_along_axis(merged_ids, order, 1)
        best_ids[best == -np.inf] = -1


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


@dataclass
class VectorIndex:
    """Trees of all vectors: ``trees`` has the rows ``(shard, tree)``, written to the checkpoint folder."""

    trees: DataFrame
    #: Centre of each cell, the greatest distance of its vectors from it, and its first shard and number of shards.
    pivots: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    longest: float
    #: Some vectors, whose scores tell how near the nearest ones are at least.
    sample_ids: np.ndarray
    sample: np.ndarray

    def shards_for(self, own_ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the queries that it may hold one of the ``count`` nearest of."""
        known = _products(queries, self.sample)
        known[self.sample_ids[None, :] == own_ids[:, None]] = -np.inf
        least = np.partition(known, -count, axis=1)[:, -count] if known.shape[1] >= count else np.full(len(queries), -np.inf)
        squares = (queries**2).sum(axis=1) + self.longest**2
        reach = factor * np.sqrt(np.maximum(squares - 2 * least, 0)) + 1e-9
        from_pivot = np.sqrt(np.maximum(squares[:, None] - 2 * _products(queries, self.pivots[:, :-1]), 0))
        for cell in np.flatnonzero(self.parts):
            asking = np.flatnonzero(from_pivot[:, cell] - self.radii[cell] <= reach)
            for part in range(self.parts[cell]):
                yield int(self.first[cell] + part), asking


def _filled(vector: str, length: int) -> Column:
    """The vector with exactly ``length`` components; missing ones are zero."""
    double = F.col(vector).cast("array<double>")
    return F.slice(F.concat(double, F.array_repeat(F.lit(0.0), length)), 1, length)


def build_index(vectors: DataFrame, key: str, vector: str, neighbours: int) -> VectorIndex | None:
    """Index the vectors by cells around sampled pivots, with one tree or more for each; None if there are none.

    ``neighbours`` is the most that a search will ask for. Vectors that are
    not ``usable`` take no part. Missing components of short ones count as
    zero. Keys are integers; rows with a NULL key take no part.
    """
    scratch_root(vectors.sparkSession)
    usable_rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
    square = F.aggregate(F.col(vector).cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    count, longest, length = usable_rows.agg(F.count(key), F.sqrt(F.max(square)), F.max(F.size(vector))).first()
    if not count:
        return None
    rows = usable_rows.select(F.col(key).cast("long").alias("id"), _filled(vector, length).alias("v"))
    picked = hashed_sample(rows, "id", SAMPLE_ROWS, count).toArrow()
    if not len(picked):
        picked = rows.limit(1).toArrow()
    sample_ids, sample = picked["id"].to_numpy(), _matrix(picked["v"])
    cells = max(LEAST_SHARDS, min(MOST_CELLS, -(-count // SHARD_ROWS)))
    pivots = _lifted(np.unique(np.random.default_rng(7).permutation(sample)[:cells], axis=0), longest)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _lifted(_matrix(batch["v"]), longest)
            cell = ((pivots**2).sum(axis=1) - 2 * own @ pivots.T).argmin(axis=1)
            distance = np.linalg.norm(own - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)], ["id", "v", "cell", "distance"])

    located = rows.mapInArrow(locate, "id long, v array<double>, cell int, distance double").checkpoint()
    radii, parts = np.zeros(len(pivots)), np.zeros(len(pivots), int)
    for cell, held, radius in located.groupBy("cell").agg(F.count("id"), F.max("distance")).collect():
        radii[cell], parts[cell] = radius * (1 + 1e-9) + 1e-6, -(-held // SHARD_ROWS)
    first = np.cumsum(parts) - parts

    def build(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(shard["id"].to_numpy(), _matrix(shard["v"]), longest, neighbours + 1)
        return pa.table({"shard": shard["shard"][:1], "tree": pa.array([tree.to_bytes()], pa.binary())})

    of_cell = lambda numbers: F.array(*map(F.lit, np.maximum(numbers, 0).tolist()))[F.col("cell")]
    shard = (of_cell(first) + F.pmod(F.xxhash64("id"), of_cell(np.maximum(parts, 1)))).cast("int")
    trees = located.withColumn("shard", shard).groupBy("shard").applyInArrow(build, "shard int, tree binary").checkpoint()
    return VectorIndex(trees, pivots, radii, first, parts, float(longest), sample_ids, sample)


def nearest(index: VectorIndex | None, queries: DataFrame, key: str, vector: str, count: int, factor: float = 1.0) -> DataFrame:
    """The ``count`` indexed vectors with the largest inner product for each query, except the one with its own key.

    Returns ``(query_id, rank, vec_id, score)``; of equally near ones the
    smaller id comes first. ``factor`` 1 is exact. Smaller ones leave out more
    shards and more of each tree, and may miss some neighbours. A query only
    goes to the shards that may hold a near vector, with at most about
    ``QUERY_BLOCK`` others at a time. Components beyond those of the index count for nothing.
    """
    schema = "query_id long, vec_id long, score double"
    if index is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = queries.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), _filled(vector, index.sample.shape[1]).alias("v")
    )
    blocks = 1 + asked.count() // QUERY_BLOCK
    trees, bounds = index.trees, replace(index, trees=None)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                own = batch.slice(start, QUERIES_AT_ONCE)
                for shard, asking in bounds.shards_for(own["id"].to_numpy(), _matrix(own["v"]), count, factor):
                    sent = own.take(pa.array(asking))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(asking), shard), pa.int32()), *sent.columns], ["shard", "id", "v"])

    def find(members: pa.Table, asking: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for data in members["tree"] if len(asking) else []:
            ids = asking["id"].to_numpy()
            found, score = VantageTree.from_bytes(data.as_py()).search(ids, _matrix(asking["v"]), count, factor)
            row, place = np.nonzero(found >= 0)
            parts.append((ids[row], found[row, place], score[row, place]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    sent = asked.mapInArrow(send, "shard int, id long, v array<double>").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    spread = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = spread.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(find, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
