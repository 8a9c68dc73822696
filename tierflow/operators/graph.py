"""Connected components of large graphs as iterated joins and aggregations.

Nodes are numbered in the order of their ``seed`` values, so that rounds handle
short numbers only. Each node carries a label: its own number, or nothing for helper
nodes (such as a title that links the people credited on it). Every round

1. sends each label that changed in the round before across the node's edges and keeps the smallest label
   seen (a join of the edges with the labels and a min aggregation, which is
   combined before the shuffle, so a node with millions of edges ships one
   partial minimum per task), and
2. jumps each label to the label of the node that owns it, which halves
   long chains and makes the number of rounds grow with the log of the
   component diameter instead of the diameter.

Rounds stop when no label changes. Every round's labels are checkpointed
to the cluster's checkpoint folder, which cuts the lineage and lets a lost
executor recompute one round instead of all of them.

Pairs within a group are never emitted: a shared key becomes a helper node
with one edge per member, so a key held by a third of all rows adds that
many edges, not the square of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sources.tables import scratch_root


#: Share of all nodes from which a component counts as large.
COMMON_SHARE = 0.001
#: Up to this many changed labels go to every task, so that the edges stay where they are.
FEW_CHANGES = 100_000


def _undirected(edges: DataFrame) -> DataFrame:
    fwd = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.unionByName(back).distinct()


def _with_value(labels: DataFrame, values: DataFrame, common: DataFrame) -> DataFrame:
    """Add what ``values`` has for each label, or NULL.

    The values of ``common`` labels go to every task, as the nodes of a large component would all meet in one.
    """
    known = labels.join(F.broadcast(common.join(values, "label", "left")), "label")
    return known.unionByName(labels.join(F.broadcast(common), "label", "left_anti").join(values, "label", "left"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest seed of its connected component.

    ``nodes`` has columns ``node`` (any orderable type, unique) and ``seed``
    (orderable, unique among non-NULL values, NULL for helper nodes).
    ``edges`` has ``src`` and ``dst`` of the node type and is read as
    undirected. Returns ``(node, label)``; helper nodes in a component
    without any seed get a NULL label. Labels only ever get smaller, so the
    rounds come to an end.
    """
    spark = nodes.sparkSession
    scratch_root(spark)
    numbered = nodes.select("node", "seed").orderBy(F.col("seed").asc_nulls_last(), "node")
    numbered = numbered.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    ends = edges.join(numbered.select(F.col("node").alias("src"), F.col("number").alias("from")), "src")
    ends = ends.join(numbered.select(F.col("node").alias("dst"), F.col("number").alias("to")), "dst")
    adj = _undirected(ends.select(F.col("from").alias("src"), F.col("to").alias("dst"))).checkpoint()
    labels = numbered.select(F.col("number").alias("node"), F.when(F.col("seed").isNotNull(), F.col("number")).alias("label"))
    changed, count = labels.where(F.col("label").isNotNull()), numbered.count()
    # At most 1 / COMMON_SHARE labels can be common.
    least_common = max(2, int(COMMON_SHARE * count))
    while True:
        news = changed.select(F.col("node").alias("b"), "label")
        sent = adj.join(F.broadcast(news) if count <= FEW_CHANGES else news, "b").select(
            F.col("a").alias("node"), "label", F.lit(None).cast("long").alias("prev")
        )
        # Each node's own row carries its previous label, so changes are seen without another join.
        own = labels.select("node", "label", F.col("label").alias("prev"))
        spread = own.unionByName(sent).groupBy("node").agg(
            F.min("label").alias("label"), F.min("prev").alias("prev")
        )
        spread = spread.checkpoint()
        # Jump: take the label of the node whose number is the current label. Most of these keep theirs.
        moves = spread.where(F.col("label") != F.col("node")).select(F.col("node").alias("label"), F.col("label").alias("next"))
        common = spread.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_common).select("label")
        jumped = _with_value(spread, moves, common).select("node", F.coalesce("next", "label").alias("label"), "prev").checkpoint()
        changed = jumped.where(~F.col("label").eqNullSafe(F.col("prev")))
        count = changed.count()
        labels = jumped.drop("prev")
        if count == 0:
            break
    seeds = numbered.where(F.col("seed").isNotNull()).select(F.col("number").alias("label"), "seed")
    found = _with_value(labels, seeds, common).select(F.col("node").alias("number"), F.col("seed").alias("label"))
    return found.join(numbered.select("number", "node"), "number").select("node", "label")


def component_sizes(labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of seeded nodes sharing the label."""
    seeded = labels.join(nodes.where(F.col("seed").isNotNull()).select("node"), "node")
    sizes = seeded.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return seeded.join(sizes, "label")
