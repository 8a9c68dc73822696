"""Record matching between two sources.

The id-else-natural-key match is an OR join, which Spark can only run as a
nested-loop join. Its two arms are mutually exclusive (one needs a left id,
the other needs none), so :func:`match_with_fallback` turns it into a single
equi-join on a tagged key: each left row carries the key of the one arm it
may use, and each right row is offered once under each arm. That is one
shuffle per side, and NULL keys never reach a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_ARM = "id"
_KEY_ARM = "key"


def attach_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join; rows without a lookup entry keep NULLs."""
    return df.join(lookup, on, "left")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def match_with_fallback(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    keys: Sequence[str],
    right_prefix: str = "r_",
) -> DataFrame:
    """Left join where a row with an id matches on the id only, and a row without one on ``keys``.

    * A left row with a non-NULL id pairs with every right row of that id (it
      may fan out) and never falls back to ``keys``.
    * A left row with a NULL id pairs with right rows equal on all ``keys``;
      NULL key values never match.
    * Left rows without a partner appear once with NULL right columns; right
      rows without a partner are dropped.

    Right columns come back renamed with ``right_prefix``; ``__arm`` tells
    which arm matched (``id``, ``key`` or NULL when unmatched).
    """
    n = max(1, len(keys))
    lid = _q(left_id)
    l_keys = [f"coalesce(CAST({lid} AS STRING), CAST({_q(keys[0])} AS STRING)) AS __k0"]
    l_keys += [
        f"CASE WHEN {lid} IS NULL THEN CAST({_q(k)} AS STRING) ELSE '' END AS __k{i}" for i, k in enumerate(keys[1:], 1)
    ]
    arm = f"CASE WHEN {lid} IS NULL THEN '{_KEY_ARM}' ELSE '{_ID_ARM}' END AS __arm"
    l = left.selectExpr("*", arm, *l_keys)

    renamed_cols = [right_prefix + c for c in right.columns]
    renamed = right.selectExpr(*[f"{_q(c)} AS {_q(right_prefix + c)}" for c in right.columns])
    rid = f"CAST({_q(right_prefix + right_id)} AS STRING)"
    # Each right row is offered once per arm from a single pass over the right side:
    # an array of two offers is exploded, and offers with a NULL key are dropped.
    id_offer = f"named_struct('arm', '{_ID_ARM}', " + ", ".join(
        [f"'k0', {rid}"] + [f"'k{i}', ''" for i in range(1, n)]
    ) + ")"
    key_offer = f"named_struct('arm', '{_KEY_ARM}', " + ", ".join(
        f"'k{i}', CAST({_q(right_prefix + k)} AS STRING)" for i, k in enumerate(keys)
    ) + ")"
    offers = (
        renamed.selectExpr("*", f"explode(array({id_offer}, {key_offer})) AS __offer")
        .selectExpr("*", "__offer.arm AS __rarm", *[f"__offer.k{i} AS __k{i}" for i in range(n)])
        .drop("__offer")
        .where(" AND ".join(f"__k{i} IS NOT NULL" for i in range(n)))
    )

    cond = " AND ".join([f"l.__k{i} = r.__k{i}" for i in range(n)] + ["l.__arm = r.__rarm"])
    joined = l.alias("l").join(offers.alias("r"), F.expr(cond), "left")
    out = [f"l.{_q(c)}" for c in left.columns] + [f"r.{_q(c)}" for c in renamed_cols] + ["r.__rarm AS __arm"]
    return joined.selectExpr(*out)


def prefer_source(primary: Column, fallback: Column) -> Column:
    """First non-NULL of the two; each field falls back on its own."""
    return F.coalesce(primary, fallback)


def flag_match(witness: Column) -> Column:
    """Never-NULL flag: true when the witness column (the right id) is not NULL."""
    return witness.isNotNull()
