"""Code normalisation and reporting dimensions, as single SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.sql import Sql, literal, ref
from tierflow.functions.text import ASCII_WS

# Certification spellings that lack their dash after normalisation.
CERTIFICATION_ALIASES = {"PG13": "PG-13", "TVMA": "TV-MA", "NC17": "NC-17"}
MISSING_CERTIFICATION = "NR"

# Runtime buckets: upper edges in minutes and their labels (en dashes, U+2013).
RUNTIME_EDGES = (60, 90, 120)
RUNTIME_LABELS = ("Under 1h", "60–89 min", "90–119 min", "120+ min")
RUNTIME_UNKNOWN = "Unknown"


def normalize_code_sql(
    x: str, aliases: Mapping[str, str] = CERTIFICATION_ALIASES, default: str = MISSING_CERTIFICATION
) -> Sql:
    """Upper-case, delete ASCII whitespace, ``_`` to ``-``, map aliases; NULL or empty gives ``default``.

    The rule is idempotent: applied to its own output it returns it unchanged.
    """
    s = f"translate(regexp_replace(upper({ref(x)}), {literal(ASCII_WS + '+')}, ''), '_', '-')"
    mapped = " ".join(f"WHEN {s} = {literal(raw)} THEN {literal(code)}" for raw, code in aliases.items())
    return Sql(f"CASE WHEN {s} IS NULL OR {s} = '' THEN {literal(default)} {mapped} ELSE {s} END")


def normalize_code(x: str, aliases: Mapping[str, str] = CERTIFICATION_ALIASES, default: str = MISSING_CERTIFICATION) -> Column:
    return F.expr(normalize_code_sql(x, aliases, default))


def bin_start_sql(x: str, width: int = 10) -> Sql:
    """Start of the ``width``-wide bin, truncating toward zero (1999 -> 1990, -15 -> -10)."""
    r = ref(x)
    return Sql(f"CAST({r} - {r} % {int(width)} AS INT)")


def bin_start(x: str, width: int = 10) -> Column:
    return F.expr(bin_start_sql(x, width))


def label_ranges_sql(
    x: str,
    edges: Sequence[int] = RUNTIME_EDGES,
    labels: Sequence[str] = RUNTIME_LABELS,
    null_label: str = RUNTIME_UNKNOWN,
) -> Sql:
    """Label of the half-open range ``[edge[i-1], edge[i])`` holding the value; the last label is open-ended."""
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    r = ref(x)
    whens = " ".join(f"WHEN {r} < {int(e)} THEN {literal(label)}" for e, label in zip(edges, labels))
    return Sql(f"CASE WHEN {r} IS NULL THEN {literal(null_label)} {whens} ELSE {literal(labels[-1])} END")


def label_ranges(
    x: str,
    edges: Sequence[int] = RUNTIME_EDGES,
    labels: Sequence[str] = RUNTIME_LABELS,
    null_label: str = RUNTIME_UNKNOWN,
) -> Column:
    return F.expr(label_ranges_sql(x, edges, labels, null_label))
