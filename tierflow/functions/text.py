"""Text rules shared by every layer.

Each rule is Spark SQL text evaluated as one built-in expression, so it runs
inside whole-stage code generation on the executors and never ships rows to
Python. Rules take a column name or an :class:`~tierflow.functions.sql.Sql`
fragment; the ``*_sql`` forms return fragments for composition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.sql import Sql, literal, ref

# ASCII whitespace as a regex character class: space, tab, LF, VT, FF, CR.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# Values that mark a title as junk once trimmed of spaces.
JUNK_TITLES = ("", "[]")

RANK_PREFIX = rf"^{ASCII_WS}*[0-9]+\.{ASCII_WS}*"


def blank_to_null_sql(x: str) -> Sql:
    """Trim spaces (U+0020 only) and turn an empty result into NULL."""
    r = ref(x)
    return Sql(f"CASE WHEN trim({r}) <> '' THEN trim({r}) END")


def blank_to_null_col(x: str) -> Column:
    return F.expr(blank_to_null_sql(x))


def strip_rank_prefix_sql(x: str) -> Sql:
    """Drop one leading ``<digits>.`` rank with ASCII whitespace around it, then trim spaces.

    ``1. Alder`` becomes ``Alder``; ``1917`` stays; ``2.0`` becomes ``0``;
    ``7. 2.0`` becomes ``2.0``; ``1.`` becomes the empty string.
    """
    return Sql(f"trim(regexp_replace({ref(x)}, {literal(RANK_PREFIX)}, ''))")


def strip_rank_prefix(x: str) -> Column:
    return F.expr(strip_rank_prefix_sql(x))


def match_key_sql(x: str) -> Sql:
    """Lower-cased title used to pair records across sources (accents, punctuation and inner spaces kept)."""
    return Sql(f"lower({ref(x)})")


def match_key(x: str) -> Column:
    return F.expr(match_key_sql(x))


def is_kept_title_sql(x: str) -> Sql:
    """False for NULL, empty or ``[]`` titles (after trimming spaces), else true."""
    junk = ", ".join(f"'{j}'" for j in JUNK_TITLES)
    return Sql(f"coalesce(NOT trim({ref(x)}) IN ({junk}), false)")


def is_kept_title(x: str) -> Column:
    return F.expr(is_kept_title_sql(x))


def list_items(x: str) -> Column:
    """Items of list text such as ``['drama', 'crime']``: the texts between single quotes."""
    return F.expr(f"regexp_extract_all({ref(x)}, {literal("'([^']*)'")}, 1)")


def quoted_items(x: str) -> Column:
    """The distinct items of a list text in single or double quotes, trimmed of spaces; blank ones are skipped.

    An item ends at the next quote of the kind that it began with, so ``"D'Arcy"`` is one.
    """
    either = literal("'[^']*'|" + '"[^"]*"')
    items = F.transform(F.expr(f"regexp_extract_all({ref(x)}, {either}, 0)"), lambda item: F.trim(F.substring(item, F.lit(2), F.length(item) - 2)))
    return F.array_distinct(F.filter(items, lambda item: item != ""))
