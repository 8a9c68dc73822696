"""SQL-text building blocks for column rules.

A rule is written once as Spark SQL text and turned into a ``Column`` with a
single ``F.expr`` call. Building the same rule through nested Column calls
costs dozens of driver round trips per rule and column, which adds seconds
to planning a query over wide tables; the SQL text is parsed in one step.

A rule takes either a column name or an :class:`Sql` fragment (another
rule's text), so rules compose: ``strip_rank_prefix(blank_to_null_sql("title"))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


class Sql(str):
    """A Spark SQL expression, as opposed to a plain column name."""


def ref(x: str) -> Sql:
    """SQL text for a column name (quoted) or an expression fragment (unchanged)."""
    if isinstance(x, Sql):
        return x
    return Sql("`" + x.replace("`", "``") + "`")


def literal(text: str) -> str:
    """A raw SQL string literal (backslashes kept as written, for regular expressions)."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + text + "'"


def column(x: str) -> Column:
    """The Column for a column name or an expression fragment."""
    return F.expr(ref(x))
