"""Table rules that reshape a DataFrame: names, blanks, casts, projections, unions.

Each rule adds one projection or filter to the logical plan; Catalyst collapses
them into the scan stage, so none of them costs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.functions.names import camel_case, sanitize_names
from tierflow.functions.text import JUNK_TITLES, blank_to_null_sql


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to a safe identifier; raise if two collapse to one name."""
    return df.toDF(*sanitize_names(df.columns))


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lowerCamelCase."""
    return df.toDF(*[camel_case(c) for c in df.columns])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column and turn empty results into NULL; other types untouched.

    One projection of SQL expressions for all columns.
    """
    quoted = [f"`{f.name.replace('`', '``')}`" for f in df.schema.fields]
    exprs = [
        f"{blank_to_null_sql(f.name)} AS {q}" if isinstance(f.dataType, StringType) else q
        for f, q in zip(df.schema.fields, quoted)
    ]
    return df.selectExpr(*exprs)


def cast_columns(df: DataFrame, rules: Mapping[str, Callable[[str], Column]], strict: bool = False) -> DataFrame:
    """Replace each named column by its parsed value.

    By default text that does not fit becomes NULL. With ``strict`` the job
    fails on the first value that is neither NULL, blank nor parseable.
    """
    cols = {}
    for name, rule in rules.items():
        value = rule(name)
        if strict:
            bad = F.col(name).isNotNull() & (F.trim(F.col(name)) != "") & value.isNull()
            value = F.when(bad, F.raise_error(F.concat(F.lit(f"{name}: cannot parse "), F.col(name)))).otherwise(value)
        cols[name] = value
    return df.withColumns(cols)


def derive_optional(
    df: DataFrame, name: str, source: str, rule: Callable[[str], Column], type_name: str
) -> DataFrame:
    """Apply ``rule`` to ``source`` when that column exists, else add a typed NULL."""
    if source in df.columns:
        return df.withColumn(name, rule(source).cast(type_name))
    return df.withColumn(name, F.lit(None).cast(type_name))


def project(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select ``source -> target`` pairs in order, dropping every other column."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def keep_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` upper-cased equals ``value``; NULLs are dropped, stored case kept."""
    return df.where(F.upper(F.col(column)) == F.lit(value.upper()))


def drop_junk(df: DataFrame, column: str, junk: Iterable[str] = JUNK_TITLES) -> DataFrame:
    """Drop rows whose value is NULL or, once trimmed of spaces, one of ``junk``."""
    return df.where(~F.trim(F.col(column)).isin(*junk))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; missing columns are NULL, new ones appended in first-seen order."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by position with names from the first input."""
    return reduce(lambda a, b: a.union(b), frames)
