"""Row-level filters, flags and validation checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from docfill.functions.predicates import first_matching_label, has_text, holds, matches


class Check(NamedTuple):
    """A validation rule: reject rows matching ``fails`` with ``reason``, reporting column ``raw``."""

    reason: str
    fails: Column
    raw: str


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where each named column equals its given value. Supports predicate pushdown."""
    return df.filter(matches(conditions))


def require_key(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is neither null nor empty. Whitespace is not trimmed."""
    return df.filter(has_text(column))


def flag_rows(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Add a column that is 1 where ``condition`` is true, and 0 where it is false or null."""
    return df.withColumn(name, holds(condition).cast("int"))


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Return a single row with the ``row_count`` of ``df``, optionally filtered by ``where``."""
    filtered = df if where is None else df.filter(where)
    return filtered.agg(count("*").alias("row_count"))


def split_rejects(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, which pass every check, and rejected rows.

    Rejected rows include the ``reason`` and ``raw_value`` of their first failed check.
    """
    reason = first_matching_label({check.reason: check.fails for check in checks})
    raw_values = [
        when(col("reason") == check.reason, col(check.raw).cast("string"))
        for check in checks
    ]
    rejects = df.withColumn("reason", reason).filter(col("reason").isNotNull())
    return df.filter(reason.isNull()), rejects.withColumn(
        "raw_value", coalesce(*raw_values)
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    With ``withColumn``, the optimizer inlines a column's expression into every filter that uses
    it. A generator acts as an optimization barrier, and this one yields exactly one row per input.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))
