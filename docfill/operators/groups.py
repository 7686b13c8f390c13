"""Per-key aggregation, filtering and deduplication.

All operators use partial aggregation before the shuffle, so even a very large group sends its
reducer only one row per map task. Null keys are grouped like any other value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from docfill.operators.joins import lookup_join
from docfill.operators.rows import flag_rows


def conditional_count(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    output_col: str = "matching_rows",
) -> DataFrame:
    """Count all rows per key as ``row_count`` and those matching ``condition`` as ``output_col``."""
    return (
        flag_rows(df, condition, "_flag")
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), F.sum("_flag").alias(output_col))
    )


def exclude_groups(
    df: DataFrame, keys: Sequence[str], veto: Column, row_id: str = "id"
) -> DataFrame:
    """Drop every group in which any row matches the ``veto`` predicate."""
    excluded_keys = df.filter(veto).select(*keys).distinct()
    return lookup_join(
        df, excluded_keys, keys, how="anti", row_id=row_id, null_safe=True
    )


def representative_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    veto: Column | None = None,
    *,
    where: Column | None = None,
    columns: Sequence[str] | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select the row with the lowest ``order_by`` in each group, in a single aggregation.

    Args:
        order_by: a non-null column that is unique within a group.
        veto: drop a group if any of its rows matches this predicate.
        where: keep a group only if its selected row matches this predicate. Non-matching rows are
            shuffled without their payload.
        columns: the columns to return from the selected row; defaults to all.
        measures: additional aggregates over the whole group, keyed by output column name.
    """
    measures = measures or {}
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    row = struct(*columns) if where is None else when(where, struct(*columns))
    aggregates = {"_row": min_by(row, order_by), **measures}
    group_filter = col("_row").isNotNull()
    if veto is not None:
        aggregates["_vetoes"] = count_if(veto)
        group_filter &= col("_vetoes") == 0
    return (
        df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(group_filter)
        .select(*keys, "_row.*", *measures)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus any ``measures``."""
    measures = measures or {}
    row = struct(*(name for name in df.columns if name not in keys))
    aggregates = {"_row": max_by(row, struct(*order_by)), **measures}
    return (
        df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *(name if name in keys else f"_row.{name}" for name in df.columns),
            *measures,
        )
    )
