"""Pushdown key predicates for data skipping on sorted tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

_MAX_RANGES = 64


def build_key_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate matching every non-null ``column`` value in ``keys_df``.

    Small key sets use equality checks. Larger ones are covered by a bounded number of ranges.
    """
    value = col(column)
    non_null_keys = keys_df.select(column).dropna()
    sampled_keys = [
        row[0] for row in non_null_keys.orderBy(xxhash64(column)).take(_MAX_RANGES)
    ]
    if len(sampled_keys) < _MAX_RANGES:
        return _any_of([value == key for key in sampled_keys])
    range_no = size(F.filter(lit(sampled_keys), lambda boundary: boundary < value))
    ranges = (
        non_null_keys.groupBy(range_no.alias("range_no"))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return _any_of([value.between(low, high) for _, low, high in ranges])


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
