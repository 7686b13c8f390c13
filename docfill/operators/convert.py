"""DataFrame-level conversions between source strings and typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docfill.functions.amounts import parse_long_strict
from docfill.functions.times import epoch_millis, parse_timestamp_ntz
from docfill.operators.rows import compute_once


def columns_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string, preserving nulls."""
    return df.withColumns({name: col(name).cast("string") for name in columns})


def to_strict_long(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Parse integer strings as bigint, in place or ``into`` a new column; null if invalid."""
    return compute_once(df, **{into or column: parse_long_strict(col(column))})


def to_epoch_millis(
    df: DataFrame, column: str, time_zone: str, into: str | None = None
) -> DataFrame:
    """Convert local times in ``time_zone`` to epoch milliseconds: 0 if missing, null if invalid."""
    return compute_once(df, **{into or column: epoch_millis(col(column), time_zone)})


def with_valid_time(df: DataFrame, column: str, into: str) -> DataFrame:
    """Parse ``column`` as a ``timestamp_ntz`` named ``into``, keeping only rows with a valid time."""
    return compute_once(df, **{into: parse_timestamp_ntz(col(column))}).filter(
        col(into).isNotNull()
    )
