"""Parse and sum monetary amounts as integers in minor currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_long_strict(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null on overflow or other input.

    A plain cast would also accept padding, and would truncate a decimal column's fractional part.
    """
    text = text.cast("string")
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def wide(amount: Column) -> Column:
    """Widen a 64-bit amount to ``decimal(38,0)`` so that sums cannot overflow."""
    return amount.cast("decimal(38,0)")


def as_total(decimal_sum: Column) -> Column:
    """Cast a sum of :func:`wide` amounts to bigint: 0 for empty input, null on overflow."""
    return coalesce(decimal_sum, lit(0)).try_cast("bigint")


def exact_sum(amount: Column) -> Column:
    """Aggregate non-null amounts into an exact bigint sum: 0 for empty input, null on overflow."""
    return as_total(F.sum(wide(amount)))
