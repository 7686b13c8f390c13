"""Column predicates for keys and codes."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    translate,
    when,
)


def matches(expected_values: Mapping[str, object]) -> Column:
    """Check that every named column equals its expected value. Nulls never match."""
    equalities = (col(name) == value for name, value in expected_values.items())
    return reduce(operator.and_, equalities, lit(True))


def has_text(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. A single space counts as non-empty.

    Uses the length because a comparison with '' would be pushed down to the source database,
    and databases that pad with spaces treat ' ' as empty.
    """
    return isnotnull(text) & (octet_length(text) > 0)


def normalize_for_loose_match(text: Column | str) -> Column:
    """Trim trailing spaces and lowercase A-Z, mimicking many database collations."""
    text = rtrim(text)
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        ascii_lowered
    )


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    (label, condition), *rest = cases.items()
    result = when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its label if true, otherwise null."""
    return array(*(when(condition, label) for label, condition in cases.items()))
