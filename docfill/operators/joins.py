"""Skew-aware equi-joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docfill.operators.skew import HotKeys, find_hot_keys

_JOIN_TYPES = ("inner", "left", "semi", "anti")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    how: str = "inner",
    row_id: str = "id",
    null_safe: bool = False,
    fans_out: bool = False,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to the selected ``columns`` of ``lookup``, using ``on`` as the join keys.

    A lookup within the session's broadcast threshold uses a plain Spark join. Otherwise, each hot
    key is salted by ``row_id`` and only that key's lookup rows are replicated. Adaptive query
    execution cannot do this when the lookup is the output of an aggregation.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        row_id: a column of ``facts`` that distinguishes rows with the same join key.
        null_safe: treat null keys as equal.
        fans_out: ``lookup`` can have many rows per key, so salt its hot keys too (inner only).
        skew_like: a cheaper DataFrame for hot key detection, such as the source table of ``facts``.
    """
    if how not in _JOIN_TYPES or (fans_out and how != "inner"):
        raise ValueError(f"unsupported join: how={how!r}, fans_out={fans_out}")
    for key in on:
        if facts.schema[key].dataType != lookup.schema[key].dataType:
            raise TypeError(f"join key {key!r} has different types on the two sides")
    if columns is not None:
        lookup = lookup.select(*on, *columns)
    lookup_columns = [name for name in lookup.columns if name not in on]
    output_columns = facts.columns + (
        lookup_columns if how in ("inner", "left") else []
    )

    join_keys = list(on)
    if not within_broadcast_limit(lookup):
        hot_fact_keys = find_hot_keys(facts if skew_like is None else skew_like, on)
        hot_lookup_keys = find_hot_keys(lookup, on) if fans_out else HotKeys(on)
        if hot_lookup_keys:
            lookup, facts = hot_lookup_keys.salt(
                lookup, facts, "_lookup_salt", lookup.columns
            )
            join_keys.append("_lookup_salt")
        if hot_fact_keys:
            facts, lookup = hot_fact_keys.salt(facts, lookup, "_fact_salt", [row_id])
            join_keys.append("_fact_salt")

    return _equi_join(facts, lookup, join_keys, how, null_safe=null_safe).select(
        *output_columns
    )


def prefilter(large_df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``large_df`` to ``keys_df`` if only ``keys_df`` is small enough to broadcast.

    This avoids a shuffle. Use it before aggregating a large table when a small load needs only a
    few of its keys.
    """
    if within_broadcast_limit(large_df) or not within_broadcast_limit(keys_df):
        return large_df
    return large_df.join(keys_df.select(*on), list(on), "semi")


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared column names, keeping one copy of each key."""
    if not null_safe:
        return left.join(right, list(on), how)
    key_aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def within_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_size(df) <= threshold


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, without scanning any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
