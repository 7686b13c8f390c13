"""Single-pass approximate quantiles of 64-bit integers, and quantile-based key ranges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    try_element_at,
    when,
)

from docfill.operators.skew import bigint_array

_SMALLEST_SKETCH, _LARGEST_SKETCH = 200, 65_535
_MERGE_GROUPS = 512

# A KLL sketch of size k has a rank error of about 1 / k; this adds a 10x safety margin.
_SKETCH_SIZE_TIMES_ERROR = 10
MIN_RANK_ERROR = _SKETCH_SIZE_TIMES_ERROR / _LARGEST_SKETCH

_SAMPLED_ROWS_PER_RANGE = 20


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the exact non-null ``row_count`` and an array of approximate ``quantiles`` per key.

    Every quantile is an actual input value, even above 2**53, where ``percentile_approx`` loses
    precision. Per-task sketches are merged in two stages so no single reducer receives them all.
    """
    if rank_error < MIN_RANK_ERROR:
        raise ValueError(
            f"no sketch can promise a rank error below {MIN_RANK_ERROR:.2g}"
        )
    sketch_size = max(int(_SKETCH_SIZE_TIMES_ERROR / rank_error), _SMALLEST_SKETCH)
    ranks = expr(
        f"array({', '.join(f'{float(probability)!r}D' for probability in probabilities)})"
    )
    return (
        df.filter(col(column).isNotNull())
        .select(
            *keys, column, (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
        )
        .groupBy(*keys, "_merge_group")
        .agg(
            kll_sketch_agg_bigint(column, sketch_size).alias("sketch"),
            count("*").alias("row_count"),
        )
        .groupBy(*keys)
        .agg(
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(col("row_count") > 0)
        .select(
            *keys,
            "row_count",
            kll_sketch_get_quantile_bigint("sketch", ranks).alias("quantiles"),
        )
    )


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ``num_ranges - 1`` ascending boundaries giving ranges with similar row counts.

    A low-cardinality ``column`` yields duplicate boundaries and therefore some empty ranges. If
    ``num_ranges`` exceeds the sketch's resolution, a sample of a few rows per range is used instead.
    """
    if num_ranges < 2:
        return []
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    rank_error = 0.5 / num_ranges
    if rank_error < MIN_RANK_ERROR:
        values = df.select(column).dropna()
        sample_fraction = min(
            _SAMPLED_ROWS_PER_RANGE * num_ranges / max(values.count(), 1), 1.0
        )
        sample = sorted(
            values.sample(sample_fraction, seed=0).toArrow()[column].to_pylist()
        ) or [0]
        return [sample[int(probability * len(sample))] for probability in probabilities]
    row = approx_quantiles(df, [], column, probabilities, rank_error).first()
    return list(row["quantiles"]) if row else [0] * len(probabilities)


class KeyRange(NamedTuple):
    """The half-open interval ``(after, upto]``. A bound of None means unbounded."""

    after: int | None = None
    upto: int | None = None

    def contains(self, column: str) -> Column:
        in_range = lit(True)
        if self.after is not None:
            in_range &= col(column) > self.after
        if self.upto is not None:
            in_range &= col(column) <= self.upto
        return in_range


def ranges_from_boundaries(boundaries: Sequence[int]) -> list[KeyRange]:
    """Return non-overlapping ranges that cover all values, split at ``boundaries``."""
    return [KeyRange(*bounds) for bounds in pairwise([None, *boundaries, None])]


def range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Binary-search for the index of the :func:`ranges_from_boundaries` range holding ``value``."""
    boundary_array = bigint_array(boundaries)
    strides = bigint_array(
        2**power for power in reversed(range(len(boundaries).bit_length()))
    )

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(
            value > try_element_at(boundary_array, candidate), candidate
        ).otherwise(index)

    return aggregate(strides.cast("array<int>"), lit(0), advance)
