"""Skew-aware window functions over groups of any size or over a whole table.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned into
slices on the ordering column. Each slice is evaluated independently, and its results are then
combined with one summary row from each of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from docfill.operators.quantiles import compute_range_boundaries, range_index
from docfill.operators.skew import find_hot_keys
from docfill.session import shuffle_partitions

_SLICES_PER_PARTITION = 4
_UNSLICED = -1


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated slice by slice.

    Attributes:
        value: the input expression.
        over: the window function, applied both to a slice's rows and to a group's slice summaries.
        summary: aggregates a slice's values into one, given the ordering column.
        combine: merges the within-slice result with the cross-slice result, which is null
            for an unsliced group.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Build a running sum of ``value`` over the group's preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda v, window: coalesce(
            F.sum(v).over(_preceding_frame(window)), lit(0)
        ),
        summary=lambda v, order_by: F.sum(v),
        combine=lambda within_slice, cross_slice: within_slice
        + coalesce(cross_slice, lit(0)),
    )


def rows_before() -> WindowMeasure:
    """Build a zero-based row number within the group."""
    return sum_before(lit(1))


def max_before(value: Column) -> WindowMeasure:
    """Build a running max of ``value`` over the group's preceding rows; null for the first row."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.max(v).over(_preceding_frame(window)),
        summary=lambda v, order_by: F.max(v),
        combine=greatest,
    )


def lag(value: Column) -> WindowMeasure:
    """Build a measure for the previous row's ``value``; null for the first row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column) -> WindowMeasure:
    """Build a measure for the next row's ``value``; null for the last row."""
    return _offset_measure(value, F.lead, min_by)


def group_aggregate(agg_fn: Callable[[Column], Column], value: Column) -> WindowMeasure:
    """Build a measure for ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the whole group."""
    return WindowMeasure(
        value,
        over=lambda v, window: agg_fn(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summary=lambda v, order_by: agg_fn(v),
        combine=lambda within_slice, cross_slice: coalesce(cross_slice, within_slice),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and ordered by a non-null integer unique within each group.

    ``slice_no`` evaluates to a row's slice index, or -1 if its group is unsliced. It is None when
    no group needs slicing.
    """

    keys: Sequence[str]
    order: str
    slice_no: Column | None

    @classmethod
    def within_groups(
        cls, reference_df: DataFrame, keys: Sequence[str], order_by: str
    ) -> SlicedWindow:
        """Plan slices for the hot groups in ``reference_df``.

        Results are correct for any DataFrame, and tasks are balanced if its distribution resembles
        that of ``reference_df``. Pass the cheapest such DataFrame, usually the source table.
        """
        hot_keys = find_hot_keys(reference_df, keys)
        if not hot_keys:
            return cls(keys, order_by, None)
        boundaries = compute_range_boundaries(
            reference_df.filter(hot_keys.is_hot()), order_by, hot_keys.total_pieces()
        )
        slice_no = when(
            hot_keys.is_hot(), range_index(col(order_by), boundaries)
        ).otherwise(_UNSLICED)
        return cls(keys, order_by, slice_no)

    @classmethod
    def whole_table(cls, reference_df: DataFrame, order_by: str) -> SlicedWindow:
        """Plan slices for a global window over all rows."""
        boundaries = compute_range_boundaries(
            reference_df, order_by, get_slice_count(reference_df)
        )
        return cls((), order_by, range_index(col(order_by), boundaries))

    def measure(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to ``df``."""
        if self.slice_no is None:
            window = Window.partitionBy(*self.keys).orderBy(self.order)
            return df.withColumns(
                {
                    name: measure.combine(
                        measure.over(measure.value, window), lit(None)
                    )
                    for name, measure in measures.items()
                }
            )

        sliced = df.withColumns({**self._group, "_slice_no": self.slice_no})
        slice_key = [*self._group, "_slice_no"]
        window = Window.partitionBy(*slice_key).orderBy(self.order)
        within_slice = {
            f"_within_{name}": m.over(m.value, window) for name, m in measures.items()
        }
        results = [
            measure.combine(col(f"_within_{name}"), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ]
        return (
            sliced.withColumns(within_slice)
            .join(self._carried(sliced, measures), slice_key, "left")
            .select(
                *(f"_keys.{c}" if c in self.keys else c for c in df.columns), *results
            )
        )

    @property
    def _group(self) -> dict[str, Column]:
        """Grouping columns that let the join reuse the window's shuffle and sort.

        The struct makes key equality null-safe, and the hash avoids most struct comparisons
        during the sort.
        """
        if not self.keys:
            return {}
        return {"_key_hash": xxhash64(*self.keys), "_keys": struct(*self.keys)}

    def _carried(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the cross-slice results for each slice from its group's slice summaries."""
        is_sliced = col("_slice_no") != _UNSLICED
        summaries = (
            sliced.filter(is_sliced)
            .groupBy(*self._group, "_slice_no")
            .agg(
                *(
                    m.summary(m.value, col(self.order)).alias(n)
                    for n, m in measures.items()
                )
            )
        )
        # This window processes one row per slice, so only a few rows per shuffle partition.
        window = Window.partitionBy(*self._group, is_sliced).orderBy("_slice_no")
        cross_slice = [
            m.over(col(n), window).alias(f"_carried_{n}") for n, m in measures.items()
        ]
        return summaries.select(*self._group, "_slice_no", *cross_slice)


def get_slice_count(df: DataFrame) -> int:
    """Return the number of slices needed to balance a whole table across shuffle partitions."""
    return _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_measure(
    value: Column, offset_fn: Callable, summary_fn: Callable
) -> WindowMeasure:
    """Build a lag or lead measure, using a struct to distinguish a null value from a missing row."""
    return WindowMeasure(
        struct(value.alias("value")),
        over=lambda wrapped, window: offset_fn(wrapped).over(window),
        summary=summary_fn,
        combine=lambda within_slice, cross_slice: coalesce(within_slice, cross_slice)[
            "value"
        ],
    )
