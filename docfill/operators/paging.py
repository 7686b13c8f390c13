"""Paginate a table in key order without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from docfill.operators.ordering import SlicedWindow, rows_before, get_slice_count
from docfill.operators.quantiles import (
    KeyRange,
    compute_range_boundaries,
    range_index,
    ranges_from_boundaries,
)
from docfill.operators.skew import bigint_array


class Pager:
    """Offset-based pagination, ordered by a unique, non-null integer column.

    Row counts are computed once for a bounded number of key ranges. Each page then reads only the
    ranges it overlaps, whereas ``OFFSET`` would send every skipped row through a single task.
    """

    def __init__(self, df: DataFrame, order_by: str) -> None:
        self._df, self._order_by = df, order_by
        boundaries = compute_range_boundaries(df, order_by, get_slice_count(df))
        self._ranges = ranges_from_boundaries(boundaries)
        self._range_no = range_index(col(order_by), boundaries)
        counts = dict(df.groupBy(self._range_no).count().collect())
        *self._offsets, self.row_count = accumulate(
            (counts.get(range_no, 0) for range_no in range(len(self._ranges))),
            initial=0,
        )

    def page(self, offset: int, page_size: int) -> DataFrame:
        """Return up to ``page_size`` rows from ``offset``, with a leading ``row_offset`` column."""
        if offset < 0 or page_size < 1:
            raise ValueError(
                "a page needs an offset of at least 0 and a size of at least 1"
            )
        first_range = self._ranges[bisect_right(self._offsets, offset) - 1]
        last_range = self._ranges[bisect_left(self._offsets, offset + page_size) - 1]
        row_number = F.row_number().over(
            Window.partitionBy("_range_no").orderBy(self._order_by)
        )
        row_offset = bigint_array(self._offsets)[col("_range_no")] + row_number - 1
        return (
            self._df.filter(
                KeyRange(first_range.after, last_range.upto).contains(self._order_by)
            )
            .withColumn("_range_no", self._range_no)
            .select(row_offset.alias("row_offset"), *self._df.columns)
            .filter(col("row_offset").between(offset, offset + page_size - 1))
        )


def page_rows(df: DataFrame, order_by: str, offset: int, page_size: int) -> DataFrame:
    """Return one page of ``df``. Use a :class:`Pager` to fetch multiple pages."""
    return Pager(df, order_by).page(offset, page_size)


def page_manifest(df: DataFrame, order_by: str, page_size: int) -> DataFrame:
    """Return ``page_no``, ``first_id``, ``last_id`` and ``row_count`` for each page of ``df``."""
    ids = df.select(order_by)
    numbered = SlicedWindow.whole_table(ids, order_by).measure(
        ids, row_offset=rows_before()
    )
    return numbered.groupBy(expr(f"row_offset DIV {page_size:d}").alias("page_no")).agg(
        F.min(order_by).alias("first_id"),
        F.max(order_by).alias("last_id"),
        count("*").alias("row_count"),
    )
