"""Exact order statistics per group, for groups too large to sort in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, substring

from docfill.operators.joins import lookup_join
from docfill.operators.ordering import (
    SlicedWindow,
    sum_before,
    get_slice_count,
    group_aggregate,
)
from docfill.workspace import cached, materialize


def lower_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the lower median per key: rank ceil(n / 2) of the n non-null integers in ``column``.

    Rows are pre-aggregated into value counts, so only distinct values are sorted. The result is
    materialized so that downstream joins get an accurate size estimate.
    """
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    frequency = col("count")
    preceding_count = col("before")
    group_size = col("size")
    with cached(counts):
        medians = (
            SlicedWindow.within_groups(counts, keys, column)
            .measure(
                counts,
                before=sum_before(frequency),
                size=group_aggregate(F.sum, frequency),
            )
            .filter(
                (2 * preceding_count < group_size)
                & (2 * (preceding_count + frequency) >= group_size)
            )
            .select(*keys, col(column).alias(output_col))
        )
        return materialize(medians, "medians")


def stratified_sample(
    df: DataFrame, keys: Sequence[str], row_id: str, one_in: int
) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each group's n rows, by lowest SHA-256 of ``row_id``.

    Adds ``draw_no``, the row's rank in hash order, and ``group_size``. Digests are uniformly
    distributed, so their prefixes split each group into evenly sized buckets. Bucket counts
    identify the few buckets that overlap the sample, and only their rows are sorted.
    """
    prefix_length = math.ceil(math.log(max(get_slice_count(df), 2 * one_in), 16))
    bucket_keys = [*keys, "_bucket"]
    hashed = df.withColumn("_digest", sha2(row_id, 256)).withColumn(
        "_bucket", substring("_digest", 1, prefix_length)
    )
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum("count").over(running_window) - col("count")).alias("_before"),
            F.sum("count").over(full_window).alias("group_size"),
        )
        .filter(col("_before") * one_in < col("group_size"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_digest")
    )
    return (
        lookup_join(
            hashed,
            materialize(candidate_buckets, "draw"),
            bucket_keys,
            row_id=row_id,
            null_safe=True,
        )
        .select(
            *df.columns, (col("_before") + row_number).alias("draw_no"), "group_size"
        )
        .filter((col("draw_no") - 1) * one_in < col("group_size"))
    )
