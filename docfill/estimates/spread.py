"""Distributions of amounts, ids and wallets in the source tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, posexplode, xxhash64

from docfill.operators.convert import to_strict_long
from docfill.operators.documents import union_all
from docfill.operators.quantiles import approx_quantiles
from docfill.rules import PAID
from docfill.schemas import SOURCE_TABLES
from docfill.sources.tables import TableFolder

_BUCKETS_PER_HEAVY_HITTER = 16


def amount_quantiles(
    ledger: DataFrame,
    per_mille: Sequence[int] = (10, 500, 900, 990, 999),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles of valid paid amounts per posting type."""
    paid_postings = to_strict_long(ledger.filter(col("pay_status") == PAID), "amount")
    probabilities = [level / 1000 for level in per_mille]
    return (
        approx_quantiles(
            paid_postings, ["operate_type"], "amount", probabilities, rank_error
        )
        .select(
            "operate_type",
            "row_count",
            posexplode("quantiles").alias("place", "amount"),
        )
        .select(
            "operate_type",
            lit(list(per_mille))[col("place")].alias("per_mille"),
            "row_count",
            "amount",
        )
    )


def scan_boundaries(
    tables: Mapping[str, DataFrame], num_ranges: int = 32, rank_error: float = 0.001
) -> DataFrame:
    """Return the id split points that divide each non-empty table into ``num_ranges`` even ranges."""
    id_dfs = [
        df.select(lit(name).alias("table_name"), "id") for name, df in tables.items()
    ]
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return (
        approx_quantiles(
            union_all(id_dfs), ["table_name"], "id", probabilities, rank_error
        )
        .select(
            "table_name",
            "row_count",
            posexplode("quantiles").alias("place", "boundary_id"),
        )
        .select(
            "table_name",
            (col("place") + 1).alias("boundary_no"),
            "row_count",
            "boundary_id",
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values found in more than a ``support`` fraction of non-null rows, with their counts.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter puts its bucket
    over the threshold, which at most 1 / ``support`` buckets can exceed, so the second pass groups
    only the values in those buckets. This gives exact counts with no false negatives, without
    shuffling every distinct value.
    """
    values = df.select(column).filter(col(column).isNotNull())
    bucket = pmod(
        xxhash64(column), lit(_BUCKETS_PER_HEAVY_HITTER * math.ceil(1 / support))
    )
    buckets_by_count = values.rollup(bucket).count().orderBy(desc("count"))
    counts = dict(buckets_by_count.take(math.ceil(1 / support) + 1))
    total = counts.pop(None, 0)
    heavy_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > support * total
    ]
    return (
        values.filter(bucket.isin(heavy_buckets))
        .groupBy(column)
        .agg(
            F.count("*").alias("estimated_rows"),
            lit(total).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") > support * total)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of paid amounts per posting type, for setting outlier thresholds."""
    return amount_quantiles(TableFolder(spark, data_dir).ledger)


def approx_scan_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id bounds that split each source table into 32 near-equal ranges for parallel reads."""
    return scan_boundaries(TableFolder(spark, data_dir).tables(SOURCE_TABLES))


def approx_hot_wallets(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Find wallets with enough ledger postings to skew a join on ``wallet_no``."""
    return find_heavy_hitters(TableFolder(spark, data_dir).ledger, "wallet_no", support)
