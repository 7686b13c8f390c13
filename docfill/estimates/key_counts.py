"""Approximate distinct counts of wallets and payments in the ledger, for any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)
from pyspark.sql.types import BinaryType

from docfill.functions.predicates import has_text
from docfill.functions.times import month_label, parse_timestamp_ntz
from docfill.schemas import LONG, TEXT, schema_of
from docfill.sinks.collection import Collection
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder

# 2**15 registers: 32 KB per sketch, and a standard error of about 0.6%.
_LOG2_REGISTERS = 15
_SKETCH_COLUMNS = {"wallets": "wallet_no", "payments": "pay_no"}
_SUMMARY_SCHEMA = schema_of(
    booked_month=TEXT, row_count=LONG, wallets=BinaryType(), payments=BinaryType()
)


def store_monthly_summaries(ledger: DataFrame, store: Store) -> None:
    """Store each month's row count and HyperLogLog sketches of its keys."""
    sketches = [
        hll_sketch_agg(when(has_text(column), col(column)), _LOG2_REGISTERS).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    month = month_label(parse_timestamp_ntz(col("booked_time"))).alias("booked_month")
    summaries = ledger.groupBy(month).agg(count("*").alias("row_count"), *sketches)
    monthly_summaries(store).rewrite(summaries)


def monthly_summaries(store: Store) -> Collection:
    """Return the collection of stored summaries, keyed by month."""
    return store.collection(
        "monthly_key_sketches", _SUMMARY_SCHEMA, key=["booked_month"]
    )


def estimate_monthly_counts(summaries: DataFrame) -> DataFrame:
    """Return each month's row count and estimated distinct ``wallets`` and ``payments``."""
    estimates = [hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS]
    return summaries.select("booked_month", "row_count", *estimates)


def estimate_total_counts(summaries: DataFrame, label: str) -> DataFrame:
    """Merge ``summaries`` into one total row, counting keys that span several months once.

    For a range of months, filter the summaries first; the ledger is not rescanned.
    """
    return summaries.agg(
        lit(label).alias("booked_month"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    )


def approx_monthly_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wallets and payments per booking month, plus an ``all`` total row."""
    store = Store.for_run(spark, "key-counts")
    store_monthly_summaries(TableFolder(spark, data_dir).ledger, store)
    summaries = monthly_summaries(store).read()
    return estimate_monthly_counts(summaries).unionByName(
        estimate_total_counts(summaries, "all")
    )
