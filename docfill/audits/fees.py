"""Audits of payment rows that the fee job drops, overwrites or loads despite suspect values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_multiply,
    when,
)

from docfill import rules
from docfill.functions.amounts import as_total, exact_sum, parse_long_strict, wide
from docfill.functions.predicates import first_matching_label, has_text
from docfill.functions.times import epoch_millis
from docfill.operators.convert import to_strict_long
from docfill.operators.joins import lookup_join
from docfill.operators.ranks import lower_medians
from docfill.operators.rows import compute_once, filter_equals, require_key
from docfill.sources.tables import TableFolder


def summarize_payment_outcomes(
    payments: DataFrame, zone: str = rules.SOURCE_ZONE
) -> DataFrame:
    """Compute the row count and total amount per fee job outcome, counting each row exactly once.

    Rows that share a trade number are aggregated first. The totals are then split between the
    latest row, which is written, and the earlier rows that it supersedes.
    """
    outcome = first_matching_label(
        {
            "other_business": ~col("pay_biz").eqNullSafe(rules.SERVICE_FEE),
            "not_paid": ~col("status").eqNullSafe(rules.PAID),
            "bad_time": epoch_millis(col("pay_time"), zone).isNull(),
            "bad_amount": col("fee_amount").isNull(),
            "written_keyless": ~has_text("trade_no"),
        },
        otherwise="written",
    )
    needs_dedup = col("outcome") == "written"
    group_totals = (
        compute_once(to_strict_long(payments, "fee_amount"), outcome=outcome)
        .groupBy("outcome", when(needs_dedup, col("trade_no")))
        .agg(
            count("*").alias("rows"),
            F.sum(wide(col("fee_amount"))).alias("total"),
            max_by("fee_amount", "id").alias("last"),
        )
    )

    def build_outcome_struct(label: Column, row_count: Column, total: Column) -> Column:
        return struct(
            label.alias("outcome"), row_count.alias("rows"), wide(total).alias("total")
        )

    row_count = col("rows")
    total = col("total")
    latest_amount = col("last")
    split_outcomes = array(
        build_outcome_struct(lit("written"), lit(1), latest_amount),
        build_outcome_struct(lit("superseded"), row_count - 1, total - latest_amount),
    )
    single_outcome = array(build_outcome_struct(col("outcome"), row_count, total))
    return (
        group_totals.select(
            inline(when(needs_dedup, split_outcomes).otherwise(single_outcome))
        )
        .filter(row_count > 0)
        .groupBy("outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            as_total(F.sum(total)).alias("total_amount"),
        )
    )


def find_duplicate_trades(payments: DataFrame) -> DataFrame:
    """Find duplicate trade numbers in paid fees; set ``conflicting`` if users or amounts differ."""
    fees = require_key(filter_equals(payments, rules.PAID_SERVICE_FEE), "trade_no")
    return (
        to_strict_long(fees, "fee_amount")
        .groupBy("trade_no")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("fee_amount").alias("amount_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn("conflicting", greatest("user_count", "amount_count") > 1)
    )


def summarize_unclaimable_fees(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count and sum paid fees for each user id that is null or has no matching account."""
    return (
        filter_equals(payments, rules.PAID_SERVICE_FEE)
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            exact_sum(parse_long_strict(col("fee_amount"))).alias("total_amount"),
        )
        .join(accounts.select(col("id").alias("user_id")), "user_id", "anti")
    )


def find_amount_outliers(payments: DataFrame, factor: int = 20) -> DataFrame:
    """Find paid rows whose amount exceeds ``factor`` times their business line's exact median."""
    paid = payments.filter((col("status") == rules.PAID) & col("pay_biz").isNotNull())
    amounts = to_strict_long(paid, "fee_amount", into="amount").filter(
        col("amount") > 0
    )
    medians = lower_medians(amounts, ["pay_biz"], "amount", "median_amount")
    return (
        lookup_join(amounts, medians, ["pay_biz"], skew_like=paid)
        .filter(col("amount") > try_multiply("median_amount", lit(factor)))
        .select("id", "trade_no", "pay_biz", "amount", "median_amount")
    )


def fee_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals for the fee job's filtered, rejected, superseded and written rows."""
    return summarize_payment_outcomes(TableFolder(spark, data_dir).payments)


def duplicate_trade_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade numbers shared by multiple paid fees, where the last write wins."""
    return find_duplicate_trades(TableFolder(spark, data_dir).payments)


def fees_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid fees that the job loads even though they have no matching account."""
    tables = TableFolder(spark, data_dir)
    return summarize_unclaimable_fees(tables.payments, tables.accounts)


def fee_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusually large paid fees, such as amounts entered in the wrong unit."""
    return find_amount_outliers(TableFolder(spark, data_dir).payments)
