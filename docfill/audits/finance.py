"""Aggregate reports on stored costs, used by finance to sign off a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    lit,
    when,
)

from docfill import rules
from docfill.functions.amounts import as_total, exact_sum, wide
from docfill.functions.times import null_if_unknown_time, local_date, month_label
from docfill.operators.rows import require_key
from docfill.sources.tables import TableFolder

_STATE_AMOUNTS = {
    "open_amount": rules.OPEN,
    "in_progress_amount": rules.IN_PROGRESS,
    "invoiced_amount": rules.INVOICED,
    "refunded_amount": rules.REFUNDED,
}


def user_balances(invoices: DataFrame, wallet_lookup: DataFrame) -> DataFrame:
    """Return each user's totals by invoicing status, oldest open cost time and stored wallet."""
    status = col("status")
    balances = (
        require_key(invoices, "user_id")
        .groupBy("user_id")
        .agg(
            count_if(status == rules.OPEN).alias("open_documents"),
            *(
                exact_sum(when(status == state, col("cost_count"))).alias(name)
                for name, state in _STATE_AMOUNTS.items()
            ),
            F.min(when(status == rules.OPEN, _known_pay_time())).alias(
                "oldest_open_time"
            ),
        )
    )
    wallets = wallet_lookup.select(col("doc_id").alias("user_id"), "wallet_no")
    return balances.join(wallets, "user_id", "left").select(
        "user_id", "wallet_no", "open_documents", *_STATE_AMOUNTS, "oldest_open_time"
    )


def roll_up_by_month(invoices: DataFrame, zone: str = rules.SOURCE_ZONE) -> DataFrame:
    """Roll up document counts, user counts and amounts by month, cost type and status.

    ``depth`` is the number of active grouping columns. Costs are pre-aggregated per user, so the
    rollup expands those aggregates instead of every document.
    """
    rollup_columns = ["pay_month", "cost_type", "status"]
    user_totals = (
        invoices.withColumn("pay_month", month_label(local_date(col("pay_time"), zone)))
        .groupBy(*rollup_columns, "user_id")
        .agg(
            count("*").alias("documents"),
            F.sum(wide(col("cost_count"))).alias("amount"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero-count placeholder row.
    placeholder = invoices.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("documents")
    )
    return (
        user_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            F.sum("documents").alias("documents"),
            count_distinct("user_id").alias("user_count"),
            as_total(F.sum("amount")).alias("total_amount"),
        )
        .select("depth", *rollup_columns, "documents", "user_count", "total_amount")
        .filter((col("documents") > 0) | (col("depth") == 0))
    )


def summarize_applications(invoices: DataFrame) -> DataFrame:
    """Compute totals per invoice application; ``consistent`` means one user and one status."""

    def count_distinct_including_null(name: str) -> Column:
        return count_distinct(name) + F.max(isnull(name).cast("bigint"))

    return (
        require_key(invoices, "application_id")
        .groupBy("application_id")
        .agg(
            count("*").alias("documents"),
            exact_sum(col("cost_count")).alias("total_amount"),
            count_distinct_including_null("user_id").alias("user_count"),
            count_distinct_including_null("status").alias("status_count"),
            F.min(_known_pay_time()).alias("first_time"),
            F.max(_known_pay_time()).alias("last_time"),
        )
        .withColumn("consistent", (col("user_count") == 1) & (col("status_count") == 1))
    )


def user_invoiceable_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's invoiceable, in-progress, invoiced and refunded amounts."""
    tables = TableFolder(spark, data_dir)
    return user_balances(tables.invoices, tables.wallet_lookup)


def invoice_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored costs by month, cost type and invoicing status, with subtotals."""
    return roll_up_by_month(TableFolder(spark, data_dir).invoices)


def invoice_application_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored cost totals per invoice application, flagging mixed users or statuses."""
    return summarize_applications(TableFolder(spark, data_dir).invoices)


def _known_pay_time() -> Column:
    return null_if_unknown_time(col("pay_time"))
