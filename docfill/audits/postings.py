"""Audits of ledger postings and payments that the top-up job drops or may handle incorrectly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    min_by,
    struct,
    when,
)

from docfill import rules
from docfill.functions.amounts import parse_long_strict, wide
from docfill.functions.predicates import first_matching_label, has_text, holds
from docfill.functions.times import SECONDS_PER_HOUR, ntz_to_epoch_seconds
from docfill.operators.convert import with_valid_time
from docfill.operators.groups import representative_row
from docfill.operators.joins import lookup_join
from docfill.operators.ordering import (
    SlicedWindow,
    max_before,
    rows_before,
    group_aggregate,
)
from docfill.operators.rows import filter_equals, require_key
from docfill.plans.feeds import cost_checks, get_wallet_owners, with_cost_values
from docfill.plans.payments import payment_states, get_eligible_topups
from docfill.sources.tables import TableFolder
from docfill.workspace import materialize


def classify_posting_outcomes(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label each posting with the first step of the top-up job that drops it, or ``written``.

    One ledger scan classifies each payment. The outcomes are then joined back to the postings,
    using a second scan that reads only ids and payment numbers.
    """
    payments = materialize(payment_states(ledger), "payment-states")
    owners = get_wallet_owners(accounts)
    topups = lookup_join(
        get_eligible_topups(payments), owners, ["wallet_no"], how="left"
    )
    reject_conditions = {
        check.reason: check.fails for check in cost_checks("amount", "booked_time")
    }
    topup_outcome = first_matching_label(
        {"no_account": col("user_id").isNull(), **reject_conditions},
        otherwise="written",
    )
    parsed_topups = with_cost_values(topups, "amount", "booked_time", rules.SOURCE_ZONE)
    exclusion_reason = first_matching_label(
        {"refunded": col("refunded")}, otherwise="not_first_topup"
    )
    ineligible = payments.filter(isnull("topup") | col("refunded"))
    outcomes = ineligible.select(
        "pay_no", "first_id", exclusion_reason.alias("verdict")
    ).union(parsed_topups.select("pay_no", "id", topup_outcome))
    outcome_override = first_matching_label(
        {
            "no_pay_no": ~has_text("pay_no"),
            "refunded": col("verdict") == "refunded",
            "not_representative": col("id") > col("first_id"),
        }
    )
    return lookup_join(
        ledger.select("id", "pay_no"), outcomes, ["pay_no"], how="left"
    ).select("id", "pay_no", coalesce(outcome_override, "verdict").alias("outcome"))


def find_ambiguous_payments(ledger: DataFrame) -> DataFrame:
    """Find unrefunded payments whose document depends on the choice of representative posting."""
    is_eligible = holds(rules.is_first_topup())
    variant = when(is_eligible, struct("wallet_no", "amount", "booked_time"))
    eligible_count = col("qualifying_rows")
    return (
        require_key(ledger, "pay_no")
        .groupBy("pay_no")
        .agg(
            count("*").alias("row_count"),
            count_if(is_eligible).alias("qualifying_rows"),
            count_distinct(variant).alias("variants"),
            min_by(is_eligible, "id").alias("lowest_qualifies"),
            count_if(rules.is_blocking_refund()).alias("refunds"),
        )
        .filter((col("refunds") == 0) & (eligible_count > 0))
        .filter((eligible_count < col("row_count")) | (col("variants") > 1))
        .drop("refunds")
    )


def audit_first_topup_labels(ledger: DataFrame) -> DataFrame:
    """Count each wallet's payments labelled first top-up and check if its earliest is labelled."""
    paid_topups = require_key(
        require_key(filter_equals(ledger, rules.PAID_TOPUP), "wallet_no"), "pay_no"
    )
    is_labelled = holds(col("operate_des") == rules.FIRST_TOPUP_LABEL).alias("labelled")
    return (
        with_valid_time(paid_topups, "booked_time", into="booked")
        .groupBy("pay_no", "wallet_no")
        .agg(
            bool_or(is_labelled).alias("labelled"),
            F.min(struct("booked", "id", is_labelled)).alias("earliest"),
        )
        .groupBy("wallet_no")
        .agg(
            count("*").alias("payments"),
            count_if("labelled").alias("labelled_payments"),
            min_by("pay_no", "earliest").alias("earliest_pay_no"),
            F.min("earliest")["labelled"].alias("earliest_labelled"),
        )
    )


def find_repeated_postings(ledger: DataFrame) -> DataFrame:
    """Find duplicate postings that differ only by id, with their original id and copy number."""
    keyed_postings = require_key(ledger, "pay_no")
    dedup_columns = [name for name in ledger.columns if name != "id"]
    return (
        SlicedWindow.within_groups(keyed_postings, dedup_columns, "id")
        .measure(
            keyed_postings,
            original_id=group_aggregate(F.min, col("id")),
            earlier=rows_before(),
        )
        .filter(col("earlier") > 0)
        .select("id", "pay_no", "original_id", (col("earlier") + 1).alias("copy_no"))
    )


def find_late_postings(
    ledger: DataFrame, tolerance_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find postings whose booking time lags the running maximum by more than the tolerance."""
    posting_times = with_valid_time(ledger, "booked_time", into="booked").select(
        "id", "pay_no", ntz_to_epoch_seconds(col("booked")).alias("seconds")
    )
    return (
        SlicedWindow.whole_table(ledger, "id")
        .measure(posting_times, latest=max_before(col("seconds")))
        .select("id", "pay_no", (col("latest") - col("seconds")).alias("late_seconds"))
        .filter(col("late_seconds") > tolerance_seconds)
    )


def find_partial_refunds(ledger: DataFrame) -> DataFrame:
    """Find first top-ups whose blocking refunds total less than the amount paid.

    Payments with an unparseable refund amount are excluded, as their remaining amount is unknown.
    """
    refund_amount = when(rules.is_blocking_refund(), parse_long_strict(col("amount")))
    payments = representative_row(
        require_key(ledger, "pay_no").withColumn("refund", refund_amount),
        ["pay_no"],
        "id",
        veto=rules.is_blocking_refund() & col("refund").isNull(),
        where=rules.is_first_topup(),
        columns=["wallet_no", "amount"],
        measures={
            "refunds": count("refund"),
            "refunded": F.sum(F.abs(wide(col("refund")))),
        },
    )
    return (
        payments.filter(col("refunds") > 0)
        .select(
            "pay_no",
            "wallet_no",
            parse_long_strict(col("amount")).alias("topup_amount"),
            "refunds",
            col("refunded").try_cast("bigint").alias("refunded_amount"),
        )
        .filter(col("refunded_amount") < col("topup_amount"))
        .withColumn("remaining_amount", col("topup_amount") - col("refunded_amount"))
    )


def ledger_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the top-up job writes each ledger posting, or why it is dropped."""
    tables = TableFolder(spark, data_dir)
    return classify_posting_outcomes(tables.ledger, tables.accounts)


def ambiguous_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments whose document depends on which posting represents them."""
    return find_ambiguous_payments(TableFolder(spark, data_dir).ledger)


def first_topup_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether only each wallet's earliest top-up has the label that makes it invoiceable."""
    return audit_first_topup_labels(TableFolder(spark, data_dir).ledger)


def repeated_ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings that were duplicated under a new id."""
    return find_repeated_postings(TableFolder(spark, data_dir).ledger)


def late_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings that arrived over an hour late, to help size a load's lookback window."""
    return find_late_postings(TableFolder(spark, data_dir).ledger)


def partly_refunded_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first top-ups that the job drops even though they were only partially refunded."""
    return find_partial_refunds(TableFolder(spark, data_dir).ledger)
