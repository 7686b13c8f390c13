"""Intermediate results of the top-up job as standalone tables, and ledger pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from docfill.functions.predicates import first_matching_label
from docfill.functions.times import is_missing_time
from docfill.operators.convert import to_epoch_millis, to_strict_long
from docfill.operators.groups import exclude_groups, representative_row
from docfill.operators.joins import lookup_join
from docfill.operators.paging import Pager, page_manifest
from docfill.operators.rows import require_key
from docfill.rules import PAGE_SIZE, SOURCE_ZONE, is_blocking_refund
from docfill.sources.tables import TableFolder


def convert_postings(ledger: DataFrame, zone: str = SOURCE_ZONE) -> DataFrame:
    """Convert amounts and times to numbers, and label each time as valid, missing or invalid."""
    converted = to_strict_long(ledger, "amount", into="amount_value")
    converted = to_epoch_millis(converted, "booked_time", zone, into="booked_millis")
    time_state = first_matching_label(
        {
            "missing": is_missing_time(col("booked_time")),
            "invalid": col("booked_millis").isNull(),
        },
        otherwise="valid",
    )
    return converted.select(
        "id", "amount_value", "booked_millis", time_state.alias("time_state")
    )


def get_first_postings(ledger: DataFrame) -> DataFrame:
    """Return each payment's first posting, with counts of its postings and blocking refunds."""
    measures = {
        "row_count": count("*"),
        "blocking_refunds": count_if(is_blocking_refund()),
    }
    first_postings = representative_row(ledger, ["pay_no"], "id", measures=measures)
    return first_postings.select(*ledger.columns, *measures)


def join_postings_to_users(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join postings to users on non-empty ``wallet_no``, returning one row per posting and user."""
    wallet_users = require_key(accounts, "wallet_no").withColumnRenamed("id", "user_id")
    return lookup_join(
        ledger, wallet_users, ["wallet_no"], ["user_id"], fans_out=True
    ).select(
        col("id").alias("ledger_id"),
        "user_id",
        "wallet_no",
        "pay_no",
        "amount",
        "booked_time",
    )


def ledger_typed_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every ledger amount and time, returning null for unparseable values."""
    return convert_postings(TableFolder(spark, data_dir).ledger)


def unrefunded_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings for payments that have no blocking refund."""
    return exclude_groups(
        TableFolder(spark, data_dir).ledger, ["pay_no"], is_blocking_refund()
    )


def payment_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ledger posting for each payment number."""
    return get_first_postings(TableFolder(spark, data_dir).ledger)


def ledger_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger postings to users by wallet number."""
    tables = TableFolder(spark, data_dir)
    return join_postings_to_users(tables.ledger, tables.accounts)


def ledger_page(
    spark: SparkSession,
    data_dir: str,
    page_no: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one ledger page in id order for replay or inspection. Defaults to the middle page."""
    pager = Pager(TableFolder(spark, data_dir).ledger, "id")
    if page_no is None:
        page_no = pager.row_count // (2 * page_size)
    return pager.page(page_no * page_size, page_size)


def ledger_page_manifest(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each ledger page's id bounds so it can be fetched or reprocessed independently."""
    return page_manifest(TableFolder(spark, data_dir).ledger, "id", page_size)
