"""Reconcile the documents that a backfill would write against the stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from docfill import rules
from docfill.audits.documents import FEE_DEDUP_COLUMNS, filter_keyless_fees
from docfill.functions.amounts import exact_sum
from docfill.functions.predicates import (
    all_matching_labels,
    first_matching_label,
    has_text,
    holds,
)
from docfill.functions.times import (
    SECONDS_PER_HOUR,
    UNKNOWN_TIME,
    floor_div,
    local_date,
)
from docfill.operators.documents import join_documents
from docfill.operators.joins import lookup_join
from docfill.plans.feeds import build_fee_invoices, build_job_feed, build_all_invoices
from docfill.schemas import INVOICES, LEDGER, PAYMENTS, document_fields
from docfill.sources.tables import TableFolder

# Time zone offsets range from UTC-12 to UTC+14.
MAX_TIMEZONE_DIFF_HOURS = 26


def preview_backfill(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the upsert ``effect`` for each id on either side: insert, keep, same or replace.

    ``reopens`` flags replacements that would make an already processed cost invoiceable again.
    """
    change_conditions = {
        name: ~col(f"fresh.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in sorted(document_fields(INVOICES))
    }
    effect = first_matching_label(
        {
            "insert": col("stored").isNull(),
            "keep": col("fresh").isNull(),
            "same": col("fresh") == col("stored"),
        },
        otherwise="replace",
    )
    is_replaced = col("effect") == "replace"
    return (
        join_documents("full", fresh=incoming.select(*stored.columns), stored=stored)
        .withColumn("effect", effect)
        .select(
            "doc_id",
            "effect",
            when(
                is_replaced, array_join(all_matching_labels(change_conditions), ",")
            ).alias("changed_columns"),
            col("stored.status").alias("stored_status"),
            holds(is_replaced & col("stored.status").isin(*rules.HANDLED_STATES)).alias(
                "reopens"
            ),
        )
    )


def reconcile_daily_totals(
    incoming: DataFrame, stored: DataFrame, zone: str = rules.SOURCE_ZONE
) -> DataFrame:
    """Compare incoming and stored document counts and amounts per source table and day.

    Stored costs with a cost type or source that the jobs never write are excluded.
    """
    comparable = stored.filter(
        (col("cost_type") == rules.NEW_COST_DEFAULTS["cost_type"])
        & col("form").isin(LEDGER, PAYMENTS)
    )

    def tag_documents(documents: DataFrame, is_incoming: bool) -> DataFrame:
        day = local_date(col("pay_time"), zone).alias("pay_day")
        return documents.select(
            "form", day, "cost_count", lit(is_incoming).alias("is_fresh")
        )

    def totals_match(metric: str) -> Column:
        return col(f"fresh_{metric}") == col(f"stored_{metric}")

    is_incoming = col("is_fresh")
    amount = col("cost_count")
    return (
        tag_documents(incoming, is_incoming=True)
        .unionByName(tag_documents(comparable, is_incoming=False))
        .groupBy("form", "pay_day")
        .agg(
            count_if(is_incoming).alias("fresh_documents"),
            count_if(~is_incoming).alias("stored_documents"),
            exact_sum(when(is_incoming, amount)).alias("fresh_amount"),
            exact_sum(when(~is_incoming, amount)).alias("stored_amount"),
        )
        .withColumn(
            "balanced", holds(totals_match("documents") & totals_match("amount"))
        )
    )


def find_id_collisions(topups: DataFrame, fees: DataFrame) -> DataFrame:
    """Find ids written by both invoice jobs, with each job's user, amount and time."""
    field_aliases = {"user_id": "user_id", "cost_count": "amount", "pay_time": "time"}
    return join_documents("inner", topup=topups, fee=fees).select(
        "doc_id",
        *(
            col(f"{side}.{field}").alias(f"{side}_{alias}")
            for side in ("topup", "fee")
            for field, alias in field_aliases.items()
        ),
        holds(col("topup.user_id") == col("fee.user_id")).alias("same_user"),
    )


def find_time_shifts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find stored costs whose time differs from the source by a whole-hour time zone offset."""

    def select_known_times(documents: DataFrame, alias: str) -> DataFrame:
        timestamped = documents.filter(col("pay_time") != UNKNOWN_TIME)
        return timestamped.select("doc_id", "form", col("pay_time").alias(alias))

    shift_seconds = floor_div(col("stored_time"), 1000) - floor_div(
        col("source_time"), 1000
    )
    shift_hours = floor_div(shift_seconds, SECONDS_PER_HOUR)
    return (
        select_known_times(stored, "stored_time")
        .join(select_known_times(incoming, "source_time"), ["doc_id", "form"])
        .filter(
            (shift_seconds % SECONDS_PER_HOUR == 0)
            & F.abs(shift_hours).between(1, MAX_TIMEZONE_DIFF_HOURS)
        )
        .withColumn("shift_hours", shift_hours.cast("int"))
    )


def find_stored_keyless_fees(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find incoming fees without a trade number that are stored only under different ids.

    Because the ids differ, a backfill would insert a duplicate. ``match`` is ``exact`` if any copy
    matches the fee's time to the second, and ``shifted`` if all are offset by whole hours, as after
    a load in the wrong time zone. ``handled_copies`` counts the copies already processed by
    invoicing, for which the user could be invoiced twice.
    """
    fees = filter_keyless_fees(incoming)
    join_keys = [*(name for name in FEE_DEDUP_COLUMNS if name != "pay_time"), "second"]
    has_known_time = col("pay_time") != UNKNOWN_TIME
    epoch_seconds = when(has_known_time, floor_div(col("pay_time"), 1000))
    stored_counts = (
        filter_keyless_fees(stored.dropna(subset="pay_time"))
        .join(fees, "doc_id", "anti")
        .withColumn("second", epoch_seconds)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("stored"),
            count_if(col("status").isin(*rules.HANDLED_STATES)).alias("handled"),
        )
    )
    max_shift_hours = when(has_known_time, MAX_TIMEZONE_DIFF_HOURS).otherwise(0)
    candidates = (
        fees.join(stored, "doc_id", "anti")
        .select(
            "doc_id",
            *FEE_DEDUP_COLUMNS,
            explode(sequence(-max_shift_hours, max_shift_hours)).alias("hours"),
        )
        .withColumn("second", epoch_seconds + col("hours") * SECONDS_PER_HOUR)
    )
    return (
        lookup_join(
            candidates, stored_counts, join_keys, row_id="doc_id", null_safe=True
        )
        .groupBy("doc_id", *FEE_DEDUP_COLUMNS)
        .agg(
            F.sum("stored").alias("stored_copies"),
            F.sum("handled").alias("handled_copies"),
            first_matching_label(
                {"exact": bool_or(col("hours") == 0)}, "shifted"
            ).alias("match"),
        )
    )


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of both invoice jobs on each document without writing anything."""
    tables = TableFolder(spark, data_dir)
    return preview_backfill(build_all_invoices(tables), tables.invoices)


def daily_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and stored totals to find the days that need a backfill."""
    tables = TableFolder(spark, data_dir)
    return reconcile_daily_totals(build_all_invoices(tables), tables.invoices)


def feed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report id collisions where the order of the two invoice jobs decides which cost is kept."""
    tables = TableFolder(spark, data_dir)
    topups = build_job_feed(LEDGER, tables)
    fees = build_job_feed(PAYMENTS, tables)
    return find_id_collisions(topups.documents, fees.documents)


def keyless_fees_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fees that a backfill would duplicate because earlier loads gave them random ids."""
    tables = TableFolder(spark, data_dir)
    incoming = build_fee_invoices(
        tables.payments.filter(~has_text("trade_no"))
    ).documents
    return find_stored_keyless_fees(incoming, tables.invoices)


def stored_time_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored costs that appear to have been loaded in the wrong time zone."""
    tables = TableFolder(spark, data_dir)
    return find_time_shifts(build_all_invoices(tables), tables.invoices)
