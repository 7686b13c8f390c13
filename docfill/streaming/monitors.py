"""Control totals and alerts for monitoring the streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DecimalType

from docfill import rules
from docfill.functions.amounts import as_total, wide
from docfill.functions.predicates import has_text, holds
from docfill.functions.times import (
    SECONDS_PER_DAY,
    ntz_to_epoch_micros,
    ntz_to_epoch_seconds,
    floor_div,
)
from docfill.operators.convert import to_strict_long, with_valid_time
from docfill.operators.documents import union_all
from docfill.operators.joins import lookup_join
from docfill.operators.rows import require_key
from docfill.operators.skew import find_hot_keys
from docfill.schemas import (
    INT,
    LEDGER,
    LONG,
    PAYMENTS,
    REQUESTS,
    RESPONSES,
    TEXT,
    TIME,
    schema_of,
)
from docfill.session import shuffle_partitions
from docfill.sinks.collection import DELETED, Collection
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from docfill.streaming.replay import replay
from docfill.streaming.runner import start_merging
from docfill.workspace import materialize
from docfill.writelog.delivery import is_written

_DAY_AND_BUSINESS = ["pay_day", "pay_biz"]
_TOTALS_SCHEMA = schema_of(
    pay_day=DateType(), pay_biz=INT, payments=LONG, amount=DecimalType(38)
)
_ALERT_SCHEMA = schema_of(
    topup_id=LONG, refund_id=LONG, pay_no=TEXT, wallet_no=TEXT, gap_seconds=LONG
)
_TRACKED_POSTING_SCHEMA = schema_of(
    pay_no=TEXT,
    id=LONG,
    is_topup=BooleanType(),
    wallet_no=TEXT,
    seconds=LONG,
    batch_no=LONG,
)
_UNCONFIRMED_SCHEMA = schema_of(
    request_id=LONG, index_name=TEXT, doc_id=TEXT, sent_at=TIME
)

# Salt buckets for two-stage deduplication, so a heavily duplicated payment can't overload one task.
_DEDUP_BUCKETS = 1_024


def aggregate_daily_fees(
    payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and total amount of paid payments per day and line of business.

    Rows with the same trade number, business, amount and time are duplicate notifications of one
    payment. Rows without a trade number each count as a payment and need no deduplication state.
    """
    totals = _get_daily_totals_collection(store)
    paid = to_strict_long(payments.filter(col("status") == rules.PAID), "fee_amount")
    valid = with_valid_time(
        paid.filter(isnotnull("fee_amount")), "pay_time", into="paid_at"
    )
    dedup_keys = ["trade_no", "pay_biz", "fee_amount", "paid_at"]
    deduplicated = (
        valid.filter(has_text("trade_no"))
        .select(*dedup_keys, pmod(F.hash("id"), _DEDUP_BUCKETS).alias("group"))
        .dropDuplicates()
        .drop("group")
        .dropDuplicates()
        .unionByName(valid.filter(~has_text("trade_no")).select(*dedup_keys))
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= totals.progress.get("batch_no", -1):
            # Already counted, but Spark only commits streaming state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        increments = batch_df.select(
            col("paid_at").cast("date").alias("pay_day"),
            "pay_biz",
            lit(1).alias("payments"),
            wide(col("fee_amount")).alias("amount"),
        )
        updated_totals = (
            totals.read()
            .unionByName(increments)
            .groupBy(*_DAY_AND_BUSINESS)
            .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
        )
        totals.rewrite(updated_totals, progress={"batch_no": batch_id})

    return start_merging(deduplicated, merge_batch, store, "daily-fee-totals", every)


def read_daily_fee_totals(store: Store) -> DataFrame:
    """Return the totals written so far by :func:`aggregate_daily_fees`."""
    total = as_total(col("amount")).alias("total_amount")
    return (
        _get_daily_totals_collection(store)
        .read()
        .select(*_DAY_AND_BUSINESS, "payments", total)
    )


def alert_on_refunds(
    ledger: DataFrame, store: Store, every: str | None = None, within_days: int = 30
) -> StreamingQuery:
    """Add an alert for each blocking refund booked up to ``within_days`` after a first top-up.

    Top-ups and refunds are both persisted, and each micro-batch is joined to the stored postings
    for the same payments. Hot keys are therefore detected per batch, and a pair is emitted by the
    batch in which its second posting arrives.
    """
    tracked = store.collection(
        "watched_postings", _TRACKED_POSTING_SCHEMA, key=["pay_no", "id"]
    )
    alerts = _get_refund_alerts_collection(store)
    is_topup = col("is_topup")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_batch_id = batch_df.distinct().withColumn(
            "batch_no", lit(batch_id).cast("bigint")
        )
        new_postings = materialize(with_batch_id, "new-postings")
        stored = tracked.read(ids=new_postings.select("pay_no").distinct())
        old_postings = materialize(
            stored.filter(col("batch_no") < batch_id), "earlier-postings"
        )
        new_refunds = new_postings.filter(~is_topup)
        all_refunds = new_refunds.unionByName(old_postings.filter(~is_topup))
        pairs = [
            join_topups_to_refunds(
                new_postings.filter(is_topup), all_refunds, within_days
            ),
            join_topups_to_refunds(
                old_postings.filter(is_topup), new_refunds, within_days
            ),
        ]
        alerts.upsert(union_all(pairs))
        tracked.upsert(new_postings)

    topups_and_refunds = require_key(ledger, "pay_no").filter(
        rules.is_first_topup() | rules.is_blocking_refund()
    )
    postings = with_valid_time(topups_and_refunds, "booked_time", into="booked").select(
        "pay_no",
        "id",
        holds(rules.is_first_topup()).alias("is_topup"),
        "wallet_no",
        ntz_to_epoch_seconds(col("booked")).alias("seconds"),
    )
    return start_merging(postings, merge_batch, store, "refund-alerts", every)


def join_topups_to_refunds(
    topups: DataFrame, refunds: DataFrame, within_days: int
) -> DataFrame:
    """Join on payment number and time bucket to avoid comparing postings far apart in time."""
    max_gap_seconds = within_days * SECONDS_PER_DAY
    time_bucket = floor_div(col("seconds"), max_gap_seconds)

    def repartition_if_skewed(postings: DataFrame) -> DataFrame:
        """Spread hot keys across partitions, as even a small input can fan out heavily."""
        if not find_hot_keys(postings, ["pay_no"]):
            return postings
        return postings.repartition(shuffle_partitions(postings.sparkSession), "id")

    left = repartition_if_skewed(topups).select(
        "pay_no",
        time_bucket.alias("slot"),
        col("id").alias("topup_id"),
        "seconds",
        "wallet_no",
    )
    right = repartition_if_skewed(refunds).select(
        "pay_no",
        explode(array(time_bucket - 1, time_bucket)).alias("slot"),
        col("id").alias("refund_id"),
        col("seconds").alias("refunded"),
    )
    return (
        lookup_join(left, right, ["pay_no", "slot"], row_id="topup_id", fans_out=True)
        .withColumn("gap_seconds", col("refunded") - col("seconds"))
        .filter(col("gap_seconds").between(0, max_gap_seconds))
        .select(*_ALERT_SCHEMA.names)
    )


def read_refund_alerts(store: Store) -> DataFrame:
    """Return the alerts committed so far by :func:`alert_on_refunds`."""
    return _get_refund_alerts_collection(store).read()


def monitor_confirmations(
    requests: DataFrame,
    responses: DataFrame,
    store: Store,
    every: str | None = None,
    within_seconds: int = 600,
) -> StreamingQuery:
    """Maintain a table of requests that so far have no successful response within the timeout.

    Time buckets are as wide as the timeout, so a confirmation falls in its request's bucket or the
    next one. The state only needs the latest response in the former and the earliest in the
    latter, regardless of how many responses arrive or whether they arrive before the request.
    """
    unconfirmed = _get_unconfirmed_collection(store)
    timeout_us = within_seconds * 1_000_000
    sent_us = ntz_to_epoch_micros(col("sent_at"))
    response_us = col("answered")
    bucketed_requests = requests.filter(col("sent_at").isNotNull()).select(
        *_UNCONFIRMED_SCHEMA.names, floor_div(sent_us, timeout_us).alias("slot")
    )
    bucket = floor_div(response_us, timeout_us)
    bucketed_responses = (
        responses.filter(is_written() & col("answered_at").isNotNull())
        .select("request_id", ntz_to_epoch_micros(col("answered_at")).alias("answered"))
        .select("*", posexplode(array(bucket, bucket - 1)).alias("slots_later", "slot"))
    )
    request_states = (
        bucketed_requests.unionByName(bucketed_responses, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(
            *(F.max(name).alias(name) for name in ("index_name", "doc_id", "sent_at")),
            F.max(when(col("slots_later") == 0, response_us)).alias("last_in_slot"),
            F.min(when(col("slots_later") == 1, response_us)).alias("first_in_next"),
        )
    )
    is_confirmed = holds(
        (col("last_in_slot") >= sent_us)
        | (col("first_in_next") <= sent_us + timeout_us)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        unconfirmed.apply(
            batch_df.filter(col("sent_at").isNotNull()).withColumn(
                DELETED, is_confirmed
            )
        )

    return start_merging(request_states, merge_batch, store, "confirmations", every)


def read_unconfirmed_requests(store: Store) -> DataFrame:
    """Return the requests currently flagged as unconfirmed by :func:`monitor_confirmations`."""
    return _get_unconfirmed_collection(store).read()


def stream_daily_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payment rows and return the daily totals per line of business."""
    store = Store.for_run(spark, "fee-totals")
    replay(TableFolder(spark, data_dir), [PAYMENTS], aggregate_daily_fees, store)
    return read_daily_fee_totals(store)


def stream_topup_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return alerts for first top-ups refunded within 30 days."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "refund-alerts")
    replay(tables, [LEDGER], alert_on_refunds, store)
    return read_refund_alerts(store)


def stream_unconfirmed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request and response logs and return writes not confirmed within ten minutes."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "confirmations")
    replay(tables, [REQUESTS, RESPONSES], monitor_confirmations, store)
    return read_unconfirmed_requests(store)


def _get_daily_totals_collection(store: Store) -> Collection:
    return store.collection("daily_fee_totals", _TOTALS_SCHEMA, key=_DAY_AND_BUSINESS)


def _get_refund_alerts_collection(store: Store) -> Collection:
    return store.collection(
        "refund_alerts", _ALERT_SCHEMA, key=["topup_id", "refund_id"]
    )


def _get_unconfirmed_collection(store: Store) -> Collection:
    return store.collection(
        "unconfirmed_requests", _UNCONFIRMED_SCHEMA, key=["request_id"]
    )
