"""Streaming versions of the three backfill jobs.

Writes follow the rules in ``docfill.plans.precedence``, so the jobs can continue from a backfill
or a cutover and run concurrently against the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from docfill import rules
from docfill.functions.predicates import has_text
from docfill.operators.rows import Check, filter_equals, split_rejects
from docfill.plans.backfill import quarantining
from docfill.plans.feeds import build_fee_invoices, build_topup_costs
from docfill.plans.payments import update_payment_states, get_eligible_topups
from docfill.plans.precedence import apply_cost_updates, store_live_writes
from docfill.schemas import (
    INVOICES,
    LEDGER,
    LONG,
    PAYMENTS,
    REQUESTS,
    TEXT,
    WALLET_LOOKUP,
    schema_of,
)
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from docfill.streaming.replay import replay
from docfill.streaming.runner import start_merging
from docfill.workspace import cached
from docfill.writelog.bodies import with_body_field

_UNUSABLE_REQUEST_SCHEMA = schema_of(
    request_id=LONG, doc_id=TEXT, reason=TEXT, body=TEXT
)


def sync_wallet_lookup(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of write requests to the user-to-wallet lookup.

    Each document stores its request id and the highest id wins, so duplicate and late requests are
    handled without streaming state. Requests missing a document id or a wallet are quarantined
    in ``rejected_lookup_writes``.
    """
    quarantine = store.collection(
        "rejected_lookup_writes", _UNUSABLE_REQUEST_SCHEMA, key=["request_id"]
    )
    checks = [
        Check("no_doc_id", ~has_text("doc_id"), raw="doc_id"),
        Check("no_wallet", ~has_text("wallet_no"), raw="body"),
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_writes, rejected_writes = split_rejects(batch_df, checks)
            quarantine.upsert(rejected_writes.dropDuplicates(["request_id"]))
            documents = valid_writes.withColumn("user_id", col("doc_id"))
            store_live_writes(documents, store, "request_id", WALLET_LOOKUP)

    writes = with_body_field(requests, WALLET_LOOKUP, "wallet_no")
    return start_merging(writes, merge_batch, store, "wallet-lookup", every)


def load_fees(
    payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load paid service fees from a payments stream as cost documents.

    Each document records its source payment row, so the query is stateless.
    """
    invoices = store.collection(INVOICES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed = build_fee_invoices(batch_df)
        with quarantining([feed], store):
            apply_cost_updates(feed.documents, invoices)

    paid_fees = filter_equals(payments, rules.PAID_SERVICE_FEE)
    return start_merging(paid_fees, merge_batch, store, "fees", every)


def load_first_topups(
    ledger: DataFrame, accounts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update first top-up costs from a stream of ledger postings.

    A cost is retracted, regardless of which load wrote it, on arrival of a blocking refund or of
    an earlier posting that produces no document. Postings that predate the stream are included if
    a cutover, an incremental load or ``update_payment_states`` has processed them.
    """
    invoices = store.collection(INVOICES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        payment_states = update_payment_states(batch_df, store)
        feed = build_topup_costs(get_eligible_topups(payment_states), accounts)
        with quarantining([feed], store):
            apply_cost_updates(feed.documents, invoices, payment_states)

    return start_merging(ledger, merge_batch, store, "first-topups", every)


def stream_wallet_user_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full write log into the existing wallet lookup and return the result."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "lookup-stream", start_from=tables)
    replay(tables, [REQUESTS], sync_wallet_lookup, store)
    return store.collection(WALLET_LOOKUP).read(origins=True).drop("source_id")


def stream_fee_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payment rows into a new invoice collection and return its documents."""
    store = Store.for_run(spark, "fee-stream")
    replay(TableFolder(spark, data_dir), [PAYMENTS], load_fees, store)
    return store.collection(INVOICES).read()


def stream_first_topup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return the user, amount and time of each remaining cost."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "topup-stream")
    replay(tables, [LEDGER], load_first_topups, tables.accounts, store)
    return (
        store.collection(INVOICES)
        .read()
        .select("doc_id", "user_id", "cost_count", "pay_time")
    )
