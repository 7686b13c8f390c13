"""Targeted updates to live collections, where a backfill would overwrite data or miss changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from docfill import rules
from docfill.functions.predicates import first_matching_label, holds
from docfill.operators.documents import join_documents, union_all
from docfill.operators.joins import lookup_join
from docfill.operators.rows import require_key
from docfill.plans.feeds import build_all_invoices, build_wallet_user_documents
from docfill.schemas import INVOICES, LEDGER, PAYMENTS, SCHEMAS, WALLET_LOOKUP
from docfill.sinks.collection import DELETED, ORIGIN_COLUMNS, Collection, as_changes
from docfill.sinks.store import Store
from docfill.sources.tables import Source, TableFolder
from docfill.workspace import materialize

_PAYMENT_NUMBER_COLUMNS = {LEDGER: "pay_no", PAYMENTS: "trade_no"}


def merge_open_costs(incoming: DataFrame, invoices: Collection) -> DataFrame:
    """Insert missing costs and update open ones, leaving costs with any other status unchanged.

    Returns the merged collection with each document's ``outcome``: inserted, replaced, protected
    (the incoming document was skipped) or untouched (there was no incoming document).
    """
    outcome = first_matching_label(
        {
            "inserted": col("stored").isNull(),
            "untouched": col("fresh").isNull(),
            "replaced": col("stored.status") == rules.OPEN,
        },
        otherwise="protected",
    )
    use_incoming = col("outcome").isin("inserted", "replaced")
    stored = invoices.read(origins=True)
    merged = (
        join_documents("full", stored=stored, fresh=invoices.with_origins(incoming))
        .withColumn("outcome", outcome)
        .withColumn("kept", when(use_incoming, col("fresh")).otherwise(col("stored")))
        .select("doc_id", "kept.*", "outcome")
    )
    return invoices.rewrite(merged).drop(*ORIGIN_COLUMNS)


def mark_refunded(ledger: DataFrame, invoices: Collection) -> DataFrame:
    """Mark stored top-ups as refunded if their payment has a blocking refund.

    A backfill never does this: it skips such payments and leaves their documents unchanged.
    Returns the collection with ``needs_reversal``, which is true for the marked costs that were
    already invoiced or in progress.
    """
    refunds = require_key(ledger, "pay_no").filter(rules.is_blocking_refund())
    refunded_ids = materialize(
        refunds.select(col("pay_no").alias("doc_id")).distinct(), "refunded"
    )
    status = col("status")

    def build_refund_changes() -> DataFrame:
        matched = invoices.read(ids=refunded_ids, origins=True).filter(
            (col("form") == LEDGER) & ~status.eqNullSafe(rules.REFUNDED)
        )
        matched = materialize(
            matched.withColumn("was_claimed", status.isin(*rules.CLAIMED_STATES)), "hit"
        )
        return as_changes(matched.withColumn("status", lit(rules.REFUNDED)))

    updated = invoices.update(build_refund_changes).select("doc_id", "was_claimed")
    needs_reversal = holds(col("was_claimed")).alias("needs_reversal")
    return (
        invoices.read()
        .join(updated, "doc_id", "left")
        .select(*invoices.schema.names, needs_reversal)
    )


def find_orphans(invoices: DataFrame, source: Source) -> DataFrame:
    """Return the costs whose payment number no longer exists in their source table."""
    source_keys = union_all(
        [
            source.table(table_name).select(
                lit(table_name).alias("form"), col(column).alias("trade_no")
            )
            for table_name, column in _PAYMENT_NUMBER_COLUMNS.items()
        ]
    ).distinct()
    traceable_costs = require_key(invoices, "trade_no").filter(
        col("form").isin(*_PAYMENT_NUMBER_COLUMNS)
    )
    return lookup_join(
        traceable_costs, source_keys, ["trade_no", "form"], how="anti", row_id="doc_id"
    )


def purge_orphans(source: Source, store: Store) -> DataFrame:
    """Move open orphans to the ``purged_invoices`` archive, and report all orphans.

    Orphans with any other status are only ``flagged``, because they require manual review.
    """
    invoices = store.collection(INVOICES)
    orphans = materialize(find_orphans(invoices.read(), source), "orphans")
    is_open = col("status") == rules.OPEN
    store.collection("purged_invoices", SCHEMAS[INVOICES]).upsert(
        orphans.filter(is_open)
    )
    invoices.delete(orphans.filter(is_open))
    outcome = first_matching_label({"removed": is_open}, otherwise="flagged")
    return orphans.select(
        "doc_id", "form", "trade_no", "status", "cost_count", outcome.alias("outcome")
    )


def sync_collection(desired: DataFrame, collection: Collection) -> None:
    """Sync ``collection`` to match the ``desired`` documents exactly, writing only the changes."""
    desired = desired.select(*collection.schema.names)
    key_columns = collection.key
    joined = join_documents(
        "full", key_columns, wanted=desired, stored=collection.read()
    )
    changed = joined.filter(~col("wanted").eqNullSafe(col("stored")))
    collection.apply(
        changed.select(*key_columns, "wanted.*", isnull("wanted").alias(DELETED))
    )


def status_preserving_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun both invoice jobs into the stored collection without resetting processed costs."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "safe-merge", start_from=tables)
    return merge_open_costs(build_all_invoices(tables), store.collection(INVOICES))


def refund_status_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored invoice collection after marking the top-ups that were refunded since."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "refund-sync", start_from=tables)
    return mark_refunded(tables.ledger, store.collection(INVOICES))


def orphan_document_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove or flag the stored costs whose source payment no longer exists."""
    tables = TableFolder(spark, data_dir)
    return purge_orphans(tables, Store.for_run(spark, "purge", start_from=tables))


def wallet_lookup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair drift in the wallet lookup and return it. Unlike a backfill, this deletes stale rows."""
    tables = TableFolder(spark, data_dir)
    lookup = Store.for_run(spark, "lookup-repair", start_from=tables).collection(
        WALLET_LOOKUP
    )
    sync_collection(build_wallet_user_documents(tables.accounts), lookup)
    return lookup.read()
