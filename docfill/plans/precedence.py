"""Conflict resolution rules shared by all incremental loads.

Stored costs have the following precedence, from highest to lowest:

1. Protected: modified by invoicing, written by a live service, or of a type the jobs don't produce.
   Incremental loads never replace or delete these. A refund only marks a top-up as refunded.
2. Fees. Between two fees, the payment row with the higher id wins.
3. Top-ups. Between two top-ups, the posting with the lower id wins.

Each load compares its changes with the stored documents for the affected ids only. Loads are
therefore idempotent and can overlap or run in any order, including after a full backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from docfill import rules
from docfill.functions.predicates import holds
from docfill.operators.documents import join_documents
from docfill.operators.groups import latest_per_key
from docfill.operators.joins import within_broadcast_limit
from docfill.schemas import INVOICES, LEDGER, PAYMENTS
from docfill.sinks.collection import DELETED, Collection, Progress, as_changes
from docfill.sinks.store import Store
from docfill.workspace import materialize


def store_live_writes(
    documents: DataFrame,
    store: Store,
    sequence_col: str,
    collection_name: str = INVOICES,
) -> None:
    """Upsert documents from a live service, skipping stale or already applied writes.

    ``sequence_col`` is the column that orders the service's writes.
    """
    collection = store.collection(collection_name)
    writes = documents.select(
        *collection.schema.names, col(sequence_col).cast("bigint").alias("request_id")
    )
    latest = materialize(
        latest_per_key(writes, ["doc_id"], ["request_id"]), "live-writes"
    )

    def build_changes() -> DataFrame:
        stored = collection.read(ids=latest, origins=True)
        stored_requests = stored.select(
            "doc_id", col("request_id").alias("stored_request")
        )
        is_newer = ~holds(col("request_id") <= col("stored_request"))
        return as_changes(
            latest.join(stored_requests, "doc_id", "left").filter(is_newer)
        )

    collection.update(build_changes)


def apply_cost_updates(
    costs: DataFrame,
    invoices: Collection,
    payments: DataFrame | None = None,
    progress: Progress = None,
    *,
    final: bool = False,
) -> None:
    """Upsert ``costs`` that take precedence over stored documents and delete invalidated top-ups.

    ``payments`` holds the state of each payment with new postings. A top-up is invalidated by a
    refund or by an earlier posting that produces no document. ``final`` means the costs are already
    deduplicated against the full source, so they override any unprotected document.

    If the batch exceeds both the broadcast limit and the collection's size, the collection is
    rewritten to avoid a merge on read.
    """
    incoming = materialize(invoices.with_origins(costs), "proposed-costs")
    ids = incoming.select("doc_id")
    if payments is not None:
        ids = ids.union(payments.select("pay_no"))
    incoming_source_id = col("fresh.source_id")
    stored_source_id = col("stored.source_id")
    is_topup = col("stored.form") == LEDGER
    has_precedence = when(
        col("fresh.form") == PAYMENTS,
        is_topup | ~holds(incoming_source_id < stored_source_id),
    ).otherwise(is_topup & ~holds(incoming_source_id > stored_source_id))
    is_invalidated = is_topup & (col("refunded") | (col("first_id") < stored_source_id))
    overrides = when(isnull("fresh"), is_invalidated).otherwise(
        has_precedence | lit(final)
    )

    def resolve(stored: DataFrame) -> DataFrame:
        states = (
            None if payments is None else _filter_relevant_payments(payments, stored)
        )
        return _resolve_conflicts(_pairs(incoming, stored, states), overrides)

    def build_changes() -> DataFrame:
        return _as_changes(
            _filter_changed(resolve(invoices.read_including(ids, origins=True)))
        )

    def build_documents() -> DataFrame:
        retained = resolve(invoices.read(origins=True)).filter(isnotnull("wanted"))
        return retained.select("doc_id", "wanted.*").sortWithinPartitions("doc_id")

    if within_broadcast_limit(incoming) or not invoices.is_smaller_than(incoming):
        invoices.update(build_changes, progress)
    else:
        invoices.rebuild(build_documents, progress)


def reconcile_costs(
    costs: DataFrame, payments: DataFrame, invoices: Collection
) -> None:
    """Sync the unprotected documents to match ``costs``, which must cover the full source.

    Open ``invoices`` before reading the source, so that newer concurrent writes are preserved.
    """
    incoming = invoices.with_origins(costs)
    stored = invoices.read(origins=True)
    pairs = _pairs(incoming, stored, payments.filter("refunded"))
    _apply_with_conflict_check(
        _filter_changed(_resolve_conflicts(pairs, prevails=lit(True))), invoices
    )


def reconcile_lookup(documents: DataFrame, lookup: Collection) -> None:
    """Like :func:`reconcile_costs`, for a collection in which only live writes are protected."""
    pairs = join_documents(
        "full", wanted=lookup.with_origins(documents), stored=lookup.read(origins=True)
    )
    needs_update = isnull("stored.request_id") & ~col("wanted").eqNullSafe(
        col("stored")
    )
    _apply_with_conflict_check(pairs.filter(needs_update), lookup)


def insert_missing(documents: DataFrame, collection: Collection) -> None:
    """Insert the ``documents`` whose ids are not already in the collection."""
    documents = materialize(documents, "new-documents")
    ids = documents.select("doc_id")
    collection.update(
        lambda: as_changes(
            documents.join(collection.read_including(ids), "doc_id", "anti")
        )
    )


def _pairs(
    incoming: DataFrame, stored: DataFrame, payments: DataFrame | None
) -> DataFrame:
    """Full outer join incoming and stored documents by id, with the stored side's payment state."""
    incoming = _pack_as_struct(incoming, "fresh")
    stored = _pack_as_struct(stored, "stored")
    if payments is None:
        default_state = {"first_id": lit(None).cast("bigint"), "refunded": lit(False)}
        return incoming.join(stored, "doc_id", "full").withColumns(default_state)
    states = payments.select(col("pay_no").alias("doc_id"), "first_id", "refunded")
    return incoming.join(stored.join(states, "doc_id", "left"), "doc_id", "full")


def _filter_relevant_payments(payments: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``payments`` that match a stored top-up, as only these can change a document."""
    topups = stored.filter(col("form") == LEDGER).select(col("doc_id").alias("pay_no"))
    return payments.join(topups, "pay_no", "semi")


def _resolve_conflicts(pairs: DataFrame, prevails: Column) -> DataFrame:
    """Add a ``wanted`` column with each pair's resolved document, or null if none should exist."""
    stored = col("stored")
    is_unprotected = (
        (stored["status"] == rules.OPEN)
        & stored["request_id"].isNull()
        & stored["form"].isin(LEDGER, PAYMENTS)
        & (stored["cost_type"] == rules.NEW_COST_DEFAULTS["cost_type"])
    )
    is_refunded_topup = col("refunded") & (stored["form"] == LEDGER)
    resolved_document = (
        when(stored.isNull() | (is_unprotected & prevails), col("fresh"))
        .when(is_refunded_topup, stored.withField("status", lit(rules.REFUNDED)))
        .otherwise(stored)
    )
    return pairs.withColumn("wanted", resolved_document)


def _filter_changed(resolved: DataFrame) -> DataFrame:
    return resolved.filter(~col("wanted").eqNullSafe(col("stored")))


def _apply_with_conflict_check(diff: DataFrame, collection: Collection) -> None:
    """Compute the expensive diff once and apply it, skipping concurrently modified documents."""
    diff = materialize(diff.select("doc_id", "stored", "wanted"), "differences")
    read_version = collection.version

    def build_changes() -> DataFrame:
        if collection.version == read_version:
            return _as_changes(diff)
        current = _pack_as_struct(collection.read(ids=diff, origins=True), "present")
        is_unchanged = col("present").eqNullSafe(col("stored"))
        return _as_changes(diff.join(current, "doc_id", "left").filter(is_unchanged))

    collection.update(build_changes)


def _pack_as_struct(documents: DataFrame, name: str) -> DataFrame:
    return documents.select(
        "doc_id", struct(*documents.drop("doc_id").columns).alias(name)
    )


def _as_changes(resolved: DataFrame) -> DataFrame:
    return resolved.select("doc_id", "wanted.*", isnull("wanted").alias(DELETED))
