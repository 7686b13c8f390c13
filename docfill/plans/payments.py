"""Per-payment state for incremental ledger loads.

Each state holds the payment's ``first_id``, a ``refunded`` flag, and the values of its first
posting as ``topup`` if that is a paid first top-up. Merging states is order-independent and
idempotent, so all loads share one state table and never need to reread old postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, min_by, struct, when
from pyspark.sql.types import BooleanType

from docfill import rules
from docfill.functions.predicates import holds
from docfill.operators.rows import require_key
from docfill.schemas import LONG, TEXT, schema_of
from docfill.sinks.collection import Collection, as_changes
from docfill.sinks.store import Store
from docfill.workspace import materialize

_TOPUP_SCHEMA = schema_of(wallet_no=TEXT, amount=TEXT, booked_time=TEXT)
_STATE_SCHEMA = schema_of(
    pay_no=TEXT, first_id=LONG, refunded=BooleanType(), topup=_TOPUP_SCHEMA
)


def payment_states(postings: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Aggregate ``postings`` and any ``known`` states into one state per ``pay_no``."""
    return _merge_states(postings, known).select(*_STATE_SCHEMA.names)


def get_eligible_topups(states: DataFrame) -> DataFrame:
    """Return the first posting of each unrefunded payment, if it is a paid first top-up."""
    eligible = states.filter(isnotnull("topup") & ~col("refunded"))
    return eligible.select("pay_no", col("first_id").alias("id"), "topup.*")


def get_state_collection(store: Store) -> Collection:
    return store.collection("payment_states", _STATE_SCHEMA, key=["pay_no"])


def update_payment_states(postings: DataFrame, store: Store) -> DataFrame:
    """Merge ``postings`` into the stored states, and return the affected payments' new states.

    A small batch reads and writes only the affected payments. A batch with more rows than the state
    table triggers a full rewrite, which is cheaper than looking up its payments by key.
    """
    state_collection = get_state_collection(store)
    if postings.count() > state_collection.stored_rows():
        states = state_collection.rebuild(
            lambda: _sort_by_key(_merge_states(postings, known=state_collection.read()))
        )
        return states.filter("touched").select(*_STATE_SCHEMA.names)

    affected_keys = materialize(
        require_key(postings, "pay_no").select("pay_no").distinct(), "payments"
    )

    def build_state_changes() -> DataFrame:
        states = payment_states(
            postings, known=state_collection.read(ids=affected_keys)
        )
        return as_changes(materialize(states, "payment-states"))

    return state_collection.update(build_state_changes).select(*_STATE_SCHEMA.names)


def rebuild_payment_states(
    ledger: DataFrame, state_collection: Collection
) -> DataFrame:
    """Overwrite ``state_collection`` with the states of the full ``ledger``, and return them."""
    return state_collection.rewrite(_sort_by_key(payment_states(ledger)))


def _merge_states(postings: DataFrame, known: DataFrame | None) -> DataFrame:
    """Compute :func:`payment_states`, with a ``touched`` flag for the payments in ``postings``."""
    states = require_key(postings, "pay_no").select(
        "pay_no",
        col("id").alias("first_id"),
        holds(rules.is_blocking_refund()).alias("refunded"),
        when(rules.is_first_topup(), struct(*_TOPUP_SCHEMA.names)).alias("topup"),
        lit(True).alias("touched"),
    )
    if known is not None:
        states = states.unionByName(known.withColumn("touched", lit(False)))
    return states.groupBy("pay_no").agg(
        F.min("first_id").alias("first_id"),
        bool_or("refunded").alias("refunded"),
        min_by("topup", "first_id").alias("topup"),
        bool_or("touched").alias("touched"),
    )


def _sort_by_key(states: DataFrame) -> DataFrame:
    """Sort each partition by ``pay_no`` to enable data skipping in later loads."""
    return states.sortWithinPartitions("pay_no")
