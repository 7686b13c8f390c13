"""Incremental loads of the invoice collection from source rows added since the last run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docfill.operators.documents import union_all
from docfill.operators.quantiles import KeyRange, compute_range_boundaries
from docfill.plans.backfill import quarantining
from docfill.plans.feeds import (
    build_fee_invoices,
    merge_feed_documents,
    build_topup_costs,
)
from docfill.plans.payments import update_payment_states, get_eligible_topups
from docfill.plans.precedence import apply_cost_updates
from docfill.rules import SOURCE_ZONE
from docfill.schemas import INVOICES, LEDGER, PAYMENTS
from docfill.sinks.collection import Progress
from docfill.sinks.store import Store
from docfill.sources.tables import Source, TableFolder

COST_TABLES = (LEDGER, PAYMENTS)

Tables = Mapping[str, DataFrame]

# The maximum id of each table at a point in time. Empty tables have no entry.
Watermarks = Mapping[str, int]


def get_max_ids(tables: Tables) -> dict[str, int]:
    max_id_dfs = [
        df.groupBy(lit(name).alias("name")).agg(F.max("id"))
        for name, df in tables.items()
    ]
    return dict(union_all(max_id_dfs).collect())


def load_rows(
    tables: Tables,
    accounts: DataFrame,
    store: Store,
    zone: str,
    progress: Progress = None,
) -> None:
    """Load any batch of ledger and payment rows using the rules in ``docfill.plans.precedence``.

    Each payment's history comes from its stored state, so earlier postings are not reread.
    """
    states = update_payment_states(tables[LEDGER], store)
    topup_feed = build_topup_costs(get_eligible_topups(states), accounts, zone)
    feeds = [topup_feed, build_fee_invoices(tables[PAYMENTS], zone)]
    with quarantining(feeds, store):
        apply_cost_updates(
            merge_feed_documents(feeds), store.collection(INVOICES), states, progress
        )


def load_new_rows(
    source: Source,
    store: Store,
    upto: Watermarks | None = None,
    zone: str = SOURCE_ZONE,
) -> bool:
    """Update the open costs to match a full load, reading only new postings and fees.

    A new refund deletes an open top-up and marks a processed one. Processed costs are never reset.

    Rows must arrive in id order; see ``docfill.plans.cutover`` for other sources.
    Watermarks are stored in the same commit as the documents. ``upto`` defers rows above
    the given ids to a later run. Returns whether any rows were loaded.
    """
    previous_watermarks = store.collection(INVOICES).progress.get("loaded_ids", {})
    new_rows = {
        name: source.selection(
            name, KeyRange(previous_watermarks.get(name), (upto or {}).get(name))
        )
        for name in COST_TABLES
    }
    watermarks = {**previous_watermarks, **get_max_ids(new_rows)}
    if watermarks != previous_watermarks:
        load_rows(
            new_rows, source.accounts, store, zone, progress={"loaded_ids": watermarks}
        )
    return watermarks != previous_watermarks


def incremental_invoice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new invoice collection in three incremental runs over ascending id ranges."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "incremental")
    boundaries = [
        compute_range_boundaries(tables.table(name), "id", 3) for name in COST_TABLES
    ]
    for upper_bounds in zip(*boundaries, strict=True):
        load_new_rows(
            tables, store, upto=dict(zip(COST_TABLES, upper_bounds, strict=True))
        )
    load_new_rows(tables, store)
    return store.collection(INVOICES).read()
