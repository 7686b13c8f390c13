"""Online backfill from a database that is still accepting writes, with cutover to live writers.

The fence is a snapshot of each table's maximum id. ``backfill`` loads the rows up to it and
``follow`` loads those after it, in any order. Id watermarks miss updates, deletes and late commits,
so ``finish`` reconciles the store against the full source. Live services can start writing at
any point through ``store_live_writes``, and their writes are never overwritten.
"""

from __future__ import annotations

from docfill.files import Journal
from docfill.operators.documents import union_all
from docfill.operators.quantiles import KeyRange
from docfill.plans.backfill import quarantining
from docfill.plans.feeds import (
    build_fee_feed,
    merge_feed_documents,
    build_topup_costs,
    build_wallet_user_documents,
)
from docfill.plans.incremental import (
    COST_TABLES,
    Watermarks,
    Tables,
    get_max_ids,
    load_rows,
)
from docfill.plans.maintenance import sync_collection
from docfill.plans.payments import (
    rebuild_payment_states,
    get_eligible_topups,
    get_state_collection,
)
from docfill.plans.precedence import insert_missing, reconcile_costs, reconcile_lookup
from docfill.rules import SOURCE_ZONE
from docfill.schemas import ACCOUNTS, INVOICES, SOURCE_TABLES, WALLET_LOOKUP
from docfill.sinks.store import Store
from docfill.sources.tables import Source


class Cutover:
    """Loads ``source`` into ``store``. The first instance saves the fence; later ones reuse it."""

    def __init__(self, source: Source, store: Store, zone: str = SOURCE_ZONE) -> None:
        self._source = source
        self._store = store
        self._zone = zone
        self._progress = Journal(store.spark, store.path("progress/cutover"))
        if self._progress.current is None:
            max_ids = {name: source.highest_id(name) for name in SOURCE_TABLES}
            fence = {
                name: max_id for name, max_id in max_ids.items() if max_id is not None
            }
            self._progress.append({"fence": fence, "followed": fence})

    def backfill(self) -> None:
        """Load the rows up to the fence, without overwriting newer data."""
        self._load({}, self._progress.current["fence"])

    def follow(self, look_back: int = 0) -> None:
        """Load the rows added since the last call, or since the fence.

        ``look_back`` rereads that many ids before the last watermark, so that transactions
        committed out of id order are picked up now rather than by ``finish``.
        """
        progress = self._progress.current
        watermarks = dict(progress["followed"])
        tables = self._load(
            {name: watermark - look_back for name, watermark in watermarks.items()}, {}
        )
        for name, max_id in get_max_ids(tables).items():
            watermarks[name] = max(max_id, watermarks.get(name, max_id))
        self._progress.append({**progress, "followed": watermarks})

    def finish(self) -> None:
        """Reconcile the open costs, the lookup and the quarantine with a full load of the source.

        Only changed documents are written, and protected ones are preserved. Payment states are
        overwritten, so stop incremental ledger loads first; live services can keep writing.
        """
        source = self._source
        store = self._store
        zone = self._zone
        invoices = store.collection(INVOICES)
        lookup = store.collection(WALLET_LOOKUP)
        state_collection = get_state_collection(store)
        states = rebuild_payment_states(source.ledger, state_collection)

        accounts = source.accounts
        feeds = [
            build_topup_costs(get_eligible_topups(states), accounts, zone),
            build_fee_feed(source, zone),
        ]
        with quarantining(feeds, store):
            reconcile_costs(merge_feed_documents(feeds), states, invoices)
            sync_collection(
                union_all([feed.rejects for feed in feeds]), store.quarantine()
            )
        reconcile_lookup(build_wallet_user_documents(accounts), lookup)

    def _load(self, after: Watermarks, upto: Watermarks) -> Tables:
        id_ranges = {
            name: KeyRange(after.get(name), upto.get(name)) for name in SOURCE_TABLES
        }
        tables = {
            name: self._source.selection(name, id_ranges[name]) for name in COST_TABLES
        }
        accounts = self._source.accounts
        load_rows(tables, accounts, self._store, self._zone)
        tables[ACCOUNTS] = accounts.filter(id_ranges[ACCOUNTS].contains("id"))
        insert_missing(
            build_wallet_user_documents(tables[ACCOUNTS]),
            self._store.collection(WALLET_LOOKUP),
        )
        return tables
