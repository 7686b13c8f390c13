"""A chunked fee backfill that can resume from its last checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfill.files import Journal
from docfill.operators.quantiles import (
    KeyRange,
    compute_range_boundaries,
    ranges_from_boundaries,
)
from docfill.plans.backfill import quarantining
from docfill.plans.feeds import build_fee_invoices
from docfill.rules import SOURCE_ZONE
from docfill.schemas import INVOICES
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder


class ChunkedFeeBackfill:
    """Load ``payments`` in id ranges of similar size, committing each chunk separately.

    The ranges and the completed chunk count are checkpointed in the store under ``name``. Chunks
    load in ascending order, so the highest id per trade number also wins across chunks. Chunk
    writes are idempotent, so a run can safely be interrupted at any point.
    """

    def __init__(
        self,
        payments: DataFrame,
        store: Store,
        portions: int = 3,
        name: str = "fee-backfill",
        zone: str = SOURCE_ZONE,
    ) -> None:
        self._payments = payments
        self._store = store
        self._zone = zone
        self._progress = Journal(store.spark, store.path(f"progress/{name}"))
        if self._progress.current is None:
            self._progress.append(
                {
                    "cuts": compute_range_boundaries(payments, "id", portions),
                    "finished": 0,
                }
            )

    def pending(self) -> list[KeyRange]:
        """Return the id ranges not yet checkpointed as complete, in load order."""
        progress = self._progress.current
        return ranges_from_boundaries(progress["cuts"])[progress["finished"] :]

    def write_next(self) -> None:
        """Write the documents and rejects of the next chunk."""
        feed = build_fee_invoices(
            self._payments.filter(self.pending()[0].contains("id")), self._zone
        )
        with quarantining([feed], self._store):
            self._store.collection(INVOICES).upsert(feed.documents)

    def record_next(self) -> None:
        """Checkpoint the chunk that was just written as complete."""
        progress = self._progress.current
        self._progress.append({**progress, "finished": progress["finished"] + 1})

    def run(self) -> None:
        """Load all pending chunks."""
        while self.pending():
            self.write_next()
            self.record_next()


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted fee backfill, resume it and return the resulting invoices.

    The first run stops in the worst-case state: its second chunk is written but not checkpointed.
    """
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "restart", start_from=tables)

    interrupted_run = ChunkedFeeBackfill(tables.payments, store)
    interrupted_run.write_next()
    interrupted_run.record_next()
    interrupted_run.write_next()

    ChunkedFeeBackfill(tables.payments, store).run()
    return store.collection(INVOICES).read()
