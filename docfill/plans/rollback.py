"""Backfill rollback using an undo log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docfill.functions.predicates import first_matching_label
from docfill.operators.documents import join_documents
from docfill.plans.feeds import build_fee_invoices
from docfill.schemas import INVOICES, TEXT, schema_of
from docfill.sinks.collection import (
    DELETED,
    ORIGIN_COLUMNS,
    Collection,
    ensure_collection,
)
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from docfill.workspace import cached


class RollbackMismatchError(RuntimeError):
    """Raised when a rolled-back collection does not match its state before the run."""


def build_undo_log(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the undo log for writing ``documents``, with one row per inserted or updated id.

    ``undo_action`` is ``delete`` for inserts and ``restore`` for updates. Restore rows include the
    previously stored values.
    """
    action = first_matching_label(
        {"delete": col("stored").isNull()}, otherwise="restore"
    )
    return (
        join_documents(
            "left", fresh=documents[stored.drop(*ORIGIN_COLUMNS).columns], stored=stored
        )
        .filter(~col("fresh").eqNullSafe(col("stored").dropFields(*ORIGIN_COLUMNS)))
        .select("doc_id", "stored.*", action.alias("undo_action"))
    )


def merge_with_undo(documents: DataFrame, collection: Collection) -> Collection:
    """Write an undo log for ``documents``, merge them and return the log.

    The log is stored in the collection's ``undo/`` folder, under the version it restores.
    """
    undo_log = ensure_collection(
        collection.spark,
        f"{collection.path}/undo/{collection.version:06d}",
        schema_of(*collection.schema, undo_action=TEXT),
    )
    with cached(documents):
        undo_log.rewrite(build_undo_log(collection.read(origins=True), documents))
        collection.merge(documents)
    return undo_log


def roll_back(collection: Collection, undo_log: DataFrame) -> None:
    """Roll back one run, preserving later writes to documents that the run did not change."""
    collection.apply(undo_log.withColumn(DELETED, col("undo_action") == "delete"))


def verify_restored(restored: DataFrame, original: DataFrame) -> None:
    """Raise ``RollbackMismatchError`` if the restored and original documents differ."""
    pairs = join_documents("full", restored=restored, original=original)
    mismatch_count = pairs.filter(~col("restored").eqNullSafe(col("original"))).count()
    if mismatch_count:
        raise RollbackMismatchError(
            f"{mismatch_count} documents differ from the original"
        )


def backfill_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fee backfill, roll it back, verify the result and return the undo log."""
    tables = TableFolder(spark, data_dir)
    invoices = Store.for_run(spark, "rollback", start_from=tables).collection(INVOICES)
    undo_log = merge_with_undo(build_fee_invoices(tables.payments).documents, invoices)
    roll_back(invoices, undo_log.read(origins=True))
    verify_restored(invoices.read(), tables.invoices)
    return undo_log.read()
