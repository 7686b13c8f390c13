"""Export documents as JSON write requests for search indexing or backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfill.operators.documents import to_write_requests
from docfill.plans.feeds import build_all_invoices, build_wallet_user_documents
from docfill.schemas import INVOICES, WALLET_LOOKUP
from docfill.sinks.bulk_files import bulk_export, read_bulk_export
from docfill.sources.tables import Source, TableFolder
from docfill.workspace import new_run_folder


def build_write_requests(source: Source) -> DataFrame:
    """Build one write request per document from all three jobs, each with a unique target."""
    invoice_requests = to_write_requests(build_all_invoices(source), INVOICES)
    return invoice_requests.unionByName(
        to_write_requests(build_wallet_user_documents(source.accounts), WALLET_LOOKUP)
    )


def document_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents of all three jobs as bulk-request files, and read them back."""
    path = new_run_folder(spark, "bulk-export")
    bulk_export(build_write_requests(TableFolder(spark, data_dir)), path)
    return read_bulk_export(spark, path)


def invoice_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write requests needed to rebuild the stored invoice collection."""
    return to_write_requests(TableFolder(spark, data_dir).invoices, INVOICES)
