"""Reprocess quarantined rows after the source data has been corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from docfill.functions.predicates import first_matching_label
from docfill.operators.documents import fill_missing_ids, union_all
from docfill.operators.joins import lookup_join
from docfill.plans.backfill import backfill
from docfill.plans.feeds import (
    build_fee_costs,
    build_job_feed,
    build_first_topup_invoices,
    select_paid_fees,
    merge_feed_documents,
)
from docfill.plans.maintenance import sync_collection
from docfill.plans.precedence import apply_cost_updates
from docfill.rules import SOURCE_ZONE
from docfill.schemas import INVOICES, LEDGER, PAYMENTS
from docfill.sinks.store import REJECT_KEY, Store
from docfill.sources.changes import SourceSnapshot
from docfill.sources.tables import Source, TableFolder
from docfill.workspace import materialize


def redrive(source: Source, store: Store, zone: str = SOURCE_ZONE) -> DataFrame:
    """Load the quarantined rows that are now valid and report an ``outcome`` for every row.

    The outcome is ``deleted``, ``not_selected``, ``still_rejected``, ``superseded`` (by another
    row's document) or ``loaded`` (reported with the stored values). Only ``still_rejected`` rows
    remain in quarantine. Unrelated and protected documents are left unchanged.
    """
    quarantine = store.quarantine()
    invoices = store.collection(INVOICES)
    classified = materialize(
        _classify_rejects(quarantine.read().select(*REJECT_KEY), source, zone),
        "verdicts",
    )
    outcome = col("outcome")
    apply_cost_updates(classified.filter(outcome == "loaded"), invoices, final=True)
    sync_collection(classified.filter(outcome == "still_rejected"), quarantine)

    report = classified.select(*REJECT_KEY, "outcome", "reason", "raw_value", "doc_id")
    loaded = report.filter(outcome == "loaded")
    stored = invoices.read(ids=loaded).select(
        "doc_id", "user_id", "cost_count", "pay_time"
    )
    return report.filter(outcome != "loaded").unionByName(
        loaded.join(stored, "doc_id"), allowMissingColumns=True
    )


def _classify_rejects(rejects: DataFrame, source: Source, zone: str) -> DataFrame:
    """Assign each reject an outcome, converting only source rows that share its document id."""
    ledger, payments = source.ledger, source.payments
    keyed_tables = {
        LEDGER: ledger.withColumn("doc_id", col("pay_no")),
        PAYMENTS: fill_missing_ids(payments, "trade_no", PAYMENTS, "id"),
    }
    source_keys = [
        table.select(lit(form).alias("form"), col("id").alias("source_id"), "doc_id")
        for form, table in keyed_tables.items()
    ]
    matched = materialize(
        union_all(source_keys).join(rejects, [*REJECT_KEY], "semi"), "retried-rows"
    )
    ids = matched.select("doc_id").distinct()
    candidates = {
        form: materialize(
            lookup_join(table, ids, ["doc_id"], how="semi").drop("doc_id"), "rivals"
        )
        for form, table in keyed_tables.items()
    }
    topups = build_first_topup_invoices(candidates[LEDGER], source.accounts, zone)
    feeds = [topups, build_fee_costs(select_paid_fees(candidates[PAYMENTS]), zone)]

    def flag_keys(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(*REJECT_KEY, lit(True).alias(flag_col))

    outcome = first_matching_label(
        {
            "deleted": isnull("is_present"),
            "still_rejected": isnotnull("reason"),
            "not_selected": isnull("converts"),
            "superseded": isnull("doc_id"),
        },
        otherwise="loaded",
    )
    for lookup in (
        flag_keys(matched, "is_present"),
        union_all([feed.rejects for feed in feeds]),
        flag_keys(union_all([feed.writes for feed in feeds]), "converts"),
        merge_feed_documents(feeds),
    ):
        rejects = rejects.join(lookup, [*REJECT_KEY], "left")
    return rejects.withColumn("outcome", outcome)


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then redrive its rejects against the source with its change logs applied."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "redrive")
    backfill([build_job_feed(LEDGER, tables), build_job_feed(PAYMENTS, tables)], store)
    return redrive(SourceSnapshot(tables), store)
