"""Tests for incremental loads from growing source tables."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from docfill.plans.cutover import Cutover
from docfill.plans.feeds import build_all_invoices, build_wallet_user_documents
from docfill.plans.incremental import load_new_rows
from docfill.plans.payments import (
    payment_states,
    update_payment_states,
    get_state_collection,
)
from docfill.plans.precedence import (
    reconcile_lookup,
    apply_cost_updates,
    store_live_writes,
)
from docfill.schemas import INVOICES, LEDGER, PAYMENTS, WALLET_LOOKUP
from docfill.sinks.collection import Collection
from docfill.sinks.store import Store
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_cost,
    fee,
    make_df,
    make_posting,
    refund,
)

INITIAL_TABLES = {
    "user_account": [(1, "W1"), (2, "W2")],
    "wallet_account_record": [
        make_posting(1, "refunded later"),
        refund(2, "refund first"),
        make_posting(3, "pending first", status=1),
        make_posting(4, "fee later"),
        make_posting(5, "untouched", wallet="W2"),
    ],
    "pay_record": [
        fee(1, "fee first"),
        fee(2, "corrected"),
        fee(3, "spoilt"),
        fee(4, "fee refund"),
    ],
}
NEW_ROWS = {
    "user_account": [],
    "wallet_account_record": [
        refund(11, "refunded later"),
        make_posting(12, "refund first"),
        make_posting(13, "pending first"),
        make_posting(14, "fee first", amount="7"),
        refund(15, "fee refund"),
        make_posting(16, "new", time="2001-01-01 00:00:00"),
    ],
    "pay_record": [
        fee(11, "fee later", "8"),
        fee(12, "corrected", "9"),
        fee(13, "spoilt", "n/a"),
    ],
}
UPDATED_TABLES = {name: rows + NEW_ROWS[name] for name, rows in INITIAL_TABLES.items()}


def test_incremental_loads_match_full_load_and_rerun_is_noop(make_tables, store):
    updated_tables = make_tables(**UPDATED_TABLES)
    assert load_new_rows(make_tables(**INITIAL_TABLES), store, upto={LEDGER: 99})
    assert load_new_rows(updated_tables, store)
    assert not load_new_rows(updated_tables, store)
    invoices = store.collection(INVOICES)
    assert to_multiset(invoices.read()) == to_multiset(
        build_all_invoices(updated_tables)
    )
    assert invoices.progress == {"loaded_ids": {LEDGER: 16, PAYMENTS: 13}}
    assert collect_as_dict(store.quarantine().read(), "source_id", "reason") == {
        13: "bad_amount"
    }


def test_duplicate_posting_does_not_reset_loaded_cost(spark, make_tables, store):
    accounts = [(1, "W1")]
    ledger = [make_posting(1, "P"), make_posting(2, "P")]
    tables = make_tables(user_account=accounts, wallet_account_record=ledger)
    load_new_rows(tables, store, upto={LEDGER: 1})
    invoiced_cost = make_cost("P", form=LEDGER, status=2, application="A1")
    store.collection(INVOICES).upsert(make_df(spark, INVOICES, [invoiced_cost]))
    load_new_rows(tables, store)
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        [invoiced_cost]
    )


def test_retry_recovers_from_failed_document_write(make_tables, store, monkeypatch):
    def fail_invoice_writes(collection, *args):
        if collection.path.endswith(INVOICES):
            raise OSError("made-up failure")
        original_apply(collection, *args)

    tables = make_tables(**UPDATED_TABLES)
    original_apply = Collection.apply
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Collection, "apply", fail_invoice_writes)
        load_new_rows(tables, store)
    assert store.collection(INVOICES).progress == {}
    load_new_rows(tables, store)
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        build_all_invoices(tables)
    )


def test_incremental_load_does_not_need_previously_loaded_rows(make_tables, store):
    load_new_rows(make_tables(**INITIAL_TABLES), store)
    load_new_rows(
        make_tables(**{**NEW_ROWS, "user_account": INITIAL_TABLES["user_account"]}),
        store,
    )
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        build_all_invoices(make_tables(**UPDATED_TABLES))
    )


def test_refunds_delete_only_open_topups_and_fees_do_not_reset_costs(
    spark, tmp_path, make_tables
):
    unchanged_costs = [
        make_cost("fee"),
        make_cost("foreign", form="toll"),
        make_cost("T", status=2, application="A"),
    ]
    topups = [
        make_cost("open", form=LEDGER),
        make_cost("invoiced", status=2, form=LEDGER, application="A"),
    ]
    refunds = [
        refund(n, document[0]) for n, document in enumerate(unchanged_costs + topups)
    ]
    tables = make_tables(
        invoice=unchanged_costs + topups,
        wallet_account_record=refunds,
        pay_record=[fee(1, "T", "5"), fee(2, "foreign")],
    )
    store = Store(spark, str(tmp_path), start_from=tables)
    load_new_rows(tables, store)
    refunded_cost = make_cost("invoiced", status=9, form=LEDGER, application="A")
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        [*unchanged_costs, refunded_cost]
    )


def test_late_backfill_does_not_overwrite_newer_rows(make_tables, store):
    Cutover(make_tables(**INITIAL_TABLES), store)
    updated_tables = make_tables(
        **{
            **UPDATED_TABLES,
            "user_account": [*UPDATED_TABLES["user_account"], (3, "W2")],
        }
    )
    Cutover(updated_tables, store).follow()
    Cutover(updated_tables, store).backfill()
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        build_all_invoices(updated_tables)
    )
    wallets = collect_as_dict(
        store.collection(WALLET_LOOKUP).read(), "doc_id", "wallet_no"
    )
    assert wallets == {"1": "W1", "2": "W2", "3": "W2"}


def test_cutover_finish_preserves_live_writes_and_reconciles_lookup(
    spark, make_tables, store
):
    fees = [fee(1, "T")]
    cutover = Cutover(
        make_tables(user_account=[(1, "old"), (2, "W2")], pay_record=fees), store
    )
    invoiced_cost = make_cost("T", status=2, application="A1")
    store_live_writes(
        make_df(spark, INVOICES, [invoiced_cost]).withColumn("n", lit(1)), store, "n"
    )
    cutover.backfill()
    Cutover(
        make_tables(user_account=[(1, "new")], pay_record=[*fees, fee(2, "T")]), store
    ).finish()
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        [invoiced_cost]
    )
    assert to_multiset(store.collection(WALLET_LOOKUP).read()) == to_multiset(
        [("1", "1", "new")]
    )


def test_late_commits_are_loaded_by_lookback_or_cutover_finish(make_tables, store):
    def make_source_tables(postings, fees):
        return make_tables(
            **{"user_account": [(1, "W1")], LEDGER: postings, PAYMENTS: fees}
        )

    def get_stored_ids():
        return set(collect_as_dict(store.collection(INVOICES).read(), "doc_id", "form"))

    postings, fees = [make_posting(10, "preceded")], [fee(10, "seen")]
    Cutover(make_source_tables(postings, fees), store).backfill()
    postings.append(make_posting(9, "preceded", status=1))
    fees += [fee(9, "late"), fee(1, "far below the mark")]
    Cutover(make_source_tables(postings, fees), store).follow(look_back=5)
    assert "late" in get_stored_ids() and "preceded" not in get_stored_ids()
    Cutover(make_source_tables(postings, fees), store).finish()
    assert get_stored_ids() == {"seen", "late", "far below the mark"}


def test_cutover_finish_applies_updates_and_deletes_but_preserves_protected_costs(
    spark, tmp_path, make_tables
):
    protected_costs = [
        make_cost("invoiced", 1, status=2, application="A1"),
        make_cost("foreign", form="toll"),
    ]
    initial_tables = make_tables(
        invoice=[*protected_costs, make_cost("never paid")],
        user_account=[(1, "W1")],
        wallet_account_record=[
            make_posting(1, "refused"),
            refund(2, "refused"),
            make_posting(3, "shared"),
        ],
        pay_record=[
            *[
                fee(1, "invoiced"),
                fee(2, "pending", status=1),
                fee(3, "deleted"),
                fee(4, "shared"),
            ],
            *[fee(5, "repaired", "x"), fee(6, "spoilt"), fee(7, "bad and gone", "x")],
        ],
    )
    updated_tables = make_tables(
        user_account=[(2, "W1")],
        wallet_account_record=[
            make_posting(1, "refused"),
            refund(2, "refused", state=3),
            make_posting(3, "shared"),
        ],
        pay_record=[
            fee(1, "invoiced"),
            fee(2, "pending"),
            fee(5, "repaired"),
            fee(6, "spoilt", amount=""),
        ],
    )
    store = Store(spark, str(tmp_path), start_from=initial_tables)
    Cutover(initial_tables, store).backfill()
    Cutover(updated_tables, store).finish()
    topups = [
        make_cost(doc_id, form=LEDGER, user="2") for doc_id in ("refused", "shared")
    ]
    expected = [*protected_costs, *topups, make_cost("pending"), make_cost("repaired")]
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(expected)
    assert collect_as_dict(store.quarantine().read(), "source_id", "raw_value") == {
        6: ""
    }


def test_reconcile_lookup_preserves_concurrent_write(spark, store):
    stale_collection = store.collection(WALLET_LOOKUP)
    live_df = make_df(spark, WALLET_LOOKUP, [("1", "1", "live")])
    store_live_writes(live_df.withColumn("n", lit(1)), store, "n", WALLET_LOOKUP)
    accounts_df = make_df(spark, "user_account", [(1, "older"), (2, "W2")])
    reconcile_lookup(build_wallet_user_documents(accounts_df), stale_collection)
    assert collect_as_dict(stale_collection.read(), "doc_id", "wallet_no") == {
        "1": "live",
        "2": "W2",
    }


def test_cutover_writes_each_payment_once_in_backfill_and_once_in_finish(
    make_tables, store, monkeypatch
):
    def write_and_count_rows(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    charges = [make_posting(100 + n, f"charge {n}", label="toll") for n in range(1000)]
    backfill_tables = make_tables(
        **{**UPDATED_TABLES, LEDGER: UPDATED_TABLES[LEDGER] + charges}
    )
    final_tables = make_tables(
        **{**INITIAL_TABLES, LEDGER: INITIAL_TABLES[LEDGER] + charges}
    )
    original_write = DataFrameWriter.parquet
    row_counts = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    Cutover(backfill_tables, store).backfill()
    Cutover(final_tables, store).finish()
    assert sum(row_counts) // len(charges) == 2
    assert to_multiset(store.collection(INVOICES).read()) == to_multiset(
        build_all_invoices(final_tables)
    )
    assert to_multiset(get_state_collection(store).read().collect()) == to_multiset(
        payment_states(final_tables.ledger).collect()
    )


@pytest.mark.parametrize(("new_payments", "folders"), [(0, 2), (10, 1)])
def test_state_update_rewrites_only_for_large_batches_and_returns_affected_states(
    spark, store, new_payments, folders
):
    initial_postings = [
        make_posting(5, "refunded"),
        make_posting(6, "preceded"),
        make_posting(7, "untouched"),
    ]
    new_postings = [refund(8, "refunded"), make_posting(1, "preceded", status=1)]
    new_postings += [make_posting(10 + n, f"new {n}") for n in range(new_payments)]
    update_payment_states(make_df(spark, LEDGER, initial_postings), store)
    affected_df = update_payment_states(make_df(spark, LEDGER, new_postings), store)
    expected_df = payment_states(
        make_df(spark, LEDGER, initial_postings + new_postings)
    )
    state_collection = get_state_collection(store)
    assert to_multiset(affected_df.collect()) == to_multiset(
        expected_df.filter("pay_no != 'untouched'").collect()
    )
    assert to_multiset(state_collection.read().collect()) == to_multiset(
        expected_df.collect()
    )
    assert len(state_collection.folders()) == folders


def test_cost_rewrite_preserves_precedence_and_concurrent_write(
    spark, tmp_path, make_tables, as_if_huge, monkeypatch
):
    def rewrite_after_concurrent_write(collection, *args):
        monkeypatch.undo()
        store_live_writes(
            make_df(spark, INVOICES, [live_cost]).withColumn("n", lit(1)), store, "n"
        )
        return collection.rewrite(*args)

    live_cost = make_cost("live", 7)
    new_costs = [make_cost(f"new {n}") for n in range(1000)]
    unchanged_costs = [
        make_cost("other"),
        make_cost("standing", form=LEDGER),
        make_cost("T", status=2, application="A"),
    ]
    topups = [
        make_cost("open", form=LEDGER),
        make_cost("invoiced", status=2, form=LEDGER, application="A"),
    ]
    tables = make_tables(
        invoice=[*unchanged_costs, *topups, make_cost("shared", form=LEDGER)],
        wallet_account_record=[
            refund(1, "open"),
            refund(2, "invoiced"),
            make_posting(3, "standing"),
        ],
    )
    store = Store(spark, str(tmp_path), start_from=tables)
    costs_df = make_df(
        spark,
        INVOICES,
        [*new_costs, make_cost("live"), make_cost("T"), make_cost("shared")],
    )
    monkeypatch.setattr(Collection, "rewrite", rewrite_after_concurrent_write)
    apply_cost_updates(
        costs_df, store.collection(INVOICES), payment_states(tables.ledger), {"mark": 3}
    )
    invoices = store.collection(INVOICES)
    refunded_cost = make_cost("invoiced", status=9, form=LEDGER, application="A")
    assert to_multiset(invoices.read()) == to_multiset(
        [*new_costs, *unchanged_costs, live_cost, refunded_cost, make_cost("shared")]
    )
    assert (len(invoices.folders()), invoices.progress) == (1, {"mark": 3})
