"""Tests for store contents after reruns, restarts and repairs."""

import pytest

from docfill.operators.quantiles import KeyRange
from docfill.plans.feeds import build_job_feed, build_all_invoices
from docfill.plans.maintenance import mark_refunded, merge_open_costs, purge_orphans
from docfill.plans.restart import ChunkedFeeBackfill
from docfill.plans.rollback import (
    RollbackMismatchError,
    merge_with_undo,
    roll_back,
    verify_restored,
)
from docfill.schemas import INVOICES, LEDGER, PAYMENTS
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

STORED_COSTS = [
    make_cost("invoiced", status=2, application="A1"),
    make_cost("stale", amount=1),
    make_cost("refunded since", form=LEDGER, status=1),
    make_cost("open orphan"),
    make_cost("invoiced orphan", status=2),
]


@pytest.fixture
def tables(make_tables):
    return make_tables(
        user_account=[(1, "W1")],
        wallet_account_record=[
            make_posting(1, "refunded since"),
            refund(2, "refunded since"),
        ],
        pay_record=[
            fee(1, "invoiced"),
            fee(2, "stale"),
            fee(3, None),
            fee(4, "bad", amount=""),
        ],
        invoice=STORED_COSTS,
    )


@pytest.fixture
def store(spark, tmp_path, tables):
    return Store(spark, str(tmp_path), start_from=tables)


def test_merge_open_costs_writes_result_and_is_idempotent(tables, store):
    updates_df = build_all_invoices(tables)
    merged = to_multiset(
        merge_open_costs(updates_df, store.collection(INVOICES)).drop("outcome")
    )
    assert STORED_COSTS[0] in merged and make_cost("stale") in merged
    merge_open_costs(updates_df, store.collection(INVOICES))
    assert to_multiset(store.collection(INVOICES).read()) == merged


def test_refund_is_flagged_for_reversal_only_once(tables, store):
    first_run, second_run = (
        mark_refunded(tables.ledger, store.collection(INVOICES)) for _ in range(2)
    )
    assert [row.doc_id for row in first_run.filter("needs_reversal").collect()] == [
        "refunded since"
    ]
    assert second_run.filter("needs_reversal").isEmpty()
    assert (
        collect_as_dict(store.collection(INVOICES).read(), "doc_id", "status")[
            "refunded since"
        ]
        == 9
    )


def test_purged_orphans_are_archived(spark, tables, store):
    outcomes = collect_as_dict(purge_orphans(tables, store), "doc_id", "outcome")
    assert outcomes == {"open orphan": "removed", "invoiced orphan": "flagged"}
    archived = to_multiset(Collection.open(spark, store.path("purged_invoices")).read())
    assert archived == to_multiset([make_cost("open orphan")])
    assert (
        to_multiset(store.collection(INVOICES).read())
        == to_multiset(STORED_COSTS) - archived
    )


def test_rollback_preserves_later_writes_to_other_documents(spark, tables, store):
    invoices = store.collection(INVOICES)
    undo_log = merge_with_undo(build_job_feed(PAYMENTS, tables).documents, invoices)
    invoices.upsert(make_df(spark, INVOICES, [make_cost("later")]))
    roll_back(invoices, Collection.open(spark, undo_log.path).read())
    assert to_multiset(invoices.read()) == to_multiset(
        [*STORED_COSTS, make_cost("later")]
    )
    with pytest.raises(RollbackMismatchError, match="1 documents"):
        verify_restored(invoices.read(), tables.invoices)


def test_restart_skips_checkpointed_chunks(spark, store):
    rows = [
        fee(1, "early"),
        fee(2, "T", "2"),
        fee(3, None),
        fee(4, "T", "x"),
        fee(5, "T", "5"),
    ]
    rows.append(fee(6, "T", "y"))
    interrupted = ChunkedFeeBackfill(make_df(spark, PAYMENTS, rows), store)
    interrupted.write_next()
    interrupted.record_next()
    interrupted.write_next()

    # This changed amount would appear in the output if the completed chunk were reprocessed.
    rows[0] = fee(1, "early", "999")
    resumed = ChunkedFeeBackfill(make_df(spark, PAYMENTS, rows), store, portions=5)
    assert resumed.pending() == [KeyRange(2, 4), KeyRange(4, None)]
    resumed.run()

    amounts = collect_as_dict(store.collection(INVOICES).read(), "doc_id", "cost_count")
    new_amounts = {"early": 100, "T": 5, "auto:pay_record:3": 100}
    assert amounts == {
        **{document[0]: document[3] for document in STORED_COSTS},
        **new_amounts,
    }
    assert collect_as_dict(store.quarantine().read(), "source_id", "raw_value") == {
        4: "x",
        6: "y",
    }
