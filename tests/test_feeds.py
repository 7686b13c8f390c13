"""Test the three feed jobs with a hand-written case per rule. Invalid values are synthetic."""

import re

import pytest

from docfill.operators.documents import merge_feeds
from docfill.plans.feeds import (
    build_fee_invoices,
    build_job_feed,
    build_first_topup_invoices,
    build_all_invoices,
    merge_feed_documents,
    build_wallet_user_documents,
)
from docfill.rules import FIRST_TOPUP_LABEL
from docfill.schemas import LEDGER, PAYMENTS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    MILLIS,
    TIME,
    to_multiset,
    collect_as_dict,
    with_read_counter,
    fee,
    get_executed_plan,
    make_posting,
    refund,
)


@pytest.fixture
def tables(make_tables):
    return make_tables(
        user_account=[
            (1, "W1"),
            (2, "W2"),
            (3, None),
            (4, ""),
            (5, " "),
            (9, "W9"),
            (10, "W9"),
        ],
        wallet_account_record=[
            make_posting(1, "shared id"),
            make_posting(2, "refund requested"),
            refund(3, "refund requested", state=0),
            make_posting(4, "refund refused", wallet="W2", amount="300"),
            refund(5, "refund refused", state=3),
            make_posting(6, "no time", time=None),
            refund(7, "no time", state=None),
            make_posting(8, "pending first", status=1),
            make_posting(9, "pending first"),
            make_posting(10, "shared wallet", wallet="W9"),
            make_posting(11, "unknown wallet", wallet="W404", amount="n/a"),
            make_posting(12, "", time="n/a"),
            make_posting(13, None),
            make_posting(14, "bad amount", wallet="W9", amount="12.50"),
            make_posting(15, "empty wallet", wallet=""),
            make_posting(16, "other label", label="other"),
            make_posting(17, "null wallet", wallet=None),
            (*make_posting(18, "stray refund state")[:-1], 1),
        ],
        pay_record=[
            fee(1, "corrected", "1000"),
            fee(2, "corrected", "1100", time=f"{TIME}.987", user=2),
            fee(3, "corrected", None),
            fee(4, "zero date", "+1200", time="0000-00-00 00:00:00"),
            fee(5, "other business", business=3),
            fee(6, "unpaid", "n/a", status=1),
            fee(7, None),
            fee(8, ""),
            fee(9, "no user", "-5", user=None),
            fee(10, "both bad", "n/a", time="2023-02-30 10:00:00"),
            fee(11, "shared id", "1700", user=2),
        ],
    )


def test_every_user_with_a_wallet_gets_a_lookup_document(tables):
    wallets = {"1": "W1", "2": "W2", "5": " ", "9": "W9", "10": "W9"}
    expected = [(user, user, wallet) for user, wallet in wallets.items()]
    assert to_multiset(build_wallet_user_documents(tables.accounts)) == to_multiset(
        expected
    )


def test_lookup_job_continues_past_full_page_of_null_wallets(spark):
    accounts_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", "CASE WHEN id NOT BETWEEN 10000 AND 19999 THEN 'W' END AS wallet_no"
    )
    assert build_wallet_user_documents(accounts_df).count() == 20_000


def test_invoices_are_independent_of_row_order_and_partitioning(make_tables):
    tables = make_tables(**generate_edge_case_tables())
    ledger_df, accounts_df, payments_df = (
        df.repartition(7).sortWithinPartitions("id", ascending=False)
        for df in (tables.ledger, tables.accounts, tables.payments)
    )
    feeds = [
        build_first_topup_invoices(ledger_df, accounts_df),
        build_fee_invoices(payments_df),
    ]
    actual_df = merge_feed_documents(feeds).drop("source_id")
    assert to_multiset(actual_df) == to_multiset(build_all_invoices(tables))


def test_build_all_invoices_merges_topups_and_fees(tables):
    expected = [
        ("refund refused", "2", 300, MILLIS, "refund refused", LEDGER),
        ("no time", "1", 100, 0, "no time", LEDGER),
        ("shared wallet", "10", 100, MILLIS, "shared wallet", LEDGER),
        ("empty wallet", "4", 100, MILLIS, "empty wallet", LEDGER),
        ("stray refund state", "1", 100, MILLIS, "stray refund state", LEDGER),
        ("shared id", "2", 1700, MILLIS, "shared id", PAYMENTS),
        ("corrected", "2", 1100, MILLIS, "corrected", PAYMENTS),
        ("zero date", "1", 1200, 0, "zero date", PAYMENTS),
        ("no user", None, -5, MILLIS, "no user", PAYMENTS),
        ("auto:pay_record:7", "1", 100, MILLIS, None, PAYMENTS),
        ("auto:pay_record:8", "1", 100, MILLIS, "", PAYMENTS),
    ]
    assert to_multiset(build_all_invoices(tables)) == to_multiset(
        (doc_id, None, user, amount, 1, millis, trade_no, 0, form, "1")
        for doc_id, user, amount, millis, trade_no, form in expected
    )


def test_rejects_contain_only_selected_rows_without_duplicates(tables):
    rejects_df = build_job_feed(LEDGER, tables).rejects.union(
        build_job_feed(PAYMENTS, tables).rejects
    )
    assert to_multiset(rejects_df) == to_multiset(
        [
            (LEDGER, 14, "bad_amount", "12.50"),
            (PAYMENTS, 3, "bad_amount", None),
            (PAYMENTS, 10, "bad_time", "2023-02-30 10:00:00"),
        ]
    )


def test_topup_takes_precedence_when_its_feed_is_last(tables):
    merged_df = merge_feeds(
        [build_job_feed(job, tables).documents for job in (PAYMENTS, LEDGER)]
    )
    assert collect_as_dict(merged_df, "doc_id", "cost_count")["shared id"] == 100


def test_time_zone_and_selection_are_configurable(tables):
    feed = build_fee_invoices(tables.payments, zone="+00:00", selection={"pay_biz": 3})
    assert collect_as_dict(feed.documents, "doc_id", "pay_time") == {
        "other business": MILLIS + 28_800_000
    }


def test_small_topup_batch_prefilters_accounts_with_semi_join(spark, tables):
    accounts_df = spark.range(2_000_000).selectExpr(
        "id", "concat('W', id % 1000000) AS wallet_no"
    )
    documents_df = build_first_topup_invoices(tables.ledger, accounts_df).documents
    assert "LeftSemi" in get_executed_plan(documents_df)
    assert (
        collect_as_dict(documents_df, "doc_id", "user_id")["shared wallet"] == "1000009"
    )


def test_lookup_job_does_not_shuffle(tables):
    assert "Exchange" not in get_executed_plan(
        build_wallet_user_documents(tables.accounts)
    )


def test_topup_job_scans_ledger_once_and_uses_partial_aggregation(tables):
    plan = get_executed_plan(
        build_first_topup_invoices(tables.ledger, tables.accounts).documents
    )
    assert plan.count(f"{LEDGER}.parquet") == 1
    assert "partial_min_by" in plan


def test_ledger_is_scanned_once_when_accounts_are_too_large_to_broadcast(
    spark, tables, as_if_huge
):
    ledger_df, rows_read = with_read_counter(tables.ledger)
    assert build_first_topup_invoices(ledger_df, tables.accounts).documents.count()
    assert 0 < rows_read.value <= tables.ledger.count()


def test_loose_text_normalizes_comparisons_but_preserves_stored_values(make_tables):
    postings = [
        *[
            make_posting(1, "Pay ", wallet="w1  ", label=FIRST_TOPUP_LABEL + " "),
            make_posting(2, "pay"),
        ],
        *[make_posting(3, "R"), refund(4, "r "), make_posting(5, "É"), refund(6, "é")],
        *[
            make_posting(7, ""),
            make_posting(8, " "),
            make_posting(9, "tab", wallet="W1\t"),
        ],
    ]
    tables = make_tables(
        user_account=[(1, "W1"), (2, "w1")], wallet_account_record=postings
    )
    documents_df = build_first_topup_invoices(
        tables.ledger, tables.accounts, loose_text=True
    ).documents
    assert collect_as_dict(documents_df, "doc_id", "user_id") == {"Pay ": "2", "É": "2"}


def test_fee_job_pushes_down_filters_and_shuffles_once(tables):
    plan = get_executed_plan(build_fee_invoices(tables.payments).documents)
    assert re.search(
        r"PushedFilters: .*EqualTo\(pay_biz,4\), EqualTo\(status,2\)", plan
    )
    assert plan.count("Exchange") == 1
