"""Streaming tests covering incremental file ingestion, restarts and batch retries."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from docfill.operators.skew import MIN_ROWS_SETTING
from docfill.schemas import (
    ACCOUNTS,
    INVOICES,
    LEDGER,
    PAYMENTS,
    REQUESTS,
    RESPONSES,
    SCHEMAS,
    WALLET_LOOKUP,
)
from docfill.sinks.collection import Collection
from docfill.sources.tables import TableFolder
from docfill.streaming import loads, monitors
from docfill.streaming.replay import replay
from docfill.streaming.runner import start_merging, read_table_stream
from tests.support import (
    arrow_table,
    to_multiset,
    collect_as_dict,
    fee,
    make_df,
    make_posting,
    refund,
    settings,
)

NOON = datetime(2024, 7, 1, 12, 5)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that adds a file to a table's input directory and returns its stream."""
    file_counter = count()

    def append_rows(table_name, *rows):
        input_dir = tmp_path / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(SCHEMAS[table_name], rows),
            input_dir / f"{next(file_counter)}.parquet",
        )
        return read_table_stream(spark, table_name, str(input_dir))

    return append_rows


@pytest.fixture
def run_with_crash(monkeypatch):
    """Provide a helper that fails a job between batch write and commit, then restarts it."""

    def start_failing_query(stream, merge, *args):
        def merge_and_crash(batch_df, batch_id):
            merge(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return start_merging(stream, merge_and_crash, *args)

    def run(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(f"{job.__module__}.start_merging", start_failing_query)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(*args).awaitTermination()
        job(*args).awaitTermination()

    return run


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_rows_exactly_once_across_three_batches_and_two_runs(
    spark, tmp_path, store, files
):
    tables = TableFolder(spark, str(tmp_path))
    batches_by_run = []
    payments_df = make_df(spark, PAYMENTS, [fee(n, "T") for n in range(60)])
    payments_df.repartition(files).write.parquet(tables.path(PAYMENTS))

    def collect_ids(stream, every=None):
        batches_by_run.append([])

        def merge(batch_df, batch_id):
            batches_by_run[-1].append([row.id for row in batch_df.collect()])

        return start_merging(stream, merge, store, "ids", every)

    replay(tables, [PAYMENTS], collect_ids)
    assert [len(batches) for batches in batches_by_run] == [1, 2]
    assert sorted(n for batches in batches_by_run for ids in batches for n in ids) == [
        *range(60)
    ]


def test_partitioned_table_is_streamed_in_place(spark, tmp_path, store):
    tables = TableFolder(spark, str(tmp_path))
    streamed_rows = []
    rows = [fee(n, "T", business=n % 3) for n in range(9)]
    make_df(spark, PAYMENTS, rows).write.partitionBy("pay_biz").parquet(
        tables.path(PAYMENTS)
    )

    def collect_rows(stream, every=None):
        with_file_df = stream.withColumn("file", input_file_name())
        return start_merging(
            with_file_df,
            lambda df, _: streamed_rows.extend(df.collect()),
            store,
            "n",
            every,
        )

    replay(tables, [PAYMENTS], collect_rows)
    assert to_multiset(row[:-1] for row in streamed_rows) == to_multiset(rows)
    assert all(tables.path(PAYMENTS) in row.file for row in streamed_rows)


def test_wallet_lookup_ignores_stale_requests_and_deduplicates_rejects(
    spark, arrive, run_with_crash, store
):
    def make_request(request_id, body, doc_id="1"):
        return request_id, WALLET_LOOKUP, doc_id, body, NOON

    first_batch = make_request(5, '{"walletNo":"new"}'), make_request(
        6, '{"walletNo":7}'
    )
    loads.sync_wallet_lookup(arrive(REQUESTS, *first_batch), store).awaitTermination()
    second_batch = (
        make_request(4, '{"walletNo":"old"}'),
        first_batch[1],
        first_batch[1],
        make_request(7, "{}", doc_id=""),
    )
    run_with_crash(loads.sync_wallet_lookup, arrive(REQUESTS, *second_batch), store)

    lookup = Collection.open(spark, store.path(WALLET_LOOKUP))
    assert to_multiset(lookup.read(origins=True)) == to_multiset(
        [("1", "1", "new", None, 5)]
    )
    rejected_df = Collection.open(spark, store.path("rejected_lookup_writes")).read()
    assert collect_as_dict(rejected_df, "request_id", "reason") == {
        6: "no_wallet",
        7: "no_doc_id",
    }


def test_fee_load_ignores_stale_rows_and_quarantines_rejects_once(
    arrive, run_with_crash, store
):
    loads.load_fees(arrive(PAYMENTS, fee(5, "T", "5")), store).awaitTermination()
    late_stream = arrive(PAYMENTS, fee(4, "T", "4"), fee(6, "T", "n/a"), fee(7, None))
    run_with_crash(loads.load_fees, late_stream, store)
    amounts = collect_as_dict(store.collection(INVOICES).read(), "doc_id", "cost_count")
    assert amounts == {"T": 5, "auto:pay_record:7": 100}
    assert collect_as_dict(store.quarantine().read(), "source_id", "reason") == {
        6: "bad_amount"
    }


def test_retracting_topups_preserves_fees_in_same_collection(
    spark, arrive, run_with_crash, store
):
    accounts_df = make_df(spark, "user_account", [(1, "W1")])
    doc_ids = ["kept", "refunded", "preceded", "also a fee"]
    ledger_stream = arrive(
        LEDGER, *(make_posting(10 + n, doc_id) for n, doc_id in enumerate(doc_ids))
    )
    concurrent_queries = [
        loads.load_first_topups(ledger_stream, accounts_df, store),
        loads.load_fees(arrive(PAYMENTS, fee(1, "also a fee")), store),
    ]
    for query in concurrent_queries:
        query.awaitTermination()
    assert set(
        collect_as_dict(store.collection(INVOICES).read(), "doc_id", "form")
    ) == set(doc_ids)

    late_rows = (
        refund(20, "refunded"),
        make_posting(1, "preceded", status=1),
        refund(21, "also a fee"),
    )
    run_with_crash(
        loads.load_first_topups, arrive(LEDGER, *late_rows), accounts_df, store
    )
    forms = collect_as_dict(store.collection(INVOICES).read(), "doc_id", "form")
    assert forms == {"kept": LEDGER, "also a fee": PAYMENTS}


def test_duplicate_notifications_and_retried_batches_are_counted_once(
    arrive, run_with_crash, store
):
    first_stream = arrive(
        PAYMENTS, fee(1, "T", "5"), fee(2, "T", "+5"), fee(3, None, "1")
    )
    run_with_crash(monitors.aggregate_daily_fees, first_stream, store)
    second_stream = arrive(
        PAYMENTS, fee(4, "T", "005"), fee(5, "T", "20"), fee(6, None, "1")
    )
    monitors.aggregate_daily_fees(second_stream, store).awaitTermination()
    assert to_multiset(monitors.read_daily_fee_totals(store)) == to_multiset(
        [(date(2023, 3, 7), 4, 4, 27)]
    )


def test_refund_arriving_before_topup_alerts_once(arrive, store):
    refunds = [
        refund(2, "P", time="2023-04-06 10:00:00"),
        refund(3, "P", time="2023-04-06 10:00:01"),
        refund(4, "P", time="2023-03-07 09:59:59"),
    ]
    monitors.alert_on_refunds(arrive(LEDGER, *refunds), store).awaitTermination()
    late_stream = arrive(LEDGER, make_posting(1, "P"), refund(5, "P"))
    monitors.alert_on_refunds(late_stream, store).awaitTermination()
    alerts_df = monitors.read_refund_alerts(store)
    assert collect_as_dict(alerts_df, "refund_id", "gap_seconds") == {
        2: 2_592_000,
        5: 0,
    }


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    ("many", "one"), [(make_posting, refund), (refund, make_posting)]
)
def test_newly_skewed_payment_key_is_repartitioned_and_joined_once_after_crash(
    spark, arrive, run_with_crash, store, many, one, broadcast_limit
):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        MIN_ROWS_SETTING: "5",
    }
    with settings(
        spark, {**spark_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        monitors.alert_on_refunds(
            arrive(LEDGER, one(999, "P")), store
        ).awaitTermination()
        skewed_stream = arrive(LEDGER, *(many(n, "P") for n in range(400)))
        run_with_crash(monitors.alert_on_refunds, skewed_stream, store)
    alerts_df = monitors.read_refund_alerts(store)
    pairs = sorted(
        sorted(row) for row in alerts_df.select("topup_id", "refund_id").collect()
    )
    assert pairs == [[n, 999] for n in range(400)]
    latest_output_dir = Collection.open(spark, store.path("refund_alerts")).folders()[
        -1
    ]
    assert (
        spark.read.parquet(latest_output_dir)
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 4
    )


def test_response_confirms_request_regardless_of_arrival_order(
    arrive, run_with_crash, store
):
    def make_request(request_id):
        return request_id, "invoice", "D", "{}", NOON

    def make_response(request_id, delay_seconds):
        return request_id, 1, 200, None, NOON + timedelta(seconds=delay_seconds)

    def get_unconfirmed_ids():
        return set(
            collect_as_dict(
                monitors.read_unconfirmed_requests(store), "request_id", "doc_id"
            )
        )

    streams = arrive(REQUESTS, make_request(1), make_request(2)), arrive(
        RESPONSES, make_response(3, 0), make_response(4, -1)
    )
    monitors.monitor_confirmations(*streams, store).awaitTermination()
    assert get_unconfirmed_ids() == {1, 2}
    arrive(REQUESTS, make_request(3), make_request(4))
    arrive(RESPONSES, make_response(1, 600), make_response(2, 601))
    run_with_crash(monitors.monitor_confirmations, *streams, store)
    assert get_unconfirmed_ids() == {2, 4}
