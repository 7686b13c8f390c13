"""Compare estimates with exact results on sample, edge-case and empty tables."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from docfill.crosscheck import with_common_ctes
from docfill.estimates.id_screen import approx_stored_id_screen, write_id_bloom_filter
from docfill.estimates.key_counts import (
    approx_monthly_key_counts,
    estimate_total_counts,
    monthly_summaries,
    store_monthly_summaries,
)
from docfill.estimates.spread import approx_amount_quantiles, approx_scan_boundaries
from docfill.operators.quantiles import approx_quantiles, compute_range_boundaries
from docfill.schemas import LEDGER, SOURCE_TABLES
from docfill.sources.tables import TableFolder
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_df,
    make_posting,
    run_sql,
    sample_data_dir,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir("sf0.1")
    rows_by_table = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


def exact(data_dir, query):
    return list(to_multiset(run_sql(data_dir, with_common_ctes(query))).elements())


def test_key_counts_are_within_five_percent(spark, data_dir):
    exact_counts = exact(
        data_dir,
        """SELECT coalesce(booked_month, 'all'), count(*), count(DISTINCT nullif(wallet_no, '')),
                  count(DISTINCT nullif(pay_no, ''))
           FROM (SELECT *, coalesce(strftime(clock, '%Y-%m'), 'unknown') booked_month FROM postings)
           GROUP BY ROLLUP (booked_month)""",
    )
    estimates = sorted(approx_monthly_key_counts(spark, data_dir).collect())
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_stored_summaries_merge_over_month_range(spark, store):
    rows = [
        make_posting(n, f"P{n}", f"W{n // 3}", time=f"2023-{n}-1 0:0:0")
        for n in range(1, 7)
    ]
    store_monthly_summaries(make_df(spark, LEDGER, rows), store)
    summaries_df = monthly_summaries(store).read()
    spring_df = summaries_df.filter(col("booked_month").between("2023-03", "2023-05"))
    assert to_multiset(estimate_total_counts(spring_df, "spring")) == to_multiset(
        [("spring", 3, 1, 3)]
    )


def test_amount_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts_by_type = defaultdict(list)
    paid_query = "SELECT amount_value, operate_type FROM postings WHERE pay_status = 2"
    for amount, operate_type in exact(
        data_dir, f"{paid_query} AND amount_value IS NOT NULL"
    ):
        amounts_by_type[operate_type].append(amount)
    quantiles = approx_amount_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in quantiles})
        == len(quantiles)
        == 5 * len(amounts_by_type)
    )
    for operate_type, per_mille, row_count, amount in quantiles:
        sorted_amounts = sorted(amounts_by_type[operate_type])
        target_rank = row_count * per_mille / 1000
        tolerance = 0.0005 * row_count + 1
        assert row_count == len(sorted_amounts) and amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) <= target_rank + tolerance
        assert bisect_right(sorted_amounts, amount) >= target_rank - tolerance


def test_scan_boundaries_produce_balanced_ranges(spark, data_dir):
    boundaries = sorted(approx_scan_boundaries(spark, data_dir).collect())
    for name in SOURCE_TABLES:
        ids = sorted(row_id for (row_id,) in exact(data_dir, f"SELECT id FROM {name}"))
        table_boundaries = [row for row in boundaries if row.table_name == name]
        assert [row.boundary_no for row in table_boundaries] == (
            list(range(1, 32)) if ids else []
        )
        for _, boundary_no, row_count, boundary_id in table_boundaries:
            assert row_count == len(ids)
            rank = ids.index(boundary_id) + 1
            assert abs(rank - row_count * boundary_no / 32) <= 0.001 * row_count + 1


def test_sketches_merge_across_partitions_within_rank_error(spark):
    start, size = 2**62, 2_000_000
    ids_df = spark.range(start, start + size, numPartitions=20)
    result = approx_quantiles(
        ids_df, [], "id", [0.01, 0.5, 0.999], rank_error=0.0005
    ).first()
    ranks = [(value - start) / size for value in result.quantiles]
    assert result.row_count == size
    assert ranks == pytest.approx([0.01, 0.5, 0.999], abs=0.0005)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = """SELECT DISTINCT trade_no, trade_no IN (SELECT doc_id FROM invoice)
                   FROM pay_record WHERE pay_biz = 4 AND status = 2 AND trade_no <> ''"""
    is_stored = dict(exact(data_dir, query))
    maybe_stored = collect_as_dict(
        approx_stored_id_screen(spark, data_dir), "trade_no", "maybe_stored"
    )
    assert maybe_stored.keys() == is_stored.keys()
    assert all(maybe_stored[trade_no] for trade_no in is_stored if is_stored[trade_no])
    false_positive_flags = [
        maybe_stored[trade_no] for trade_no in is_stored if not is_stored[trade_no]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_is_much_smaller_than_raw_ids(spark, store):
    data_dir = sample_data_dir("sf0.1")
    write_id_bloom_filter(TableFolder(spark, data_dir).invoices, store)
    ((id_bytes,),) = exact(data_dir, "SELECT sum(strlen(doc_id))::BIGINT FROM invoice")
    assert (
        sum(file.stat().st_size for file in Path(store.root).rglob("*.parquet"))
        < id_bytes / 5
    )


def test_unachievable_rank_error_is_rejected(spark):
    with pytest.raises(ValueError, match="rank error"):
        approx_quantiles(spark.range(9), [], "id", [0.5], rank_error=1e-6)


def test_ranges_stay_balanced_beyond_sketch_resolution(spark):
    boundaries = compute_range_boundaries(spark.range(4_000_000), "id", 40_000)
    widths = [high - low for low, high in pairwise(boundaries)]
    assert len(boundaries) == 39_999 and 0 < min(widths) and max(widths) < 300
