"""Compare sliced windows, pagination and order statistics with a pure Python reference."""

import hashlib
import math
import random
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from docfill.operators.ordering import (
    SlicedWindow,
    lead,
    max_before,
    lag,
    rows_before,
    sum_before,
    group_aggregate,
)
from docfill.operators.paging import Pager, page_manifest, page_rows
from docfill.operators.quantiles import range_index
from docfill.operators.ranks import lower_medians, stratified_sample
from tests.awkward_tables import HIGHEST, LOWEST
from tests.support import to_multiset, collect_as_dict, make_df, largest_task_share

RNG = random.Random(4)
IDS = sorted(
    [LOWEST, HIGHEST, *range(2**62, 2**62 + 150), *RNG.sample(range(-999, 999), 148)]
)
VALUES = [None, *range(-3, 9)]
ROWS = [
    (n, RNG.choice(["hot", "hot", None, f"k{RNG.randrange(30)}"]), RNG.choice(VALUES))
    for n in RNG.sample(IDS, len(IDS))
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id BIGINT, key STRING, value BIGINT", ROWS)


def groups(by_key=True):
    rows_by_key = defaultdict(list)
    for row in sorted(ROWS):
        rows_by_key[row[1] if by_key else None].append(row)
    return rows_by_key


def compute_expected_window_values(by_key):
    for group in groups(by_key).values():
        values = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            preceding = [value for value in values[: index + 1] if value is not None]
            lag_and_lead = values[index], values[index + 2]
            yield *row, index, sum(preceding), max(
                preceding, default=None
            ), *lag_and_lead, group[0][0]


def compute_window_values(window, df):
    value = col("value")
    return window.measure(
        df,
        place=rows_before(),
        total=sum_before(value),
        highest=max_before(value),
        before=lag(value),
        after=lead(value),
        first=group_aggregate(F.min, col("id")),
    )


def test_small_groups_use_a_plain_window(rows):
    window = SlicedWindow.within_groups(rows, ["key"], "id")
    assert window.slice_no is None
    assert to_multiset(compute_window_values(window, rows)) == to_multiset(
        compute_expected_window_values(by_key=True)
    )


def test_skewed_groups_are_sliced_without_changing_the_result(as_if_huge, rows):
    window = SlicedWindow.within_groups(rows, ["key"], "id")
    assert window.slice_no is not None
    assert to_multiset(compute_window_values(window, rows)) == to_multiset(
        compute_expected_window_values(by_key=True)
    )


def test_whole_table_window_treats_all_rows_as_one_group(rows):
    window = SlicedWindow.whole_table(rows, "id")
    assert to_multiset(compute_window_values(window, rows)) == to_multiset(
        compute_expected_window_values(by_key=False)
    )


def test_skewed_group_is_distributed_across_tasks(spark, as_if_huge):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(20_000).withColumn("key", key)
    numbered_df = SlicedWindow.within_groups(df, ["key"], "id").measure(
        df, place=rows_before()
    )
    assert largest_task_share(numbered_df.filter("place >= 0")) < 0.25


@pytest.mark.parametrize(
    "cuts", [[], [0], [LOWEST, 0, 0, HIGHEST], IDS[5::37], IDS[::2]]
)
def test_range_index_matches_bisect_left(rows, cuts):
    indexed_df = rows.withColumn("range", range_index(col("id"), cuts))
    assert collect_as_dict(indexed_df, "id", "range") == {
        n: bisect_left(cuts, n) for n in IDS
    }


def test_pages_cover_the_table_exactly_once(rows):
    pager = Pager(rows, "id")
    assert pager.row_count == len(IDS)
    for offset in range(0, len(IDS) + 70, 70):
        expected = list(enumerate(IDS))[offset : offset + 70]
        assert to_multiset(
            pager.page(offset, 70).select("row_offset", "id")
        ) == to_multiset(expected)


def test_page_rows_returns_partial_last_page(rows):
    assert to_multiset(page_rows(rows, "id", 299, 5)) == to_multiset(
        [(299, *max(ROWS))]
    )


@pytest.mark.parametrize("size", [100, 299])
def test_page_manifest(rows, size):
    pages = [IDS[start : start + size] for start in range(0, len(IDS), size)]
    expected = [
        (page_no, page[0], page[-1], len(page)) for page_no, page in enumerate(pages)
    ]
    assert to_multiset(page_manifest(rows, "id", size)) == to_multiset(expected)


@pytest.mark.parametrize(("column", "position"), [("id", 0), ("value", 2)])
def test_lower_medians(as_if_huge, rows, column, position):
    expected = {}
    for key, group in groups().items():
        if values := sorted(
            row[position] for row in group if row[position] is not None
        ):
            expected[key] = values[math.ceil(len(values) / 2) - 1]
    assert (
        collect_as_dict(lower_medians(rows, ["key"], column, "median"), "key", "median")
        == expected
    )


def test_stratified_sample_selects_lowest_hashes_per_group(rows):
    expected = []
    for group in groups().values():
        row_ids = [str(row[0]) for row in group]
        sorted_ids = sorted(
            row_ids, key=lambda row_id: hashlib.sha256(row_id.encode()).digest()
        )
        sampled_ids = sorted_ids[: math.ceil(len(group) / 7)]
        expected += [
            (row_id, rank, len(group))
            for rank, row_id in enumerate(sampled_ids, start=1)
        ]
    string_ids_df = rows.withColumn("id", col("id").cast("string"))
    sample_df = stratified_sample(string_ids_df, ["key"], "id", one_in=7)
    assert to_multiset(sample_df.select("id", "draw_no", "group_size")) == to_multiset(
        expected
    )
