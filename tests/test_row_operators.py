import pytest
from pyspark.sql.functions import col, isnull

from docfill.functions.times import parse_timestamp_ntz
from docfill.operators.groups import (
    conditional_count,
    exclude_groups,
    latest_per_key,
    representative_row,
)
from docfill.operators.rows import (
    Check,
    compute_once,
    count_rows,
    filter_equals,
    flag_rows,
    require_key,
    split_rejects,
)
from tests.support import to_multiset, collect_as_dict, make_df, get_executed_plan


@pytest.fixture
def rows(spark):
    values = [
        (2, "a", 4),
        (1, "a", None),
        (3, "", 1),
        (4, None, 1),
        (5, None, 4),
        (6, " ", 1),
    ]
    return make_df(spark, "id BIGINT, key STRING, code INT", values)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_filter_equals_matches_all_conditions_and_excludes_nulls(rows):
    assert ids(filter_equals(rows, {"key": "a", "code": 4})) == [2]


def test_require_key_keeps_whitespace_key(rows):
    assert ids(require_key(rows, "key")) == [1, 2, 6]


def test_flag_rows_returns_zero_for_null_condition(rows):
    flagged_df = flag_rows(rows, col("code") == 4, "flag")
    assert collect_as_dict(flagged_df, "id", "flag") == {
        1: 0,
        2: 1,
        3: 0,
        4: 0,
        5: 1,
        6: 0,
    }


def test_count_rows(rows):
    assert count_rows(rows).first().row_count == 6
    assert count_rows(rows, col("code") == 9).first().row_count == 0


def test_split_rejects_preserves_all_rows_and_reports_first_failed_check(rows):
    checks = [
        Check("four", col("code") == 4, "code"),
        Check("no_key", isnull("key"), "key"),
    ]
    valid_df, rejects_df = split_rejects(rows, checks)
    assert ids(valid_df) == [1, 3, 6]
    assert to_multiset(rejects_df.select("id", "reason", "raw_value")) == to_multiset(
        [(2, "four", "4"), (4, "no_key", None), (5, "four", "4")]
    )


def test_compute_once_prevents_inlining_expression_into_filters(spark):
    parsed_df = compute_once(spark.range(3), time=parse_timestamp_ntz(col("id")))
    assert (
        get_executed_plan(parsed_df.filter(col("time").isNotNull())).count("RLIKE") == 1
    )


def test_conditional_count_distinguishes_null_and_empty_keys(rows):
    counts_df = conditional_count(rows, ["key"], col("code") == 4)
    assert to_multiset(counts_df) == to_multiset(
        [("a", 2, 1), ("", 1, 0), (None, 2, 1), (" ", 1, 0)]
    )


def test_exclude_groups_drops_groups_with_any_match_including_null_key(rows):
    assert ids(exclude_groups(rows, ["key"], col("code") == 4)) == [3, 6]


def test_representative_row_takes_all_columns_from_same_row(rows):
    assert to_multiset(representative_row(rows, ["key"], "id")) == to_multiset(
        [("a", 1, None), ("", 3, 1), (None, 4, 1), (" ", 6, 1)]
    )


def test_representative_row_does_not_fall_back_when_first_row_fails_filter(rows):
    assert ids(representative_row(rows, ["key"], "id", where=col("code") == 4)) == []


def test_representative_row_excludes_group_when_any_row_matches_veto(rows):
    assert ids(representative_row(rows, ["key"], "id", veto=col("code") == 4)) == [3, 6]


def test_latest_per_key_ranks_null_lowest(rows):
    assert ids(latest_per_key(rows, ["key"], ["code"])) == [2, 3, 5, 6]
