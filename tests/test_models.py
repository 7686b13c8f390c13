"""Test the models on held-out rows and on tables with little or no training data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from docfill.crosscheck import with_common_ctes
from docfill.models.posting_kind import operate_type_imputation
from docfill.models.refund_risk import topup_refund_risk
from docfill.schemas import LEDGER
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_posting,
    refund,
    run_sql,
    sample_data_dir,
)

LATER_TIME = "2024-02-01 10:00:00"
LATER_TOPUPS_SQL = """SELECT pay_no, refunded FROM postings
                  WHERE pay_no <> '' AND represents AND pay_status = 2 AND operate_type = 1
                    AND clock >= '2024-01-01'"""


def area_under_curve(predictions):
    negative_scores = sorted(row.risk for row in predictions if not row.refunded)
    positive_scores = [row.risk for row in predictions if row.refunded]
    negatives_below = [
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)) / 2
        for risk in positive_scores
    ]
    return mean(negatives_below) / len(negative_scores)


def test_refund_risk_meets_auc_and_calibration_targets_on_held_out_topups(spark):
    predictions = topup_refund_risk(spark, sample_data_dir("sf0.01")).collect()
    assert len(predictions) >= 2000
    assert area_under_curve(predictions) >= 0.65
    refund_rate = mean(row.refunded for row in predictions)
    assert mean(row.risk for row in predictions) == pytest.approx(refund_rate, abs=0.03)


def test_refund_risk_scores_every_edge_case_topup(spark, make_tables):
    data_dir = make_tables(**generate_edge_case_tables()).folder
    predictions = topup_refund_risk(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        run_sql(data_dir, with_common_ctes(LATER_TOPUPS_SQL))
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_refund_risk_handles_empty_history_without_label_leakage(spark, make_tables):
    rows = [
        make_posting(1, "A", time=LATER_TIME),
        make_posting(2, "B", time=LATER_TIME),
        refund(3, "B", time=LATER_TIME),
    ]
    risks = collect_as_dict(
        topup_refund_risk(spark, make_tables(**{LEDGER: rows}).folder), "pay_no", "risk"
    )
    assert risks == {"A": pytest.approx(0.5), "B": pytest.approx(0.5)}


def test_imputation_is_accurate_on_held_out_postings(spark):
    predictions_df = operate_type_imputation(spark, sample_data_dir("sf0.01"))
    matches_by_type = defaultdict(list)
    for row in predictions_df.filter("operate_type IS NOT NULL").collect():
        matches_by_type[row.operate_type].append(row.predicted_type == row.operate_type)
    assert (
        mean(is_match for matches in matches_by_type.values() for is_match in matches)
        >= 0.9
    )
    assert all(
        mean(matches) >= 0.7
        for matches in matches_by_type.values()
        if len(matches) >= 200
    )


def test_imputation_predicts_known_type_for_every_edge_case_posting(spark, make_tables):
    rows = generate_edge_case_tables()[LEDGER]
    training_rows = [
        row for row in rows if row[6] is not None and (row[4] or "").startswith("2023-")
    ]
    predictions = operate_type_imputation(
        spark, make_tables(**{LEDGER: rows}).folder
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (r[0], r[6]) for r in {*rows} - {*training_rows}
    )
    assert {row.predicted_type for row in predictions} <= {
        row[6] for row in training_rows
    }
    assert all(0 <= row.confidence <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("history", "proposal"), [([], (None, None)), ([refund(1, "A")], (4, 1.0))]
)
def test_imputation_handles_zero_or_one_training_example(
    spark, make_tables, history, proposal
):
    tables = make_tables(**{LEDGER: [*history, make_posting(2, "B", time=LATER_TIME)]})
    assert to_multiset(operate_type_imputation(spark, tables.folder)) == to_multiset(
        [(2, 1, *proposal)]
    )
