"""Predict the refund probability of a paid top-up from its own posting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    hour,
    lit,
    log,
    when,
)

from docfill import rules
from docfill.functions.predicates import matches
from docfill.operators.convert import to_strict_long, with_valid_time
from docfill.operators.groups import representative_row
from docfill.operators.rows import require_key
from docfill.sources.tables import TableFolder
from docfill.workspace import materialize, new_run_folder

_HOURS_PER_DAYPART = 3


def labelled_topups(ledger: DataFrame) -> DataFrame:
    """Return payments that start with a paid top-up at a valid time, with a ``refunded`` label."""
    topups = representative_row(
        require_key(ledger, "pay_no"),
        ["pay_no"],
        "id",
        where=matches(rules.PAID_TOPUP),
        columns=["amount", "booked_time", "operate_des"],
        measures={"refunded": count_if(rules.is_blocking_refund()) > 0},
    )
    typed = with_valid_time(
        to_strict_long(topups, "amount"), "booked_time", into="booked"
    )
    is_first = col("operate_des").contains(rules.FIRST_TOPUP_LABEL).alias("is_first")
    return typed.select("pay_no", "amount", "booked", is_first, "refunded")


def train_risk_model(topups: DataFrame, path: str) -> None:
    """Fit a logistic regression on amount, ``is_first`` and time of day, and save it to ``path``.

    Two synthetic rows with null inputs, one per class, are added as a prior. This allows training
    even if ``topups`` is empty or contains only one class.
    """
    prior = topups.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("boolean").alias("refunded")
    )
    training_df = topups.unionByName(prior, allowMissingColumns=True).select(
        _features(), col("refunded").cast("double").alias("label")
    )
    LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df).save(path)


def score_topups(topups: DataFrame, path: str) -> DataFrame:
    """Add each top-up's refund probability as ``risk``, using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        topups.select("*", _features())
    )
    return scored.select(
        *topups.columns, vector_to_array("probability")[1].alias("risk")
    )


def topup_refund_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on top-ups booked before ``score_from`` and score those booked on or after it."""
    topups = materialize(labelled_topups(TableFolder(spark, data_dir).ledger), "topups")
    is_training_row = col("booked").cast("date") < lit(score_from.isoformat()).cast(
        "date"
    )
    path = new_run_folder(spark, "refund-risk-model")
    train_risk_model(topups.filter(is_training_row), path)
    return score_topups(topups.filter(~is_training_row), path).select(
        "pay_no", "refunded", "risk"
    )


def _features() -> Column:
    amount = col("amount")
    daypart = floor(hour("booked") / _HOURS_PER_DAYPART)
    raw_features = [
        when(amount > 0, log(amount)),
        amount.isNull() | (amount <= 0),
        col("is_first"),
        *(daypart == index for index in range(24 // _HOURS_PER_DAYPART)),
    ]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in raw_features
    ]
    return array_to_vector(array(*numeric_features)).alias("features")
