"""Predict a posting's ``operate_type`` from its description, amount and status codes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    log1p,
    regexp_extract_all,
    signum,
    when,
)

from docfill.functions.predicates import holds
from docfill.operators.convert import to_strict_long
from docfill.sources.tables import TableFolder
from docfill.workspace import cached, new_run_folder

_HASHED_TERMS = 2**13
_CATEGORICAL_FEATURES = ("amount_size", "amount_zeros", "pay_status", "refund_status")


def train_kind_model(postings: DataFrame, path: str) -> None:
    """Fit a naive Bayes classifier on labelled postings and save it to ``path``.

    Postings with the same label and features are aggregated into one weighted row, which greatly
    reduces the size of the training set.
    """
    weighted_examples = (
        _with_amount_features(postings)
        .groupBy("operate_type", "operate_des", *_CATEGORICAL_FEATURES)
        .count()
    )
    indexer = StringIndexer(
        inputCol="operate_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    classifier = NaiveBayes(smoothing=0.01, weightCol="count")
    with cached(weighted_examples):
        Pipeline(stages=[indexer, classifier]).fit(
            _with_features(weighted_examples)
        ).save(path)


def predict_kinds(postings: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` columns using the model saved at ``path``."""
    indexer, classifier = PipelineModel.load(path).stages
    scored = classifier.transform(_with_features(_with_amount_features(postings)))
    confidence = array_max("chances")
    argmax_position = array_position("chances", confidence).cast("int")
    return scored.withColumn("chances", vector_to_array("probability")).select(
        *postings.columns,
        element_at(lit(indexer.labels), argmax_position)
        .cast("int")
        .alias("predicted_type"),
        confidence.alias("confidence"),
    )


def operate_type_imputation(
    spark: SparkSession, data_dir: str, training_year: int = 2023
) -> DataFrame:
    """Train on labelled postings from ``training_year`` and predict the type of all others."""
    ledger = TableFolder(spark, data_dir).ledger
    in_year = col("booked_time").startswith(f"{training_year:04d}-")
    is_training_row = col("operate_type").isNotNull() & in_year
    training_df = ledger.filter(is_training_row)
    scoring_df = ledger.filter(~holds(is_training_row))
    if training_df.isEmpty():
        predictions = scoring_df.withColumns(
            {
                "predicted_type": lit(None).cast("int"),
                "confidence": lit(None).cast("double"),
            }
        )
    else:
        path = new_run_folder(spark, "posting-kind-model")
        train_kind_model(training_df, path)
        predictions = predict_kinds(scoring_df, path)
    return predictions.select("id", "operate_type", "predicted_type", "confidence")


def _with_amount_features(postings: DataFrame) -> DataFrame:
    """Add features for the amount's signed log magnitude and trailing zeros (0, 2 or 3)."""
    amount = col("amount_value")
    magnitude = signum(amount) * 2 * log1p(F.abs(amount.cast("double")))
    trailing_zeros = when(amount % 1000 == 0, 3).when(amount % 100 == 0, 2).otherwise(0)
    typed = to_strict_long(postings, "amount", into="amount_value")
    return typed.withColumns(
        {"amount_size": magnitude.cast("int"), "amount_zeros": trailing_zeros}
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the description's distinct words and the categorical values into ``features``."""
    words = regexp_extract_all(coalesce("operate_des", lit("")), lit(r"\p{L}+"), 0)
    category_terms = [
        concat_ws("=", lit(f"#{name}"), col(name).cast("string"))
        for name in _CATEGORICAL_FEATURES
    ]
    tokenized = df.withColumn(
        "terms", concat(array_distinct(words), array(*category_terms))
    )
    hasher = HashingTF(
        numFeatures=_HASHED_TERMS, inputCol="terms", outputCol="features"
    )
    return hasher.transform(tokenized)
