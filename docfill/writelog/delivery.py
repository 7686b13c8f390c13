"""Track the delivery status of logged writes and route the failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    when,
)

from docfill import rules
from docfill.functions.predicates import first_matching_label, has_text, holds
from docfill.functions.times import ntz_to_epoch_micros, floor_div, start_of_hour
from docfill.operators.rows import require_key
from docfill.schemas import INT, LONG, TEXT, schema_of
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from docfill.workspace import materialize

_UNDELIVERED_SCHEMA = schema_of(
    request_id=LONG,
    index_name=TEXT,
    doc_id=TEXT,
    body=TEXT,
    last_status=INT,
    last_error=TEXT,
)
_FOLDER_BY_DECISION = {"retry": "resend", "dead_letter": "dead_letters"}


def is_written() -> Column:
    """Return a predicate that is true for responses reporting a successful write."""
    return holds(col("http_status").isin(*rules.HTTP_WRITTEN))


def with_response_summary(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate requests and join each one to a summary of its responses.

    Adds ``attempts``, ``succeeded``, the earliest ``confirmed_at``, and the ``last_status`` and
    ``last_error`` of the latest attempt.
    """
    summary = (
        responses.dropDuplicates(["request_id", "attempt"])
        .groupBy("request_id")
        .agg(
            count("*").alias("attempts"),
            bool_or(is_written()).alias("succeeded"),
            F.min(when(is_written(), col("answered_at"))).alias("confirmed_at"),
            max_by("http_status", "attempt").alias("last_status"),
            max_by("error_text", "attempt").alias("last_error"),
        )
    )
    deduplicated = requests.dropDuplicates(["request_id"])
    return deduplicated.join(summary, "request_id", "left").fillna(
        {"attempts": 0, "succeeded": False}
    )


def classify_failed_writes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that never succeeded, classified in a ``decision`` column.

    ``superseded``: a later request targets the same document, so a retry would overwrite it.
    ``retry``: the failure was transient (throttling, a server error or no response).
    ``dead_letter``: the store rejected the document.
    """
    latest_requests = (
        require_key(requests, "doc_id")
        .groupBy("index_name", "doc_id")
        .agg(F.max("request_id").alias("request_id"))
        .select("request_id", lit(True).alias("is_last"))
    )
    status = col("last_status")
    is_transient = (status == rules.HTTP_TOO_MANY_REQUESTS) | (
        status >= rules.HTTP_SERVER_ERROR
    )
    decision = first_matching_label(
        {
            "superseded": has_text("doc_id") & isnull("is_last"),
            "retry": status.isNull() | is_transient,
        },
        otherwise="dead_letter",
    )
    return (
        with_response_summary(requests, responses)
        .filter(~col("succeeded"))
        .join(latest_requests, "request_id", "left")
        .select(*_UNDELIVERED_SCHEMA.names, "attempts", decision.alias("decision"))
    )


def route_failed_writes(
    requests: DataFrame, responses: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the ``resend`` and ``dead_letters`` collections and return all decisions."""
    failed = materialize(classify_failed_writes(requests, responses), "failed-writes")
    for decision, collection_name in _FOLDER_BY_DECISION.items():
        writes = failed.filter(col("decision") == decision).select(
            *_UNDELIVERED_SCHEMA.names
        )
        store.collection(
            collection_name, _UNDELIVERED_SCHEMA, key=["request_id"]
        ).rewrite(writes)
    return failed.select(
        "request_id", "index_name", "doc_id", "attempts", "last_status", "decision"
    )


def count_outcomes_by_hour(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate request outcomes and maximum confirmation latency by collection and hour sent."""
    attempts = col("attempts")
    succeeded = col("succeeded")
    latency_us = ntz_to_epoch_micros(col("confirmed_at")) - ntz_to_epoch_micros(
        col("sent_at")
    )
    return (
        with_response_summary(requests, responses)
        .groupBy("index_name", start_of_hour(col("sent_at")).alias("sent_hour"))
        .agg(
            count("*").alias("requests"),
            count_if(succeeded).alias("succeeded"),
            count_if(~succeeded & (attempts > 0)).alias("failed"),
            count_if(attempts == 0).alias("unanswered"),
            count_if(attempts > 1).alias("retried"),
            floor_div(F.max(latency_us), 1000).alias("max_wait_ms"),
        )
    )


def failed_write_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that never succeeded, classified as retry, dead letter or superseded."""
    tables = TableFolder(spark, data_dir)
    return route_failed_writes(
        tables.requests, tables.responses, Store.for_run(spark, "retries")
    )


def hourly_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of writes that succeeded, failed or received no response."""
    tables = TableFolder(spark, data_dir)
    return count_outcomes_by_hour(tables.requests, tables.responses)
