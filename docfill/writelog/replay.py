"""Rebuild collections and their version history from the write log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    max_by,
    md5,
    struct,
    when,
)

from docfill.operators.documents import fill_missing_ids
from docfill.operators.ordering import (
    SlicedWindow,
    lead,
    lag,
    rows_before,
    group_aggregate,
)
from docfill.operators.rows import require_key
from docfill.schemas import LONG, REQUESTS, TEXT, schema_of
from docfill.sinks.collection import Collection
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder

DOCUMENT_KEY = ("doc_id", "index_name")

_REPLAYED_SCHEMA = schema_of(
    index_name=TEXT,
    doc_id=TEXT,
    request_id=LONG,
    body=TEXT,
    writes=LONG,
    collection=TEXT,
)


def get_latest_writes(requests: DataFrame) -> DataFrame:
    """Return the latest request, its raw body and the ``writes`` count per collection and id.

    A request without a document id is treated as a separate document. Requests are deduplicated
    for counting without their bodies, so each body is shuffled at most once.
    """
    keyed_df = fill_missing_ids(requests, "doc_id", REQUESTS, "request_id")
    distinct_df = (
        keyed_df.select(*DOCUMENT_KEY, "request_id")
        .distinct()
        .withColumn("counts", lit(True))
    )
    bodies_df = keyed_df.select(
        *DOCUMENT_KEY, "request_id", lit(False).alias("counts"), "body"
    )
    return (
        bodies_df.unionByName(distinct_df, allowMissingColumns=True)
        .groupBy("index_name", "doc_id")
        .agg(
            F.max("request_id").alias("request_id"),
            max_by("body", when(~col("counts"), col("request_id"))).alias("body"),
            count_if("counts").alias("writes"),
        )
    )


def replay_log(requests: DataFrame, store: Store) -> Collection:
    """Upsert the latest write for each document, partitioned by collection.

    A single job writes all collections, regardless of their number. Replaying the same or an
    older log is a no-op.
    """
    replayed = store.collection(
        "replayed",
        _REPLAYED_SCHEMA,
        key=DOCUMENT_KEY,
        newest_by=["request_id", "writes"],
        partition_by=["collection"],
    )
    replayed.upsert(
        get_latest_writes(requests).withColumn("collection", _folder_name("index_name"))
    )
    return replayed


def build_version_history(requests: DataFrame) -> DataFrame:
    """Collapse each document's consecutive writes with the same body into versions.

    A version is valid from ``from_request_id`` (inclusive) to ``until_request_id`` (exclusive).
    """
    keyed_df = require_key(requests, "doc_id")
    window = SlicedWindow.within_groups(keyed_df, DOCUMENT_KEY, "request_id")
    version_starts_df = (
        window.measure(
            keyed_df.distinct(),
            place=rows_before(),
            all_writes=group_aggregate(F.sum, lit(1)),
            body_before=lag(col("body")),
        )
        .filter((col("place") == 0) | ~col("body").eqNullSafe(col("body_before")))
        .drop("body_before")
    )
    versions_df = window.measure(
        version_starts_df,
        earlier=rows_before(),
        next=lead(struct("request_id", "place")),
    )
    return versions_df.select(
        "index_name",
        "doc_id",
        (col("earlier") + 1).alias("version_no"),
        col("request_id").alias("from_request_id"),
        col("next.request_id").alias("until_request_id"),
        "sent_at",
        "body",
        (coalesce("next.place", "all_writes") - col("place")).alias("writes"),
    )


def index_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full write log and return the documents of every collection."""
    replayed = replay_log(
        TableFolder(spark, data_dir).requests, Store.for_run(spark, "replay")
    )
    return replayed.read().drop("collection")


def document_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every document, allowing point-in-time recovery."""
    return build_version_history(TableFolder(spark, data_dir).requests)


def _folder_name(col_name: str) -> Column:
    """Return the collection name if it is a portable directory name, otherwise its MD5 hash."""
    is_portable = col(col_name).rlike(r"\A[a-z][a-z0-9_]{0,63}\z")
    return when(is_portable, col(col_name)).otherwise(
        concat(lit("md5-"), md5(col_name))
    )
