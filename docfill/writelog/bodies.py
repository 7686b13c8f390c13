"""Parse, validate and analyze the JSON bodies of write requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from docfill import rules
from docfill.functions.predicates import first_matching_label, holds
from docfill.operators.ordering import SlicedWindow, lag
from docfill.operators.rows import require_key
from docfill.operators.strict_json import explode_json_keys, read_json_fields
from docfill.schemas import (
    INVOICES,
    LONG,
    SCHEMAS,
    TEXT,
    document_fields,
    json_key,
    schema_of,
)
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder
from docfill.workspace import cached

_TYPED_SCHEMA = schema_of(*schema_of(request_id=LONG, verdict=TEXT), *SCHEMAS[INVOICES])
_QUARANTINE_SCHEMA = schema_of(request_id=LONG, verdict=TEXT, doc_id=TEXT, body=TEXT)


def with_body_field(requests: DataFrame, collection: str, field: str) -> DataFrame:
    """Return the requests for ``collection`` with ``field`` extracted from each JSON body.

    The field is null unless the body is a valid JSON object containing it with the expected type.
    """
    collection_requests = requests.filter(col("index_name") == collection)
    parsed = _parse_bodies(collection_requests, collection, [field])
    return parsed.select(*requests.columns, _body_value(field).alias(field))


def parse_invoice_writes(requests: DataFrame) -> DataFrame:
    """Parse each invoice write into a validation ``verdict`` and, if it is ``ok``, typed fields.

    ``bad_json`` means the body is not a single, strictly valid JSON object. ``bad_type`` means a
    known key has a non-null value of the wrong type. Unknown keys are ignored.
    """
    fields = document_fields(INVOICES)
    writes = requests.filter(col("index_name") == INVOICES).select(
        "request_id", "doc_id", "body"
    )
    verdict = first_matching_label(
        {"bad_json": ~col("is_object"), "bad_type": col("is_mistyped")}, otherwise="ok"
    )
    is_valid = col("verdict") == "ok"
    return (
        _parse_bodies(writes.distinct(), INVOICES, fields)
        .withColumn("verdict", verdict)
        .select(
            "request_id",
            "verdict",
            "doc_id",
            *(when(is_valid, _body_value(name)).alias(name) for name in fields),
            when(~is_valid, col("body")).alias("body"),
        )
    )


def land_invoice_writes(requests: DataFrame, store: Store) -> DataFrame:
    """Upsert valid invoice writes as typed rows, quarantine invalid ones raw, and return both."""
    target = store.collection("invoice_writes", _TYPED_SCHEMA, key=["request_id"])
    quarantine = store.collection(
        "rejected_invoice_writes", _QUARANTINE_SCHEMA, key=["request_id"]
    )
    with cached(parse_invoice_writes(requests)) as parsed:
        target.upsert(parsed.filter(col("verdict") == "ok"))
        quarantine.upsert(parsed.filter(col("verdict") != "ok"))
    return target.read().unionByName(
        quarantine.read().drop("body"), allowMissingColumns=True
    )


def profile_field_types(requests: DataFrame) -> DataFrame:
    """Count requests per collection, top-level key and JSON type, and flag type conflicts."""
    deduplicated = requests.select("request_id", "index_name", "body").distinct()
    counts = (
        explode_json_keys(deduplicated, "body")
        .groupBy("index_name", "field_name", "json_type")
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
    )
    # Window partitions stay small: at most one row for each of the six JSON types.
    field_window = Window.partitionBy("index_name", "field_name")
    num_types = count_if(col("json_type") != "null").over(field_window)
    return counts.withColumn("conflicting", num_types > 1)


def count_status_changes(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count writes and documents per invoice status transition, starting from the stored status.

    ``is_reset`` flags transitions that make a handled cost invoiceable again.
    """
    keyed_requests = require_key(requests, "doc_id")
    writes = (
        with_body_field(keyed_requests, INVOICES, "status")
        .filter(col("status").isNotNull())
        .select("doc_id", "request_id", col("status").alias("to_status"))
        .distinct()
    )
    transitions = SlicedWindow.within_groups(
        keyed_requests, ["doc_id"], "request_id"
    ).measure(writes, written_before=lag(col("to_status")))

    # Only a document's first write needs the stored status. Salt the join key of later writes
    # with their request id so they match nothing and a hot document does not skew the join.
    def build_join_key(salt: Column) -> Column:
        return struct("doc_id", salt.cast("bigint").alias("later")).alias("lookup_key")

    request_salt = when(col("written_before").isNotNull(), col("request_id"))
    stored_statuses = invoices.select(build_join_key(lit(None)), "status")
    is_reset = (col("to_status") == rules.OPEN) & col("from_status").isin(
        *rules.HANDLED_STATES
    )
    return (
        transitions.select("*", build_join_key(request_salt))
        .join(stored_statuses, "lookup_key", "left")
        .groupBy(coalesce("written_before", "status").alias("from_status"), "to_status")
        .agg(count("*").alias("writes"), count_distinct("doc_id").alias("documents"))
        .withColumn("is_reset", holds(is_reset))
    )


def find_reopened_costs(requests: DataFrame) -> DataFrame:
    """Find costs whose latest logged status is open after being in progress, invoiced or refunded.

    Each row includes the last write with a handled status. Resending its ``body`` undoes the reset.
    """
    writes = with_body_field(require_key(requests, "doc_id"), INVOICES, "status")
    handled_id = when(col("status").isin(*rules.HANDLED_STATES), col("request_id"))
    return (
        writes.filter(col("status").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max("request_id").alias("last_request_id"),
            max_by("status", "request_id").alias("last_status"),
            F.max(handled_id).alias("handled_request_id"),
            max_by("status", handled_id).alias("handled_status"),
            max_by("body", handled_id).alias("body"),
        )
        .filter((col("last_status") == rules.OPEN) & isnotnull("handled_request_id"))
        .drop("last_status")
    )


def invoice_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all invoice writes against the document schema and flag the invalid ones."""
    requests = TableFolder(spark, data_dir).requests
    return land_invoice_writes(requests, Store.for_run(spark, "invoice-writes"))


def request_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types sent to each collection before an index infers its mapping."""
    return profile_field_types(TableFolder(spark, data_dir).requests)


def invoice_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the invoice status transitions in the write log."""
    tables = TableFolder(spark, data_dir)
    return count_status_changes(tables.requests, tables.invoices)


def reopened_cost_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the costs reopened by a write, each with the request body that would restore it."""
    return find_reopened_costs(TableFolder(spark, data_dir).requests)


def _parse_bodies(requests: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    field_types = {
        json_key(name): SCHEMAS[collection][name].dataType for name in fields
    }
    return read_json_fields(requests, "body", field_types)


def _body_value(field: str) -> Column:
    return col("fields")[json_key(field)]
