"""Ingest a ledger text dump into a landing table to keep backfill load off the source database."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, struct, to_json

from docfill.functions.times import month_label, parse_timestamp_ntz
from docfill.operators.groups import latest_per_key
from docfill.schemas import LEDGER, LONG, SCHEMAS, TEXT, schema_of
from docfill.sinks.collection import Collection
from docfill.sinks.store import Store
from docfill.sources.dump import CORRUPT_RECORD_COLUMN, read_dump
from docfill.workspace import materialize

_LANDED_SCHEMA = schema_of(*SCHEMAS[LEDGER], booked_month=TEXT)
_CORRUPT_RECORD_SCHEMA = schema_of(file=TEXT, record=TEXT, count=LONG)


def land_ledger_dump(dump_path: str, store: Store) -> Collection:
    """Upsert a dump's postings by id into a table partitioned by ``booked_month``.

    Repeated or overlapping dumps create no duplicates. Records sharing an id within a dump are
    deduplicated to the greatest by column values. Records that violate the ledger schema or have no
    id are written to :func:`get_corrupt_dump_records` before any posting is committed.
    """
    landed = store.collection(
        "landed_ledger", _LANDED_SCHEMA, key=["id"], partition_by=["booked_month"]
    )
    records = materialize(
        read_dump(store.spark, dump_path, SCHEMAS[LEDGER]), "dump-records"
    )
    is_valid = col(CORRUPT_RECORD_COLUMN).isNull() & col("id").isNotNull()
    columns = SCHEMAS[LEDGER].names
    record_text = coalesce(CORRUPT_RECORD_COLUMN, to_json(struct(*columns))).alias(
        "record"
    )
    get_corrupt_dump_records(store).upsert(
        records.filter(~is_valid).groupBy("file", record_text).count()
    )

    postings = latest_per_key(
        records.filter(is_valid).select(*columns), ["id"], columns
    )
    month = month_label(parse_timestamp_ntz(col("booked_time")))
    # Rebalance to avoid writing one file per task per month. Large months are still split.
    landed.upsert(
        postings.withColumn("booked_month", month).hint("rebalance", "booked_month")
    )
    return landed


def get_corrupt_dump_records(store: Store) -> Collection:
    """Return the collection of rejected dump records, with source file and occurrence count."""
    return store.collection(
        "rejected_dump_records", _CORRUPT_RECORD_SCHEMA, key=["file", "record"]
    )
