"""Schema definitions for the source tables, document collections and write logs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields`` followed by the nullable ``columns``."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


ACCOUNTS = "user_account"
LEDGER = "wallet_account_record"
PAYMENTS = "pay_record"
INVOICES = "invoice"
WALLET_LOOKUP = "wallet_user_id"
REQUESTS = "index_request"
RESPONSES = "bulk_response"

SOURCE_TABLES = (ACCOUNTS, LEDGER, PAYMENTS)

SCHEMAS = {
    # One row per user. Multiple users can share a wallet.
    ACCOUNTS: schema_of(id=LONG, wallet_no=TEXT),
    # One row per posting; ids increase in arrival order. A payment's attempts, corrections and
    # refunds share its pay_no. Amounts and timestamps are strings because they can be malformed.
    LEDGER: schema_of(
        id=LONG,
        pay_no=TEXT,
        wallet_no=TEXT,
        amount=TEXT,
        booked_time=TEXT,
        pay_status=INT,
        operate_type=INT,
        operate_des=TEXT,
        refund_status=INT,
    ),
    # One row per payment attempt or notification; pay_biz is the line of business.
    PAYMENTS: schema_of(
        id=LONG,
        user_id=LONG,
        trade_no=TEXT,
        fee_amount=TEXT,
        pay_time=TEXT,
        pay_biz=INT,
        status=INT,
    ),
    # One document per invoiceable cost. cost_count is the monetary amount, pay_time is in epoch
    # milliseconds (0 if unknown), and form is the source table name.
    INVOICES: schema_of(
        doc_id=TEXT,
        application_id=TEXT,
        user_id=TEXT,
        cost_count=LONG,
        cost_type=INT,
        pay_time=LONG,
        trade_no=TEXT,
        status=INT,
        form=TEXT,
        version=TEXT,
    ),
    # One document per user with a wallet, keyed by user id.
    WALLET_LOOKUP: schema_of(doc_id=TEXT, user_id=TEXT, wallet_no=TEXT),
    # Log of full-document writes; the highest request_id is the latest.
    REQUESTS: schema_of(
        request_id=LONG, index_name=TEXT, doc_id=TEXT, body=TEXT, sent_at=TIME
    ),
    # The store's response to each request attempt; http_status is null on connection failure.
    RESPONSES: schema_of(
        request_id=LONG, attempt=INT, http_status=INT, error_text=TEXT, answered_at=TIME
    ),
}

REJECT_SCHEMA = schema_of(form=TEXT, source_id=LONG, reason=TEXT, raw_value=TEXT)


def change_log_name(table: str) -> str:
    return f"{table}_change"


# CDC logs: one row per committed insert, update or delete, with the source row's full after-image.
SCHEMAS |= {
    change_log_name(table): schema_of(
        *schema_of(change_id=LONG, action=TEXT), *SCHEMAS[table], changed_at=TIME
    )
    for table in SOURCE_TABLES
}


def document_fields(collection: str) -> list[str]:
    """Return a collection's document body columns, which exclude ``doc_id``."""
    return [name for name in SCHEMAS[collection].names if name != "doc_id"]


def json_key(column: str) -> str:
    """Convert a column name to the camelCase key used in JSON bodies."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
