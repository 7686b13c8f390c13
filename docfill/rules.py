"""Business codes that determine which payments become invoiceable costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from docfill.functions.predicates import matches

# Source timestamps are local time strings in this time zone.
SOURCE_ZONE = "+08:00"

# Rows per source page, and documents per bulk request.
PAGE_SIZE = 10_000

# Codes used in the source tables.
PAID = 2
TOPUP = 1
REFUND = 4
BLOCKING_REFUND_STATES = (0, 1, 2)
FIRST_TOPUP_LABEL = "首次充值"
SERVICE_FEE = 4

PAID_TOPUP = {"pay_status": PAID, "operate_type": TOPUP}
PAID_FIRST_TOPUP = {**PAID_TOPUP, "operate_des": FIRST_TOPUP_LABEL}
PAID_SERVICE_FEE = {"pay_biz": SERVICE_FEE, "status": PAID}

# Invoicing states of a cost document.
OPEN = 0
IN_PROGRESS = 1
INVOICED = 2
REFUNDED = 9

STATES = (OPEN, IN_PROGRESS, INVOICED, REFUNDED)
CLAIMED_STATES = (IN_PROGRESS, INVOICED)
HANDLED_STATES = (IN_PROGRESS, INVOICED, REFUNDED)

# Cost types.
TECHNICAL_SERVICE = 1
TOLL_SERVICE = 2
EXTENDED_WARRANTY = 3
ACCOUNT_CLOSURE = 4

COST_TYPES = (TECHNICAL_SERVICE, TOLL_SERVICE, EXTENDED_WARRANTY, ACCOUNT_CLOSURE)

# Default values for every backfilled cost document.
NEW_COST_DEFAULTS = {"cost_type": TECHNICAL_SERVICE, "status": OPEN, "version": "1"}

# HTTP status codes that the document store returns for writes.
HTTP_REPLACED = 200
HTTP_CREATED = 201
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500

HTTP_WRITTEN = (HTTP_REPLACED, HTTP_CREATED)


def is_first_topup() -> Column:
    """Match ledger postings that are paid top-ups with the first top-up label.

    Posting order is ignored: a wallet can have several matches, which may not include its earliest.
    """
    return matches(PAID_FIRST_TOPUP)


def is_blocking_refund() -> Column:
    """Match ledger postings that are requested, in-progress or completed refunds."""
    return (col("operate_type") == REFUND) & col("refund_status").isin(
        *BLOCKING_REFUND_STATES
    )
