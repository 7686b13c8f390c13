"""Transformations from source tables to documents. Nothing here writes to a store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docfill import rules
from docfill.functions.predicates import has_text, normalize_for_loose_match, matches
from docfill.operators.convert import columns_to_text, to_epoch_millis, to_strict_long
from docfill.operators.documents import (
    fill_missing_ids,
    merge_feeds,
    project_fields,
    with_constants,
)
from docfill.operators.groups import latest_per_key, representative_row
from docfill.operators.joins import lookup_join, prefilter, within_broadcast_limit
from docfill.operators.rows import Check, filter_equals, require_key, split_rejects
from docfill.schemas import (
    ACCOUNTS,
    INVOICES,
    LEDGER,
    LONG,
    PAYMENTS,
    SCHEMAS,
    WALLET_LOOKUP,
    schema_of,
)
from docfill.sources.tables import Source
from docfill.workspace import materialize

_TOPUP_COLUMNS = ("pay_no", "id", "wallet_no", "amount", "booked_time")
_SOURCED_COST_SCHEMA = schema_of(*SCHEMAS[INVOICES], source_id=LONG)


class Feed(NamedTuple):
    """The result of transforming a job's source data.

    Attributes:
        collection: the name of the target collection.
        writes: one document per valid row. Costs also include that row's ``source_id``.
        rejects: the selected rows that failed type conversion.
        converted: the common parent of ``writes`` and ``rejects``; worth caching if both are used.
        repeats_ids: whether ``writes`` can contain duplicate document ids.
    """

    collection: str
    writes: DataFrame
    rejects: DataFrame | None = None
    converted: DataFrame | None = None
    repeats_ids: bool = False

    @property
    def documents(self) -> DataFrame:
        """The writes deduplicated by ``doc_id``, keeping the highest ``source_id``."""
        if self.repeats_ids:
            return latest_per_key(self.writes, ["doc_id"], ["source_id"])
        return self.writes


def merge_feed_documents(feeds: Sequence[Feed]) -> DataFrame:
    """Merge ``feeds`` in order with last-write-wins semantics. Costs keep their ``source_id``."""
    if len(feeds) == 1:
        return feeds[0].documents
    return merge_feeds([feed.writes for feed in feeds], ["source_id"])


def build_wallet_user_documents(accounts: DataFrame) -> DataFrame:
    """Build one lookup document per user with a wallet, keyed by user id."""
    wallet_users = columns_to_text(require_key(accounts, "wallet_no"), ["id"])
    field_mapping = {"doc_id": "id", "user_id": "id", "wallet_no": "wallet_no"}
    return project_fields(wallet_users, field_mapping, SCHEMAS[WALLET_LOOKUP])


def build_first_topup_invoices(
    ledger: DataFrame,
    accounts: DataFrame,
    zone: str = rules.SOURCE_ZONE,
    selection: Mapping[str, object] = rules.PAID_FIRST_TOPUP,
    loose_text: bool = False,
) -> Feed:
    """Build one cost per payment that starts with a paid first top-up and has no blocking refund.

    ``selection`` applies only to each payment's first posting, after all its postings are grouped.
    Filtering the ledger first would drop refunds and could treat a later posting as the first.

    With ``loose_text``, payment numbers, labels and wallets are compared ignoring case and trailing
    spaces. Each cost still uses the original payment number from its first posting.
    """
    if loose_text:
        normalized = {
            name: normalize_for_loose_match(name)
            for name in ("wallet_no", "operate_des")
        }
        ledger = ledger.dropna(subset="pay_no").withColumns(normalized)
        ledger, group_key = (
            ledger.withColumn("payment", normalize_for_loose_match("pay_no")),
            "payment",
        )
        accounts = accounts.withColumn("wallet_no", normalized["wallet_no"])
    else:
        ledger, group_key = require_key(ledger, "pay_no"), "pay_no"
    topups = representative_row(
        ledger,
        [group_key],
        "id",
        veto=rules.is_blocking_refund(),
        where=matches(selection) & has_text("pay_no"),
        columns=[name for name in _TOPUP_COLUMNS if name != group_key],
    )
    return build_topup_costs(topups, accounts, zone)


def build_topup_costs(
    topups: DataFrame, accounts: DataFrame, zone: str = rules.SOURCE_ZONE
) -> Feed:
    """Build cost documents for top-ups with a matching account. Expects one row per ``pay_no``."""
    if not within_broadcast_limit(accounts):
        # Materialize so that the join's hot key detection does not scan the ledger a second time.
        topups = materialize(topups, "topups")
    owners = get_wallet_owners(prefilter(accounts, topups, ["wallet_no"]))
    joined = lookup_join(topups, owners, ["wallet_no"])
    converted = with_cost_values(
        joined.drop("wallet_no"), "amount", "booked_time", zone
    )
    valid, rejected = split_rejects(converted, cost_checks("amount", "booked_time"))
    writes = _to_cost_documents(valid, LEDGER, doc_id="pay_no", trade_no="pay_no")
    return Feed(INVOICES, writes, _to_reject_records(rejected, LEDGER), converted)


def select_paid_fees(
    payments: DataFrame, selection: Mapping[str, object] = rules.PAID_SERVICE_FEE
) -> DataFrame:
    """Select the unparsed rows and columns for the fee job. Supports pushdown to a database."""
    paid_fees = filter_equals(payments, selection)
    value_columns = ["user_id", "trade_no", "fee_amount", "pay_time"]
    return columns_to_text(paid_fees.select("id", *value_columns), value_columns)


def build_fee_invoices(
    payments: DataFrame,
    zone: str = rules.SOURCE_ZONE,
    selection: Mapping[str, object] = rules.PAID_SERVICE_FEE,
) -> Feed:
    """Build one cost per trade number from its latest valid paid service fee.

    Each fee without a trade number produces a separate cost.
    """
    return build_fee_costs(select_paid_fees(payments, selection), zone)


def build_fee_feed(source: Source, zone: str = rules.SOURCE_ZONE) -> Feed:
    """Build the :func:`build_fee_invoices` feed from ``source``, fetching only the paid fees."""
    return build_fee_costs(source.selection(PAYMENTS, pick=select_paid_fees), zone)


def build_fee_costs(fees: DataFrame, zone: str = rules.SOURCE_ZONE) -> Feed:
    """Build cost documents from the output of :func:`select_paid_fees`."""
    converted = with_cost_values(fees, "fee_amount", "pay_time", zone)
    valid, rejected = split_rejects(converted, cost_checks("fee_amount", "pay_time"))
    keyed = fill_missing_ids(valid, "trade_no", PAYMENTS, "id")
    writes = _to_cost_documents(keyed, PAYMENTS, doc_id="doc_id", trade_no="trade_no")
    return Feed(
        INVOICES,
        writes,
        _to_reject_records(rejected, PAYMENTS),
        converted,
        repeats_ids=True,
    )


def build_job_feed(
    job: str, source: Source, zone: str = rules.SOURCE_ZONE, loose_text: bool = False
) -> Feed | None:
    """Build the feed for ``job``, named after its source table. Return None for an unknown job."""
    if job == ACCOUNTS:
        return Feed(WALLET_LOOKUP, build_wallet_user_documents(source.accounts))
    if job == LEDGER:
        return build_first_topup_invoices(
            source.ledger, source.accounts, zone, loose_text=loose_text
        )
    if job == PAYMENTS:
        return build_fee_feed(source, zone)
    return None


def build_all_invoices(source: Source, zone: str = rules.SOURCE_ZONE) -> DataFrame:
    """Merge the costs from both invoice jobs. Fees take precedence on id conflicts."""
    feeds = [build_job_feed(job, source, zone) for job in (LEDGER, PAYMENTS)]
    return merge_feed_documents(feeds).drop("source_id")


def get_wallet_owners(accounts: DataFrame) -> DataFrame:
    """Return the ``user_id`` to invoice for each wallet, using the highest id if it is shared."""
    return accounts.groupBy("wallet_no").agg(F.max("id").alias("user_id"))


def with_cost_values(
    df: DataFrame, amount_column: str, time_column: str, zone: str
) -> DataFrame:
    """Add ``cost_amount`` and ``cost_millis``, each null where its input cannot be parsed."""
    df = to_strict_long(df, amount_column, into="cost_amount")
    return to_epoch_millis(df, time_column, zone, into="cost_millis")


def cost_checks(amount_column: str, time_column: str) -> list[Check]:
    """Return validation checks for :func:`with_cost_values` output. The time is checked first."""
    return [
        Check("bad_time", col("cost_millis").isNull(), raw=time_column),
        Check("bad_amount", col("cost_amount").isNull(), raw=amount_column),
    ]


def _to_cost_documents(
    df: DataFrame, source_table: str, doc_id: str, trade_no: str
) -> DataFrame:
    field_mapping = {
        "doc_id": doc_id,
        "user_id": "user_id",
        "cost_count": "cost_amount",
        "pay_time": "cost_millis",
        "trade_no": trade_no,
        "source_id": "id",
    }
    documents = project_fields(df, field_mapping, _SOURCED_COST_SCHEMA)
    return with_constants(documents, {**rules.NEW_COST_DEFAULTS, "form": source_table})


def _to_reject_records(rejected: DataFrame, source_table: str) -> DataFrame:
    return rejected.select(
        lit(source_table).alias("form"),
        col("id").alias("source_id"),
        "reason",
        "raw_value",
    )
