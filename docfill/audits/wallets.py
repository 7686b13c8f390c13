"""Audits for missing, stale or ambiguous wallet-to-user mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    try_multiply,
)

from docfill.functions.predicates import (
    first_matching_label,
    has_text,
    normalize_for_loose_match,
)
from docfill.operators.components import connected_components
from docfill.operators.documents import join_documents
from docfill.operators.groups import conditional_count
from docfill.operators.joins import lookup_join
from docfill.operators.rows import require_key
from docfill.plans.feeds import build_first_topup_invoices
from docfill.rules import is_first_topup
from docfill.sources.tables import TableFolder
from docfill.workspace import materialize


def find_shared_wallets(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find wallets shared by multiple accounts, with the invoiced user and the join fan-out.

    Empty wallet numbers are included because the top-up job joins on them like any other key.
    """
    shared = (
        accounts.filter(col("wallet_no").isNotNull())
        .groupBy("wallet_no")
        .agg(
            count("*").alias("accounts"),
            F.min("id").alias("lowest_user_id"),
            F.max("id").alias("winning_user_id"),
        )
        .filter(col("accounts") > 1)
    )
    return (
        shared.join(_wallet_activity(ledger), "wallet_no", "left")
        .fillna({"postings": 0, "first_topup_rows": 0})
        .withColumn("joined_rows", try_multiply("accounts", "postings"))
    )


def find_unmatched_wallets(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find ledger wallets with no exact match in the accounts table.

    ``loose_accounts`` and ``loose_user_id`` show what would match under a collation that ignores
    ASCII case and trailing spaces.
    """
    account_wallets = accounts.groupBy("wallet_no").agg(
        count("*").alias("accounts"), F.max("id").alias("user_id")
    )
    normalized_wallets = account_wallets.groupBy(
        normalize_for_loose_match("wallet_no").alias("loose")
    ).agg(
        F.sum("accounts").alias("loose_accounts"),
        F.max("user_id").alias("loose_user_id"),
    )
    return (
        _wallet_activity(ledger)
        .join(account_wallets, "wallet_no", "anti")
        .join(
            normalized_wallets,
            normalize_for_loose_match("wallet_no") == col("loose"),
            "left",
        )
        .fillna({"loose_accounts": 0})
        .drop("loose")
    )


def compare_loose_matching(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find top-up postings whose cost changes when ASCII case and trailing spaces are ignored.

    The jobs compare strings exactly, but many database collations do not, so a load computed in
    the database can differ. ``effect`` is ``only_exact``, ``only_loose`` or ``other_user``.
    """

    def get_credited_users(alias: str, loose_text: bool) -> DataFrame:
        costs = build_first_topup_invoices(
            ledger, accounts, loose_text=loose_text
        ).documents
        return costs.select(col("source_id").alias("id"), col("user_id").alias(alias))

    exact_user = col("exact_user_id")
    loose_user = col("loose_user_id")
    effect = first_matching_label(
        {
            "only_exact": loose_user.isNull(),
            "only_loose": exact_user.isNull(),
            "other_user": exact_user != loose_user,
        }
    )
    return (
        get_credited_users("exact_user_id", loose_text=False)
        .join(get_credited_users("loose_user_id", loose_text=True), "id", "full")
        .withColumn("effect", effect)
        .filter(col("effect").isNotNull())
    )


def find_lookup_drift(accounts: DataFrame, wallet_lookup: DataFrame) -> DataFrame:
    """Find lookup documents that are missing, orphaned or inconsistent with their account."""
    current = accounts.select(col("id").cast("string").alias("doc_id"), "wallet_no")
    has_wallet = has_text("account.wallet_no")
    is_stored = col("stored").isNotNull()
    drift = first_matching_label(
        {
            "missing": ~is_stored,
            "no_account": col("account").isNull(),
            "no_wallet": ~has_wallet,
            "wrong_wallet": ~col("stored.wallet_no").eqNullSafe(
                col("account.wallet_no")
            ),
            "wrong_user": ~col("stored.user_id").eqNullSafe(col("doc_id")),
        }
    )
    return (
        join_documents("full", account=current, stored=wallet_lookup)
        .filter((has_wallet | is_stored) & drift.isNotNull())
        .select(
            "doc_id",
            drift.alias("drift"),
            col("account.wallet_no").alias("account_wallet"),
            col("stored.wallet_no").alias("stored_wallet"),
        )
    )


def cluster_users(accounts: DataFrame, wallet_lookup: DataFrame) -> DataFrame:
    """Cluster users that are transitively linked by their current or stored wallets.

    A user has at most one wallet of each kind, so connected components runs on a graph with wallets
    as nodes and one edge per user whose two wallets differ. This avoids generating all pairs of
    users that share a wallet.
    """
    current = accounts.select(col("id").cast("string").alias("user_id"), "wallet_no")
    stored = wallet_lookup.select(col("doc_id").alias("user_id"), "wallet_no")
    user_edges = materialize(
        require_key(current.unionByName(stored), "wallet_no")
        .groupBy("user_id")
        .agg(F.min("wallet_no").alias("node"), F.max("wallet_no").alias("other")),
        "user-wallets",
    )
    components = connected_components(user_edges, "node", "other")
    members = materialize(
        lookup_join(
            user_edges, components, ["node"], how="left", row_id="user_id"
        ).select(
            coalesce("component", "node").alias("component"),
            "user_id",
            array_distinct(array("node", "other")).alias("wallets"),
        ),
        "cluster-members",
    )
    clusters = (
        members.select(
            "component", "user_id", posexplode("wallets").alias("place", "wallet_no")
        )
        .groupBy("component")
        .agg(
            F.min("user_id").alias("cluster_id"),
            count_if(col("place") == 0).alias("cluster_users"),
            count_distinct("wallet_no").alias("cluster_wallets"),
        )
    )
    return lookup_join(members, clusters, ["component"], row_id="user_id").drop(
        "component", "wallets"
    )


def shared_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallets shared by multiple accounts, where only one user gets the invoices."""
    tables = TableFolder(spark, data_dir)
    return find_shared_wallets(tables.accounts, tables.ledger)


def unmatched_ledger_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger wallets whose postings are dropped by the account join."""
    tables = TableFolder(spark, data_dir)
    return find_unmatched_wallets(tables.ledger, tables.accounts)


def loose_matching_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-up costs that would be added, dropped or reassigned under a lenient collation."""
    tables = TableFolder(spark, data_dir)
    return compare_loose_matching(tables.ledger, tables.accounts)


def wallet_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the stored user-to-wallet lookup and the accounts table."""
    tables = TableFolder(spark, data_dir)
    return find_lookup_drift(tables.accounts, tables.wallet_lookup)


def account_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user clusters within which a top-up may be credited to the wrong user."""
    tables = TableFolder(spark, data_dir)
    return cluster_users(tables.accounts, tables.wallet_lookup)


def _wallet_activity(ledger: DataFrame) -> DataFrame:
    counts = conditional_count(
        ledger, ["wallet_no"], is_first_topup(), "first_topup_rows"
    )
    return counts.withColumnRenamed("row_count", "postings")
