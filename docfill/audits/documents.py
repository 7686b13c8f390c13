"""Data quality checks that read only the stored cost documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    md5,
    octet_length,
    struct,
    substring,
    when,
)

from docfill import rules
from docfill.functions.predicates import all_matching_labels, has_text, holds
from docfill.functions.times import null_if_unknown_time
from docfill.operators.joins import lookup_join
from docfill.operators.ranks import stratified_sample
from docfill.schemas import PAYMENTS
from docfill.sources.tables import TableFolder

# Deduplication key: the only columns that identify a stored fee without a trade number.
FEE_DEDUP_COLUMNS = ("user_id", "cost_count", "cost_type", "pay_time")


def find_rule_violations(invoices: DataFrame) -> DataFrame:
    """Return one row per cost document and violated validation rule."""
    status = col("status")
    violation_conditions = {
        "no_user": ~has_text("user_id"),
        "bad_amount": ~holds(col("cost_count") > 0),
        "bad_cost_type": ~holds(col("cost_type").isin(*rules.COST_TYPES)),
        "bad_status": ~holds(status.isin(*rules.STATES)),
        "no_time": null_if_unknown_time(col("pay_time")).isNull(),
        "id_mismatch": has_text("trade_no") & (col("trade_no") != col("doc_id")),
        "no_application": status.isin(*rules.CLAIMED_STATES)
        & ~has_text("application_id"),
    }
    violations = invoices.select(
        "doc_id",
        explode(all_matching_labels(violation_conditions)).alias("rule_name"),
        "form",
    )
    return violations.filter(col("rule_name").isNotNull())


def checksum_bucket(digits: int = 2) -> Column:
    """Return a document's hash bucket: the leading hex digits of the MD5 of its id."""
    return substring(md5("doc_id"), 1, digits).alias("bucket_id")


def bucket_checksums(documents: DataFrame, digits: int = 2) -> DataFrame:
    """Compute the document count and the XOR of the 60-bit document fingerprints per bucket.

    A fingerprint is a prefix of the MD5 of all columns joined by ``|``. Nulls are serialized as
    ``-`` and other values as ``<bytes>:<text>``, so the encoding is portable and unambiguous.
    """

    def encode_length_prefixed(name: str) -> Column:
        text = col(name).cast("string")
        length = octet_length(text).cast("string")
        return coalesce(concat(length, lit(":"), text), lit("-"))

    digest = md5(concat_ws("|", *map(encode_length_prefixed, documents.columns)))
    fingerprint = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    return (
        documents.select(checksum_bucket(digits), fingerprint.alias("fingerprint"))
        .groupBy("bucket_id")
        .agg(count("*").alias("documents"), bit_xor("fingerprint").alias("checksum"))
    )


def filter_keyless_fees(costs: DataFrame) -> DataFrame:
    """Return fee documents that have no trade number and therefore use a surrogate id."""
    return costs.filter((col("form") == PAYMENTS) & ~has_text("trade_no"))


def find_keyless_duplicates(invoices: DataFrame) -> DataFrame:
    """Find duplicate stored fees without a trade number and identify the copy to keep.

    The copy with the most advanced invoicing status is kept, with ties broken by lowest id.
    """
    keyless_fees = filter_keyless_fees(invoices)
    status = col("status")
    status_rank = (
        when(status == rules.INVOICED, 0)
        .when(status == rules.IN_PROGRESS, 1)
        .otherwise(2)
    )
    duplicate_groups = (
        keyless_fees.groupBy(*FEE_DEDUP_COLUMNS)
        .agg(
            F.min(struct(status_rank, "doc_id"))["doc_id"].alias("keep_doc_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_redundant = col("doc_id") != col("keep_doc_id")
    return lookup_join(
        keyless_fees,
        duplicate_groups,
        FEE_DEDUP_COLUMNS,
        row_id="doc_id",
        null_safe=True,
    ).select("doc_id", "keep_doc_id", "copies", "status", is_redundant.alias("surplus"))


def stored_invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored costs with a missing required field or an invalid value."""
    return find_rule_violations(TableFolder(spark, data_dir).invoices)


def collection_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksums over 256 buckets for verifying a copy of the invoice collection."""
    return bucket_checksums(TableFolder(spark, data_dir).invoices)


def keyless_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fees that earlier loads duplicated under random ids."""
    return find_keyless_duplicates(TableFolder(spark, data_dir).invoices)


def invoice_audit_sample(
    spark: SparkSession, data_dir: str, sampling_interval: int = 100
) -> DataFrame:
    """Return a reproducible sample of costs for manual review, stratified by source and status."""
    costs = TableFolder(spark, data_dir).invoices.select(
        "doc_id", "form", "status", "cost_count"
    )
    return stratified_sample(costs, ["form", "status"], "doc_id", sampling_interval)
