"""Row counts and column profiles for the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    when,
)

from docfill import rules
from docfill.functions.predicates import matches
from docfill.functions.times import floor_div
from docfill.operators.documents import union_all
from docfill.operators.rows import count_rows
from docfill.schemas import ACCOUNTS, LEDGER, PAYMENTS, SOURCE_TABLES
from docfill.sources.tables import Source, TableFolder


def count_job_rows_and_pages(
    source: Source, page_size: int = rules.PAGE_SIZE
) -> DataFrame:
    """Count the rows and pages that each job selects before any join or conversion.

    ``page_count`` is the number of fetches made by a reader that stops at the first non-full page.
    """
    payments = source.ledger.groupBy("pay_no").agg(
        min_by(rules.is_first_topup(), "id").alias("starts_with_topup"),
        count_if(rules.is_blocking_refund()).alias("refunds"),
    )
    counts = {
        ACCOUNTS: count_rows(source.accounts),
        LEDGER: count_rows(payments, col("starts_with_topup") & (col("refunds") == 0)),
        PAYMENTS: count_rows(source.payments, matches(rules.PAID_SERVICE_FEE)),
    }
    job_counts = [
        df.select(lit(job).alias("job_name"), "row_count") for job, df in counts.items()
    ]
    return union_all(job_counts).withColumn(
        "page_count", floor_div(col("row_count"), page_size) + 1
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, empty and distinct counts, max length and top frequency per column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    value, row_count = col("value"), col("rows")

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    frequencies = [
        _value_counts(table).withColumn("table_name", lit(name))
        for name, table in tables.items()
    ]
    return (
        union_all(frequencies)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count_if(value.isNull())).alias("null_count"),
            F.sum(row_count_if(value == "")).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
    )


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows and pages that each of the three jobs would fetch."""
    return count_job_rows_and_pages(TableFolder(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three source tables."""
    return profile_columns(TableFolder(spark, data_dir).tables(SOURCE_TABLES))


def _value_counts(table: DataFrame) -> DataFrame:
    """Count rows per column and value, adding a zero-count null per column for empty tables."""
    column_names = lit(table.columns)
    unpivoted = posexplode(array(*(col(name).cast("string") for name in table.columns)))
    counts = (
        table.select(unpivoted.alias("column_no", "value"))
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
        .select(column_names[col("column_no")].alias("column_name"), "value", "rows")
    )
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        explode(column_names).alias("column_name"),
        lit(None).alias("value"),
        lit(0).alias("rows"),
    )
    return counts.unionByName(placeholders)
