"""Bloom filter check for new or possibly stored documents, without reading the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfill.operators.bloom import WORD_SCHEMA, BloomFilter
from docfill.operators.rows import filter_equals, require_key
from docfill.rules import PAID_SERVICE_FEE
from docfill.sinks.collection import Collection
from docfill.sinks.store import Store
from docfill.sources.tables import TableFolder


def write_id_bloom_filter(documents: DataFrame, store: Store) -> None:
    """Write a Bloom filter of the ids in ``documents``, overwriting the previous one."""
    bloom_filter = BloomFilter.of(documents, "doc_id")
    sorted_words = bloom_filter.words.sortWithinPartitions("word_no")
    _bloom_filter_table(store).rewrite(
        sorted_words, progress={"word_count": bloom_filter.word_count}
    )


def screen_fees(payments: DataFrame, store: Store) -> DataFrame:
    """Return distinct paid-fee trade numbers, with ``maybe_stored`` from the Bloom filter only."""
    table = _bloom_filter_table(store)
    bloom_filter = BloomFilter(table.read(), table.progress["word_count"])
    fees = require_key(filter_equals(payments, PAID_SERVICE_FEE), "trade_no")
    return bloom_filter.screen(
        fees.select("trade_no").distinct(), "trade_no", "maybe_stored"
    )


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the fees that need a lookup before being written; the rest are definitely new."""
    tables = TableFolder(spark, data_dir)
    store = Store.for_run(spark, "id-screen")
    write_id_bloom_filter(tables.invoices, store)
    return screen_fees(tables.payments, store)


def _bloom_filter_table(store: Store) -> Collection:
    return store.collection("stored_id_filter", WORD_SCHEMA, key=["word_no"])
