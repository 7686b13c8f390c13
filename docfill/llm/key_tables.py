"""Count keys such as words or byte n-grams across a corpus, and sum their values per text.

Key tables grow with the corpus, so they stay distributed. Only a bounded set of the most frequent
keys (the head) is broadcast to the executors. This resolves most lookups without a shuffle and
removes the hot keys from the join that handles the long tail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from docfill.llm.corpus import pack_input_columns, text_or_empty, unpack_input_columns
from docfill.llm.ragged import RaggedArray
from docfill.llm.tasks import SLICE_BYTES, apply_text_udf, ship_package, text_slices
from docfill.llm.words import Words, find_indices
from docfill.workspace import materialize

KeyExtractor = Callable[[pa.Array], Words]

_MAX_TASK_BUFFER_BYTES = 16 << 20
_ROWS_PER_BATCH = 1 << 16
_BINS_PER_DOUBLING = 8

# Use smaller slices, since there can be one key per byte of text rather than one per word.
_SUMMED_SLICE_BYTES = SLICE_BYTES // 4

_SUMS_SCHEMA = "struct<n_keys: bigint, n_valued: bigint, total: double>"


class Sums(NamedTuple):
    """Per-text aggregates: key count, count of keys that have a value, and sum of those values."""

    n_keys: Column
    n_valued: Column
    total: Column


class KeyValueTable(NamedTuple):
    """A lookup table of values for the keys extracted from a text.

    Attributes:
        table: each ``key`` with its ``value`` and the ``count`` used to select keys to broadcast.
        head_size: maximum number of keys to broadcast. Does not affect the sums.
        results: builds the named output columns from a text's sums.
    """

    keys_of: KeyExtractor
    table: DataFrame
    head_size: int
    results: Callable[[Sums], dict[str, Column]]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` in the texts with its ``count``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (batch["text"] for batch in batches):
            for text_slice in text_slices(texts):
                buffer.append(
                    _count_batch_keys(
                        extract_keys(texts[text_slice].cast(pa.string())).items
                    )
                )
                if (
                    sum(batch_counts.nbytes for batch_counts in buffer)
                    > _MAX_TASK_BUFFER_BYTES
                ):
                    yield from _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from _merge_counts(buffer)
            buffer = []
        # The worker is reused across tasks, and numpy cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    ship_package(docs.sparkSession)
    counts = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, f"key {key_type}, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(counts, "key-counts")


def _count_batch_keys(keys: pa.Array) -> pa.RecordBatch:
    """Count each key. Integers are counted by sorting, which is several times faster than hashing."""
    if pa.types.is_integer(keys.type):
        columns = np.unique(keys.to_numpy(), return_counts=True)
    else:
        columns = pc.value_counts(keys).flatten()
    return pa.record_batch(list(columns), ["key", "count"])


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(partial_counts).group_by("key", use_threads=False)
    totals = grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return totals.to_batches(_ROWS_PER_BATCH)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    frequency_bin = floor(log2("count") * _BINS_PER_DOUBLING)
    for bin_index, key_count in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= key_count
        if limit < 0:
            return counts.filter(frequency_bin > bin_index)
    return counts


def sum_values(docs: DataFrame, *tables: KeyValueTable) -> DataFrame:
    """Replace ``text`` with the result columns of all ``tables``, scanning the text only once."""
    heads = [_BroadcastTable(lookup) for lookup in tables]
    lookup_schema = ", ".join(
        f"head_{index} {_SUMS_SCHEMA}, rest_{index} array<{dict(lookup.table.dtypes)['key']}>"
        for index, lookup in enumerate(tables)
    )
    lookup_result = apply_text_udf(
        docs.sparkSession,
        heads,
        _lookup_broadcast_tables,
        lookup_schema,
        _SUMMED_SLICE_BYTES,
    )
    row_id = monotonically_increasing_id().alias("row_id")
    head_sums_df = pack_input_columns(docs, without="text", found=lookup_result).select(
        "*", "found.*", row_id
    )
    head_sums_df = materialize(head_sums_df.drop("found"), "head-sums")

    sums_df, result_columns = head_sums_df, {}
    for index, lookup in enumerate(tables):
        head_col = f"head_{index}"
        tail_col = f"rest_{index}"
        tail_sums_df = (
            head_sums_df.select("row_id", explode(tail_col).alias("key"))
            .join(lookup.table, "key")
            .groupBy("row_id")
            .agg(
                struct(count("*").alias("n"), F.sum("value").alias("total")).alias(
                    tail_col
                )
            )
        )
        sums_df = sums_df.drop(tail_col).join(tail_sums_df, "row_id", "left")
        sums = Sums(
            n_keys=col(f"{head_col}.n_keys"),
            n_valued=col(f"{head_col}.n_valued") + zeroifnull(f"{tail_col}.n"),
            total=col(f"{head_col}.total") + zeroifnull(f"{tail_col}.total"),
        )
        result_columns |= lookup.results(sums)
    return unpack_input_columns(sums_df.withColumns(result_columns), *result_columns)


def _lookup_broadcast_tables(heads: list[_BroadcastTable], texts: pa.Array) -> pa.Array:
    fields = {}
    for index, head in enumerate(heads):
        fields[f"head_{index}"], fields[f"rest_{index}"] = head.look_up(texts)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _BroadcastTable:
    """Lookup table of the most frequent keys. A trailing 0 is the default value for other keys."""

    def __init__(self, lookup: KeyValueTable) -> None:
        table = (
            most_frequent(lookup.table, lookup.head_size)
            .select("key", "value")
            .toArrow()
        )
        self._keys_of = lookup.keys_of
        self._keys = table["key"].combine_chunks()
        self._values = np.append(table["value"].to_numpy(), 0.0)

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's partial sums from the broadcast keys, and its unmatched keys."""
        keys = self._keys_of(texts)
        indices = self._places(keys)
        totals = RaggedArray(self._values[indices], keys.offsets).sums(np.float64)
        missing = np.flatnonzero(indices < 0)
        unmatched_keys = Words(
            keys.items.take(missing), np.searchsorted(missing, keys.offsets)
        )
        counts = np.diff(keys.offsets).astype(np.int64)
        sums = counts, counts - np.diff(unmatched_keys.offsets), totals
        return pa.StructArray.from_arrays(sums, Sums._fields), unmatched_keys.per_text()

    def _places(self, keys: Words) -> np.ndarray:
        if pa.types.is_integer(self._keys.type):
            return self._integer_index.get_indexer(keys.items.to_numpy())
        distinct_keys, inverse = keys.distinct()
        return find_indices(self._keys, distinct_keys)[inverse]

    @cached_property
    def _integer_index(self) -> pd.Index:
        """Hash index of the integer keys, built once per worker."""
        return pd.Index(self._keys.to_numpy())
