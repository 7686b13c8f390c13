"""Near-duplicate document detection using SimHash fingerprints.

Shingles are sequences of ``shingle_words`` consecutive ASCII-lowercased words, duplicates included;
a shorter text forms a single shingle. A fingerprint bit is set if it is set in the XXH64 hash of
more than half of the shingles. Documents are linked if the Hamming distance between their
fingerprints is at most ``max_distance``, and each connected component forms a group.

Texts are never truncated. Null and blank texts have fingerprint 0 and are linked like any other.
An empty input returns no rows, and extra columns do not affect matching, regardless of their names.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lower, lpad, struct

from docfill.llm.corpus import (
    pack_input_columns,
    read_table,
    text_hash,
    unpack_input_columns,
)
from docfill.llm.hamming_join import find_hamming_edges
from docfill.llm.ragged import RaggedArray, ragged_arange, lengths_to_offsets
from docfill.llm.tasks import apply_text_udf
from docfill.llm.words import lower_words
from docfill.operators.components import connected_components
from docfill.operators.joins import lookup_join
from docfill.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the group, and is null only if all of its ids are null.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    # Materialize so that Spark can split skewed duplicate groups that are too small to be salted.
    representatives = materialize(
        _find_group_representatives(fingerprints_df, max_distance), "leaders"
    )
    return lookup_join(
        fingerprints_df, representatives, ["fingerprint"], row_id="document"
    ).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id (nulls last).

    Ties are broken by text hash. Rows with the same id and text count as one document.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys_to_keep = representatives.filter(col("first") == col("leader")).select(
        "leader.*"
    )
    packed = pack_input_columns(docs, doc_id=col("doc_id"), text_hash=text_hash())
    # A single scalar join key lets the join reuse the shuffle from dropDuplicates.
    join_key = concat_ws(":", "doc_id", "text_hash").alias("key")
    deduplicated = packed.select("*", join_key).dropDuplicates(["key"])
    return unpack_input_columns(
        deduplicated.join(keys_to_keep.select(join_key), "key", "semi")
    )


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return each text's SimHash fingerprint as a signed 64-bit integer."""
    hashes = _shingle_hashes(texts, shingle_words)
    bin_offsets = hashes.owners() * 256
    majority_bits = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, byte_values in enumerate(
        hashes.values.view(np.uint8).reshape(-1, 8).T
    ):
        counts = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits[:, byte_idx] = np.packbits(
            2 * (counts @ _BITS_OF_BYTE) > hashes.lengths[:, None]
        )
    return pa.array(majority_bits.view(np.int64).ravel())


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Hash each text's shingles by slicing a single buffer of all words joined by spaces."""
    words = lower_words(texts)
    all_words = pa.ListArray.from_arrays([0, len(words.items)], words.items)
    buffer = pc.binary_join(all_words, " ")[0].as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(words.items).to_numpy() + 1)

    word_counts = np.diff(words.offsets)
    shingles = ragged_arange(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_idx = shingles.owners()
    starts = words.offsets[text_idx] + shingles.values
    stops = np.minimum(starts + shingle_words, words.offsets[text_idx + 1])
    spans = map(
        slice, memoryview(word_starts[starts]), memoryview(word_starts[stops] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(_HASH_SEED)
    )
    return RaggedArray(np.fromiter(hashes, np.uint64, len(starts)), shingles.offsets)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``fingerprint`` and a ``document`` struct that sorts the row to keep first."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    document = struct(isnull("doc_id").alias("lacks_id"), "doc_id", text_hash())
    fingerprint = apply_text_udf(
        docs.sparkSession, shingle_words, fingerprints, "bigint"
    )
    fingerprints_df = docs.select(
        document.alias("document"), fingerprint.alias("fingerprint")
    )
    return materialize(fingerprints_df, "fingerprints")


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's ``first`` document and group representative (``leader``).

    Partial aggregation collapses any number of exact duplicates before the shuffle.
    """
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("document").alias("first")
    )
    distinct_df = materialize(distinct_df, "different-fingerprints")
    edges = find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "component"
    )
    linked_df = materialize(
        distinct_df.join(components, "fingerprint"), "linked-fingerprints"
    )
    representatives = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    assigned_df = lookup_join(
        linked_df, representatives, ["component"], row_id="fingerprint"
    )
    return distinct_df.join(
        assigned_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).withColumn("leader", coalesce("leader", "first"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
