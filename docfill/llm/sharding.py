"""Partition a corpus into size-bounded shards by extendible hashing, using only Spark SQL.

A document's address is its id hash followed by its text hash. A bucket holds all addresses with a
given bit prefix, and splits on the next bit only while it exceeds the size limit. As the corpus
grows, only documents in overflowing shards are reassigned.

A shard id is its bit prefix with a leading 1: shard 1 holds everything and splits into 2 and 3.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from docfill.llm.corpus import (
    pack_input_columns,
    read_table,
    text_bytes,
    text_hash,
    unpack_input_columns,
)
from docfill.operators.joins import lookup_join
from docfill.workspace import materialize, new_scratch_folder

MAX_SHARD_BYTES = 32 << 20

_ID_BITS, _TEXT_BITS = 40, 22
ADDRESS_BITS = _ID_BITS + _TEXT_BITS

# Extra prefix bits per directory level, beyond what uniformly distributed documents would need.
_SPARE_BITS = 2
_MIN_BITS_PER_LEVEL = 8


class DirectoryLevel(NamedTuple):
    """``slots`` maps each ``slot`` (the first ``bits`` bits of an address) to its ``bucket``.

    Multiple slots share a bucket with a shorter prefix. Oversized slots go to the next level.
    """

    bits: int
    slots: DataFrame


def address() -> Column:
    """Return the hash address. The text bits matter only when a single id overflows a shard."""
    id_part = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    text_part = shiftrightunsigned(text_hash(), 64 - _TEXT_BITS)
    return shiftleft(id_part, _TEXT_BITS) + text_part


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each row's ``shard``, with that shard's ``depth`` in bits and text size ``shard_bytes``.

    A shard exceeds ``max_bytes`` only if it cannot be split, e.g. for a single oversized text.
    Duplicate rows are preserved and colocated; if they overflow a shard on their own, they are
    salted by input position. Null and empty texts count as zero bytes, a null id is treated like
    any other id, and an empty input produces no shards. Other columns are preserved unless they
    share a name with an added column.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    df, sizes = _assign_addresses(docs, max_bytes)
    df = df.withColumn("found", lit(None))
    for level in build_directory(sizes, max_bytes):
        df = _join_directory_level(df, level, "left")
        df = df.withColumn("found", coalesce("found", "bucket")).drop("bucket")
    return unpack_input_columns(
        df.select("*", "found.*"), "shard", "depth", "shard_bytes"
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the :func:`assign_shards` output to new ``path/shard=N`` partitions and read it back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the hash directory from rows of ``address`` and ``bytes``.

    One level is usually enough. Additional levels cover only the slots that are still oversized,
    so a few very deep buckets do not inflate the whole directory.
    """
    levels, bits = [], 0
    largest_slot_bytes = _max_slot_bytes(sizes, bits) or 0
    while largest_slot_bytes is not None:
        extra_bits = max(
            (largest_slot_bytes // max_bytes).bit_length() + _SPARE_BITS,
            _MIN_BITS_PER_LEVEL,
        )
        min_depth = bits + 1 if levels else 0
        bits = min(bits + extra_bits, ADDRESS_BITS)
        slots = materialize(
            _split_buckets(sizes, min_depth, bits, max_bytes), "directory"
        )
        levels.append(DirectoryLevel(bits, slots))
        sizes = materialize(
            _join_directory_level(sizes, levels[-1], "anti"), "addresses"
        )
        largest_slot_bytes = _max_slot_bytes(sizes, bits)
    return levels


def _assign_addresses(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return packed rows with ``address`` and ``bytes``, and a materialized copy of those columns.

    Duplicates that overflow a shard have the text bits of their address salted with a hashed row
    id. The salted rows are materialized because row ids can change between evaluations.
    """
    packed = pack_input_columns(docs, address=address(), bytes=text_bytes())
    sizes = materialize(packed.select("address", "bytes"), "addresses")
    overflows = (F.sum("bytes") > max_bytes) & (count("*") > 1)
    hot_keys = (
        sizes.groupBy("address").agg(overflows.alias("overflows")).filter("overflows")
    )
    hot_keys = materialize(hot_keys.select("address"), "crowded-addresses")
    if hot_keys.isEmpty():
        return packed, sizes

    salt = shiftrightunsigned(xxhash64(monotonically_increasing_id()), 64 - _TEXT_BITS)
    duplicates = packed.join(hot_keys, "address", "semi")
    salted = duplicates.withColumn("address", col("address").bitwiseXOR(salt))
    salted = materialize(salted, "spread-repeats")

    def replace_skewed_rows(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "address", "anti").unionByName(
            salted.select(df.columns)
        )

    return replace_skewed_rows(packed), replace_skewed_rows(sizes)


def _split_buckets(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map slots to leaf buckets, i.e. buckets that do not split but whose parent does."""

    def should_split(size: Column, addresses_differ: Column) -> Column:
        return (size > max_bytes) & addresses_differ

    depth, prefix = col("depth"), col("prefix")
    buckets = (
        sizes.groupBy(_slot(bits))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("address").alias("low"),
            F.max("address").alias("high"),
        )
        .withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
        .groupBy(
            "depth", call_function("shiftright", "slot", bits - depth).alias("prefix")
        )
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    siblings = Window.partitionBy(depth, shiftright(prefix, 1))
    parent_splits = (depth == 0) | should_split(
        F.sum("bytes").over(siblings),
        F.min("low").over(siblings) < F.max("high").over(siblings),
    )
    is_shard = parent_splits & ~should_split(col("bytes"), col("low") < col("high"))
    slots_per_bucket = _pow2(bits - depth)
    bucket = struct(
        (_pow2(depth) + prefix).alias("shard"), depth, col("bytes").alias("shard_bytes")
    )
    slot = explode(
        sequence(prefix * slots_per_bucket, (prefix + 1) * slots_per_bucket - 1)
    )
    return (
        buckets.withColumn("is_shard", is_shard)
        .filter("is_shard")
        .select(slot.alias("slot"), bucket.alias("bucket"))
    )


def _join_directory_level(df: DataFrame, level: DirectoryLevel, how: str) -> DataFrame:
    with_slots = df.select("*", _slot(level.bits))
    return lookup_join(
        with_slots, level.slots, ["slot"], how=how, row_id="address"
    ).drop("slot")


def _max_slot_bytes(sizes: DataFrame, bits: int) -> int | None:
    slots = sizes.groupBy(_slot(bits)).agg(F.sum("bytes").alias("bytes"))
    return slots.agg(F.max("bytes")).first()[0]


def _slot(bits: int) -> Column:
    return shiftright("address", ADDRESS_BITS - bits).alias("slot")


def _pow2(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)


def hash_prefix_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and return the shard assignments read back from the files."""
    path = f"{new_scratch_folder(spark, 'shards').path}/documents"
    sharded_docs = write_shards(read_table(spark, data_dir, "documents"), path)
    return sharded_docs.select(
        "doc_id", "shard", "depth", text_bytes().alias("n_bytes"), "shard_bytes"
    )
