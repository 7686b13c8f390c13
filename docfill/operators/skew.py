"""Hot key detection and salting for skewed data.

Detection only affects how work is partitioned. It never changes the output rows, so an
estimate is sufficient.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docfill.session import shuffle_partitions

log = logging.getLogger(__name__)

MIN_ROWS_SETTING = "spark.docfill.hotKey.minRows"

_DEFAULT_MIN_ROWS = 5_000
_SAMPLED_ROWS_OF_SMALLEST_HOT_KEY = 50
_SALT_BUCKETS_PER_PARTITION = 8
_BINARY_COLLATION = "UTF8_BINARY"


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot value of ``keys``, indexed by its 64-bit hash."""

    keys: Sequence[str]
    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def total_pieces(self) -> int:
        return sum(self.pieces_by_hash.values())

    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.pieces_by_hash)

    def salt(
        self,
        skewed: DataFrame,
        replicated: DataFrame,
        salt_column: str,
        hash_columns: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt_column`` to both sides of a join, for use as an extra join key.

        Each ``skewed`` row is assigned to one of its key's salt buckets by hashing ``hash_columns``.
        Each ``replicated`` row is copied to all of them. A key that is not hot has a single bucket.
        """
        counts = self.pieces_by_hash
        buckets_by_hash = map_from_arrays(
            bigint_array(counts), bigint_array(counts.values())
        )
        num_buckets = when(
            self.is_hot(), buckets_by_hash[xxhash64(*self.keys)]
        ).otherwise(1)
        all_salts = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
        row_salt = pmod(xxhash64(*hash_columns), num_buckets)
        return skewed.withColumn(salt_column, row_salt), replicated.withColumn(
            salt_column, all_salts
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of ``keys`` that would fill more than half of an average shuffle partition.

    Keys with fewer rows than ``spark.docfill.hotKey.minRows`` are never hot. This scans the key
    columns once, shuffles the hashes of a sample, and collects two counts per partition, which
    is the upper bound on the number of hot keys.
    """
    if any(
        getattr(df.schema[key].dataType, "collation", _BINARY_COLLATION)
        != _BINARY_COLLATION
        for key in keys
    ):
        # Strings that are equal under a collation can hash differently, so salting them is unsafe.
        return HotKeys(keys)
    spark = df.sparkSession
    min_rows = max(int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))), 1)
    fraction = min(1.0, _SAMPLED_ROWS_OF_SMALLEST_HOT_KEY / min_rows)
    num_partitions = shuffle_partitions(spark)
    top_counts = (
        df.sample(fraction=fraction, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    # All counts refer to the sample. The rollup's grand total, keyed by None, is the sample size.
    counts = dict(top_counts)
    rows_per_partition = max(counts.pop(None, 0) / num_partitions, min_rows * fraction)
    buckets_by_hash = {
        key_hash: math.ceil(_SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in counts.items()
        if count > rows_per_partition / 2
    }
    if buckets_by_hash:
        log.info("splitting %d hot values of %s", len(buckets_by_hash), ", ".join(keys))
    return HotKeys(keys, buckets_by_hash)


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal without making a JVM call per element."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )
