"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond one machine.

All bits for a key are in the same 64-bit word. Building the filter is therefore an aggregation,
and probing it is a single join on uniformly distributed word indices.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from docfill.schemas import LONG, schema_of

WORD_SCHEMA = schema_of(word_no=LONG, bits=LONG)

# Four keys per word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


class BloomFilter(NamedTuple):
    """A Bloom filter of ``word_count`` words. Only non-zero words are stored in ``words``."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the values in ``column``, sized at 16 bits per row."""
        word_count = max(math.ceil(df.count() / _KEYS_PER_WORD), 1)
        words = df.groupBy(_word_index(column, word_count)).agg(
            bit_or(_bit_mask(column)).alias("bits")
        )
        return cls(words, word_count)

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a membership flag, ``output_col``: false only if the value is definitely absent."""
        missing_bits = _bit_mask(column).bitwiseAND(
            bitwise_not(coalesce("bits", lit(0)))
        )
        return (
            df.select("*", _word_index(column, self.word_count))
            .join(self.words, "word_no", "left")
            .select(*df.columns, (missing_bits == 0).alias(output_col))
        )


def _word_index(column: str, word_count: int) -> Column:
    return pmod(xxhash64(column), lit(word_count)).alias("word_no")


def _bit_mask(column: str) -> Column:
    """Build the key's bit mask, deriving each bit position from six bits of a second hash."""
    hash_value = xxhash64(column, lit("bits"))
    bits = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), _extract_bit_position(hash_value, index)
        )
        for index in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _extract_bit_position(hash_value: Column, index: int) -> Column:
    return shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
