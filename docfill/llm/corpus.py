"""Helpers for reading corpus tables and passing input columns through an operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from docfill.sources.tables import TableFolder

_INPUT_ROW_COLUMN = "input_row"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all its stored columns."""
    return spark.read.parquet(TableFolder(spark, folder).path(name))


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def in_fold(fold: int, fold_count: int) -> Column:
    """Check whether ``doc_id`` falls in ``fold`` by the CRC-32 of its string form; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % fold_count).eqNullSafe(
        fold
    )


def pack_input_columns(
    df: DataFrame, without: str | None = None, **columns: Column
) -> DataFrame:
    """Pack the columns of ``df`` into a struct to avoid name collisions, and add ``columns``."""
    row = struct("*").dropFields(without) if without else struct("*")
    return df.select(
        row.alias(_INPUT_ROW_COLUMN),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_input_columns` and append ``result_columns``.

    A result column replaces any input column of the same name.
    """
    input_columns = [
        name
        for name in df.schema[_INPUT_ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(_INPUT_ROW_COLUMN)[name].alias(name) for name in input_columns),
        *result_columns,
    )
