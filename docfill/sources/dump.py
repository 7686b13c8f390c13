r"""Read and write table dumps in a lossless, splittable CSV dialect.

Files are comma-delimited UTF-8 with a header, and quotes are escaped by doubling. Null is ``\N``
and the empty string is ``""``. A backslash, line feed, carriage return, NUL or byte order mark in
a value is escaped as ``\\``, ``\n``, ``\r``, ``\0`` or ``\B``. Records therefore never span
lines, so unlike with multi-line CSV, a large file can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when
from pyspark.sql.types import StructType

from docfill.schemas import TEXT, schema_of

CORRUPT_RECORD_COLUMN = "misfit_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BACKSLASH = "\\"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0", "\ufeff": r"\B"}


def write_dump(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV dump to the directory ``path``, which must not exist yet."""
    df.select(*_map_text(df.schema, _escape)).write.options(**_CSV_OPTIONS).csv(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dump, adding each record's source path as the ``file`` column.

    ``misfit_record`` holds the raw text of malformed records (wrong field count or value type) and
    is null otherwise. Because of column pruning, Spark validates only the columns a query uses,
    so select all of them. A header that does not match ``schema`` raises an error.
    """
    records = (
        spark.read.schema(schema_of(*schema, **{CORRUPT_RECORD_COLUMN: TEXT}))
        .options(**_CSV_OPTIONS)
        .csv(
            path,
            enforceSchema=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
    )
    source_file = col("_metadata.file_path").alias("file")
    return records.select(
        *_map_text(schema, _unescape), CORRUPT_RECORD_COLUMN, source_file
    )


def _map_text(
    schema: StructType, transform: Callable[[Column], Column]
) -> list[Column]:
    return [
        transform(col(name)).alias(name) if schema[name].dataType == TEXT else col(name)
        for name in schema.names
    ]


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    """Unescape ``text``, first masking escaped backslashes with a sentinel no line can contain."""
    sentinel = _BACKSLASH + "\n"
    replacements = {
        _BACKSLASH * 2: sentinel,
        **{esc: char for char, esc in _ESCAPES.items()},
    }
    unescaped = text
    for old, new in {**replacements, sentinel: _BACKSLASH}.items():
        unescaped = replace(unescaped, lit(old), lit(new))
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)
