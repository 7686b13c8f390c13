"""Strict, type-aware parsing of JSON objects inside the JVM.

``from_json`` has two limitations: it does not distinguish ``"5"`` from ``5``, and it ignores
trailing content after the first value. Prefixing every JSON string with a tag before parsing
fixes both. A value's first character then identifies its type, and an untagged sentinel, which
the input cannot forge, confirms that the parser consumed the entire input.

Only top-level keys are read. Keys are case-sensitive, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType

from docfill.operators.rows import compute_once
from docfill.schemas import TEXT, schema_of

_TAG = " "
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    # Raise the parser limits so that valid JSON is not rejected for its size.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_TYPE_BY_FIRST_CHARACTER = {
    _TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def read_json_fields(
    df: DataFrame, column: str, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Parse the string and integer fields in ``field_types`` from the JSON in ``column``.

    Adds three columns. ``is_object``: the input is one complete, strictly valid JSON object.
    ``fields``: a struct of the values, null where a field is missing, null or of the wrong type.
    ``is_mistyped``: at least one field has the wrong type or is an out-of-range integer.
    """
    members_schema = schema_of(**{_TAG + key: TEXT for key in field_types}, end=TEXT)
    raw_values = {key: col("_members")[_TAG + key] for key in field_types}
    values = {
        key: _decode_value(raw_values[key], data_type)
        for key, data_type in field_types.items()
    }
    is_mistyped = lit(False)
    for key in field_types:
        is_mistyped |= raw_values[key].isNotNull() & values[key].isNull()
    return _with_members(df, column, members_schema).select(
        *df.columns,
        col("_members").isNotNull().alias("is_object"),
        struct(*(value.alias(key) for key, value in values.items())).alias("fields"),
        is_mistyped.alias("is_mistyped"),
    )


def explode_json_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each valid JSON object into one row per key, with ``field_name`` and ``json_type``."""
    keys = map_keys("_members")
    # The parser leaves duplicate keys in the map, so in that rare case keep the last occurrence.
    deduplicated_entries = F.filter(
        map_entries("_members"),
        lambda entry, index: array_position(reverse(keys), entry.key)
        == size(keys) - index,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    entries = when(has_duplicates, deduplicated_entries).otherwise(
        map_entries("_members")
    )
    return (
        _with_members(df, column, MapType(TEXT, TEXT))
        .select(*df.columns, inline(entries).alias("_key", "_value"))
        .select(
            *df.columns,
            _strip_tag(col("_key")).alias("field_name"),
            _json_type(col("_value")).alias("json_type"),
        )
    )


def _with_members(df: DataFrame, column: str, members_schema: DataType) -> DataFrame:
    """Add ``_members``: the raw values by tagged key, or null if the input is not a JSON object."""
    text = col(column)
    # Without escapes every quote delimits a string, and a space after a closing quote is harmless.
    tagged = when(
        text.contains("\\"), regexp_replace(text, _STRING_TOKEN, f'"{_TAG}$1')
    )
    tagged = tagged.otherwise(replace(text, lit('"'), lit(f'"{_TAG}')))
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":"end"}]}'))
    parsed = from_json(
        wrapped,
        schema_of(items=ArrayType(members_schema), broken=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    items = col("_parsed.items")
    is_complete = isnull("_parsed.broken") & get(items, 1)["end"].isNotNull()
    return compute_once(df, _parsed=parsed).select(
        *df.columns, when(is_complete, get(items, 0)).alias("_members")
    )


def _decode_value(raw: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return when(raw.startswith(_TAG), _strip_tag(raw))
    if isinstance(data_type, IntegralType):
        return when(~raw.startswith(_TAG), raw.try_cast(data_type))
    raise TypeError(f"cannot read a JSON value as {data_type.simpleString()}")


def _strip_tag(raw: Column) -> Column:
    return substr(raw, lit(len(_TAG) + 1))


def _json_type(raw: Column) -> Column:
    json_type = when(raw.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(raw.startswith(first_char), type_name)
    return json_type.otherwise("number")
