"""Convert rows to documents, and upsert, merge or join documents by id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json, when
from pyspark.sql.types import StructType

from docfill.functions.predicates import has_text
from docfill.operators.groups import latest_per_key
from docfill.schemas import json_key

DOC_ID = ("doc_id",)


def project_fields(
    df: DataFrame, mapping: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Project ``df`` onto ``schema`` using a ``mapping`` of target fields to source columns.

    Unmapped fields are null.
    """
    return df.select(
        *(
            (col(mapping[field.name]) if field.name in mapping else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set each column in ``values`` to its literal value."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def fill_missing_ids(df: DataFrame, key: str, source: str, row_id: str) -> DataFrame:
    """Set ``doc_id`` to ``key``, falling back to ``auto:<source>:<row_id>`` if null or empty.

    The fallback id is deterministic, so reruns do not create duplicates.
    """
    fallback_id = concat(lit(f"auto:{source}:"), col(row_id).cast("string"))
    return df.withColumn("doc_id", when(has_text(key), col(key)).otherwise(fallback_id))


def to_json_documents(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize ``fields`` to a one-line JSON ``body`` with sorted camelCase keys and no nulls."""
    json_fields = [
        col(name).alias(json_key(name)) for name in sorted(fields, key=json_key)
    ]
    return df.withColumn(
        "body", to_json(struct(*json_fields), {"ignoreNullFields": "true"})
    )


def to_write_requests(
    df: DataFrame, index: str, id_column: str = "doc_id"
) -> DataFrame:
    """Build one write request (``index_name``, ``doc_id``, ``body``) per document."""
    fields = [name for name in df.columns if name != id_column]
    return to_json_documents(df, fields).select(
        lit(index).alias("index_name"),
        col(id_column).cast("string").alias("doc_id"),
        "body",
    )


def upsert_by_id(
    target: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str] = (),
    key: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by ``key``.

    Matched documents are fully overwritten: rewriting a cost resets its status and its
    application, which makes an invoiced cost invoiceable again. No documents are deleted.

    ``updates`` must have one row per id, unless ``order_by`` is given to select the latest.
    """
    if order_by:
        updates = latest_per_key(updates, key, order_by)
    unchanged = target.join(updates.select(*key), list(key), "anti")
    return updates.select(*target.columns).unionByName(unchanged)


def merge_feeds(feeds: Sequence[DataFrame], order_by: Sequence[str] = ()) -> DataFrame:
    """Merge ``feeds`` by document id in one shuffle. Later feeds take precedence.

    Each feed must have one row per id, unless ``order_by`` is given to select the latest.
    """
    indexed_feeds = [
        feed.withColumn("_feed_no", lit(index)) for index, feed in enumerate(feeds)
    ]
    return latest_per_key(
        union_all(indexed_feeds), DOC_ID, ["_feed_no", *order_by]
    ).drop("_feed_no")


def join_documents(
    how: str, key: Sequence[str] = DOC_ID, **sides: DataFrame
) -> DataFrame:
    """Join two sets of documents by id, nesting each side's fields in a struct column.

    Each struct is named after its keyword argument and is null where that side has no match.
    """
    left, right = (
        side.select(
            *key, struct(*(c for c in side.columns if c not in key)).alias(name)
        )
        for name, side in sides.items()
    )
    return left.join(right, list(key), how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
