"""A directory of named collections and their shared quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docfill.schemas import REJECT_SCHEMA, SCHEMAS
from docfill.sinks.collection import Collection, ensure_collection
from docfill.sources.tables import TableFolder
from docfill.workspace import cached, new_run_folder

REJECT_KEY = ("form", "source_id")


class WriteReport(NamedTuple):
    """Document counts for a write to a collection."""

    documents: int
    created: int
    replaced: int
    failed: int
    stored_after: int | None


@dataclass(frozen=True)
class Store:
    """A set of collections, each stored in its own subdirectory of ``root``.

    If ``start_from`` is set, new collections are seeded from its table of the same name.
    """

    spark: SparkSession
    root: str
    start_from: TableFolder | None = None

    @classmethod
    def for_run(
        cls, spark: SparkSession, label: str, start_from: TableFolder | None = None
    ) -> Store:
        """Create an isolated store for a single run on the cluster's shared storage."""
        return cls(spark, new_run_folder(spark, label), start_from)

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    def collection(
        self, name: str, schema: StructType | None = None, **layout: Sequence[str]
    ) -> Collection:
        """Get or create the named collection. ``schema`` is optional for tables in ``SCHEMAS``."""
        is_declared = name in SCHEMAS
        seed_path = (
            self.start_from.path(name) if is_declared and self.start_from else None
        )
        schema = SCHEMAS[name] if schema is None else schema
        return ensure_collection(
            self.spark, self.path(name), schema, seed_path, **layout
        )

    def quarantine(self) -> Collection:
        """Return the rejected rows collection, keyed by source row so reruns add no duplicates."""
        return self.collection("rejects", REJECT_SCHEMA, key=REJECT_KEY)

    def write(self, name: str, documents: DataFrame) -> WriteReport:
        """Merge ``documents`` into the named collection and return the write counts."""
        collection = self.collection(name)
        count_before = collection.read().count()
        with cached(documents):
            num_written = documents.count()
            collection.merge(documents)
        count_after = collection.read().count()
        num_created = count_after - count_before
        return WriteReport(
            num_written, num_created, num_written - num_created, 0, count_after
        )
