"""A versioned document collection, keyed by id and stored as Parquet on shared storage.

Each write creates a folder under ``data/`` and then commits a manifest to ``versions/`` that lists
the collection's folders. A write that fails or loses executors is never committed, so writes are
atomic for readers. Existing files are never overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from docfill.files import ConcurrentWriteError, Folder, Journal
from docfill.functions.predicates import holds
from docfill.operators.documents import DOC_ID, upsert_by_id
from docfill.operators.groups import latest_per_key
from docfill.operators.joins import estimated_size, lookup_join, within_broadcast_limit
from docfill.operators.key_ranges import build_key_filter
from docfill.schemas import LONG, TEXT, schema_of

log = logging.getLogger(__name__)

DELETED = "_deleted"

# Optional lineage columns stored with a document: the id of the source row it was loaded from, or
# the sequence number of the live service write that produced it.
ORIGIN_COLUMNS = ("source_id", "request_id")

# Folders use Hive-style partition names, so a multi-folder scan can identify each row's write.
_WRITE = "_write"

Progress = Mapping[str, Any] | None


class Collection:
    """Documents with ``schema`` stored under ``path``, unique by the non-null ``key`` columns.

    An instance is pinned to the version it last loaded or wrote. If another run has committed
    since, a write that could overwrite that run's changes raises ``ConcurrentWriteError``.

    Args:
        newest_by: ordering columns that determine the latest change per id, so changes can be
            applied out of order. If omitted, the last write wins.
        partition_by: columns to partition the files by.
        check_every: number of incremental writes after which they are compacted into one folder,
            to limit file listing on read. They are merged into the base only once larger than it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = DOC_ID,
        *,
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        check_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = [*key]
        self.newest_by = [*newest_by]
        self.partition_by = [*partition_by]
        lineage_types = {
            name: LONG for name in ORIGIN_COLUMNS if name not in schema.names
        }
        self._fields = [*schema.names, *lineage_types]
        self._file_schema = schema_of(
            *schema, **lineage_types, **{DELETED: BooleanType()}
        )
        self._check_every = check_every
        self._versions = Journal(spark, f"{self.path}/versions")
        if self.exists and self._head["layout"] != self._layout:
            raise ValueError(
                f"{self.path} is laid out differently: {self._head['layout']}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Collection:
        """Open the existing collection at ``path`` with the layout it was created with."""
        head = Journal(spark, f"{path}/versions").current
        if head is None:
            raise FileNotFoundError(f"there is no collection under {path}")
        layout = dict(head["layout"])
        return cls(spark, path, StructType.fromDDL(layout.pop("schema")), **layout)

    @property
    def exists(self) -> bool:
        return self._versions.current is not None

    @property
    def version(self) -> int:
        """The version number, which starts at 1 on creation and increments with each write."""
        return self._versions.length

    @property
    def progress(self) -> dict[str, Any]:
        """Checkpoint metadata committed with writes, such as the last loaded id."""
        return dict(self._head["progress"])

    def create_if_absent(self, start_from: str | None = None) -> Collection:
        """Create the collection if absent, optionally seeded from the Parquet table ``start_from``.

        The seed table is not copied or modified; it is read in place until the first rewrite.
        """
        if not self.exists:
            seed_path = start_from and Folder(self.spark, start_from).path
            try:
                self._versions.append(
                    {
                        "layout": self._layout,
                        "base": seed_path,
                        "changes": [],
                        "progress": {},
                    }
                )
            except ConcurrentWriteError:
                self._versions.reload()
        return self

    def read(
        self,
        version: int | None = None,
        ids: DataFrame | None = None,
        *,
        origins: bool = False,
    ) -> DataFrame:
        """Read one document per id, from the current version or as of an earlier ``version``.

        ``ids`` filters by the full key or its leading columns. For a large collection, only the key
        ranges around those ids are scanned, and if there are few ids, no other rows are shuffled.
        """
        manifest = self._head if version is None else self._versions.entry(version)
        df = self._resolve(
            manifest, ids if manifest["base"] or manifest["changes"] else None
        )
        return df.filter(~holds(col(DELETED)))[
            self._fields if origins else self.schema.names
        ]

    def read_including(self, ids: DataFrame, *, origins: bool = False) -> DataFrame:
        """Read a superset of the documents matching ``ids``, for callers that join on the key.

        Filtering shuffles ``ids``, so a collection smaller than ``ids`` is read in full.
        """
        return self.read(
            ids=None if self.is_smaller_than(ids) else ids, origins=origins
        )

    def is_smaller_than(self, df: DataFrame) -> bool:
        """Return whether this version has fewer bytes than ``df``, which should be file-backed."""
        return self._size(self._head["base"], *self._head["changes"]) < estimated_size(
            df
        )

    def stored_rows(self) -> int:
        """Count the rows in this version's files, including superseded and deleted rows."""
        folders = self.folders()
        reader = self.spark.read.schema(self._file_schema)
        return (
            reader.parquet(*folders, recursiveFileLookup=True).count() if folders else 0
        )

    def with_origins(self, documents: DataFrame) -> DataFrame:
        """Select the schema and lineage columns, filling missing lineage columns with null."""
        missing = {
            n: lit(None).cast(LONG)
            for n in ORIGIN_COLUMNS
            if n not in documents.columns
        }
        return documents.withColumns(missing)[self._fields]

    def merge(self, documents: DataFrame) -> None:
        """Upsert a large batch of documents, unique by id, by rewriting the collection once."""
        if self.newest_by:
            self.upsert(documents)
            self.compact()
        else:
            stored = self.read(origins=True)
            self.rewrite(
                upsert_by_id(stored, self.with_origins(documents), key=self.key)
            )

    def upsert(self, documents: DataFrame) -> None:
        """Upsert a small batch of documents, unique by id, without reading the stored ones.

        Safe for concurrent writers.
        """
        self._add_changes(
            as_changes(self.with_origins(documents)), None, exclusive=False
        )

    def delete(self, ids: DataFrame) -> None:
        """Delete the documents with these ids, if they exist."""
        self.apply(ids.select(*self.key, *self.newest_by, lit(True).alias(DELETED)))

    def apply(self, changes: DataFrame, progress: Progress = None) -> None:
        """Apply one change per id: an upsert, or a delete where ``_deleted`` is true.

        Cost scales with the size of the changes, not the collection. ``progress`` is committed
        atomically with them. Safe for concurrent writers when ``newest_by`` is set.
        """
        selected = changes.select(
            *(c for c in self._file_schema.names if c in changes.columns)
        )
        self._add_changes(selected, progress, exclusive=not self.newest_by)

    def update(
        self, changes_fn: Callable[[], DataFrame], progress: Progress = None
    ) -> DataFrame:
        """Apply and return the changes that ``changes_fn`` computes from the stored documents.

        On a write conflict, recompute them against the latest version and retry.
        """
        while True:
            self._versions.reload()
            changes = changes_fn()
            with suppress(ConcurrentWriteError):
                self.apply(changes, progress)
                return changes

    def rewrite(self, documents: DataFrame, progress: Progress = None) -> DataFrame:
        """Replace the contents with ``documents``, which may be derived from the current version.

        Returns the documents read back from storage. Extra columns, such as a job's per-document
        outcome, are also written and returned, but are not part of the collection's schema.
        """
        folder = self._write(documents, required=self.schema.names)
        self._publish(
            lambda head: {"base": folder, "changes": []}, progress, exclusive=True
        )
        written = self.spark.read.schema(documents.schema).parquet(self._locate(folder))
        return written.select(*documents.columns)

    def rebuild(
        self, documents_fn: Callable[[], DataFrame], progress: Progress = None
    ) -> DataFrame:
        """Call :meth:`rewrite` with the result of ``documents_fn``, recomputing it on conflict."""
        while True:
            self._versions.reload()
            documents = documents_fn()
            with suppress(ConcurrentWriteError):
                return self.rewrite(documents, progress)

    def compact(self) -> None:
        """Compact incremental writes into one base table sorted by key, so reads are a plain scan.

        Other loads can append changes concurrently. Tombstones are retained when ``newest_by`` is
        set, because they must still override older, late-arriving changes.
        """
        df = self._resolve(self._head) if self.newest_by else self.read(origins=True)
        self._fold(df, into_base=True)

    def folders(self) -> list[str]:
        """Return this version's folders. Others under ``data/`` are used only by older versions."""
        referenced = (self._head["base"], *self._head["changes"])
        return [self._locate(folder) for folder in referenced if folder]

    @property
    def _head(self) -> dict:
        if self._versions.current is None:
            raise FileNotFoundError(f"there is no collection under {self.path}")
        return self._versions.current

    @property
    def _layout(self) -> dict:
        return {
            "schema": self.schema.simpleString(),
            "key": self.key,
            "newest_by": self.newest_by,
            "partition_by": self.partition_by,
        }

    def _resolve(self, manifest: dict, ids: DataFrame | None = None) -> DataFrame:
        """Merge the base and changes into the latest row per id, including tombstones."""
        get_key_filter = cache(lambda: build_key_filter(ids, self.key[0]))

        def filter_by_ids(df: DataFrame) -> DataFrame:
            if ids is None:
                return df
            if not within_broadcast_limit(df):
                df = df.filter(get_key_filter())
            join_keys = [name for name in self.key if name in ids.columns]
            if join_keys == self.key:
                return df.join(ids, join_keys, "semi")
            return lookup_join(df, ids, join_keys, how="semi", row_id=self.key[-1])

        base = filter_by_ids(self._scan_base(manifest["base"]))
        if not manifest["changes"]:
            return base
        changes = filter_by_ids(self._scan_changes(manifest["changes"]))
        latest = changes
        if self.newest_by:
            matched_base = base.join(changes, self.key, "semi")
            latest = changes.unionByName(matched_base, allowMissingColumns=True)
        if len(manifest["changes"]) > 1 or (self.newest_by and manifest["base"]):
            latest = latest_per_key(latest, self.key, [*self.newest_by, _WRITE])
        return base.join(changes, self.key, "anti").unionByName(latest.drop(_WRITE))

    def _scan_base(self, folder: str | None) -> DataFrame:
        if folder is None:
            nulls = (
                f"NULL::{f.dataType.simpleString()} AS `{f.name}`"
                for f in self._file_schema
            )
            return self.spark.range(0).selectExpr(*nulls).limit(0)
        return self.spark.read.schema(self._file_schema).parquet(self._locate(folder))

    def _scan_changes(self, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema_of(*self._file_schema, **{_WRITE: TEXT}))
            .option("basePath", f"{self.path}/data")
            .parquet(*map(self._locate, folders))
        )

    def _add_changes(
        self, changes: DataFrame, progress: Progress, *, exclusive: bool
    ) -> None:
        if not exclusive:
            self._versions.reload()
        sorted_changes = changes.sortWithinPartitions(*self.partition_by, *self.key)
        folder = self._write(sorted_changes, required=[*self.key, DELETED])
        self._publish(
            lambda head: {"changes": [*head["changes"], folder]},
            progress,
            exclusive=exclusive,
        )
        base = self._head["base"]
        deltas = self._head["changes"]
        if len(deltas) < self._check_every:
            return
        with suppress(ConcurrentWriteError):
            if self._size(*deltas) > self._size(base):
                self.compact()
            else:
                self._fold(
                    self._resolve({"base": None, "changes": deltas}), into_base=False
                )

    def _fold(self, df: DataFrame, *, into_base: bool) -> None:
        """Replace the current changes with the compacted ``df``, preserving concurrent appends."""
        snapshot = self._head
        sorted_df = df.orderBy(*self.partition_by, *self.key)
        folder = self._write(
            sorted_df, required=self.schema.names, oldest=not into_base
        )

        def replace_compacted(head: dict) -> dict:
            appended = [
                change
                for change in head["changes"]
                if change not in snapshot["changes"]
            ]
            if head["base"] == snapshot["base"] and into_base:
                return {"base": folder, "changes": appended}
            if head["changes"] == [*snapshot["changes"], *appended] and not into_base:
                return {"changes": [folder, *appended]}
            raise ConcurrentWriteError(f"{self.path} was rewritten by another run")

        self._publish(replace_compacted, None, exclusive=False)

    def _write(
        self, df: DataFrame, required: Sequence[str], *, oldest: bool = False
    ) -> str:
        dtypes = dict(df.dtypes)
        for field in self._file_schema:
            expected = field.dataType.simpleString()
            if (field.name in dtypes or field.name in required) and dtypes.get(
                field.name
            ) != expected:
                raise TypeError(
                    f"{self.path} needs a column {field.name} of type {expected}"
                )
        folder = (
            f"data/{_WRITE}={0 if oldest else self.version + 1:012d}-{uuid.uuid4().hex}"
        )
        df.write.partitionBy(self.partition_by).parquet(self._locate(folder))
        return folder

    def _locate(self, folder: str) -> str:
        """Resolve a folder path. Managed paths are relative so a collection can be moved or copied."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _size(self, *folders: str | None) -> int:
        return sum(
            Folder(self.spark, self._locate(folder)).size()
            for folder in folders
            if folder
        )

    def _publish(
        self, update_fn: Callable[[dict], dict], progress: Progress, *, exclusive: bool
    ) -> None:
        """Commit a version. On conflict, raise if ``exclusive``, else reapply ``update_fn``."""
        while True:
            manifest = {**self._head, **update_fn(self._head)}
            manifest["progress"] = {**self.progress, **(progress or {})}
            try:
                self._versions.append(manifest)
            except ConcurrentWriteError:
                if exclusive:
                    raise
                self._versions.reload()
            else:
                log.info("published version %d of %s", self.version, self.path)
                return


def ensure_collection(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start_from: str | None = None,
    **layout: Sequence[str],
) -> Collection:
    """Return the collection at ``path``, creating it if it does not exist."""
    return Collection(spark, path, schema, **layout).create_if_absent(start_from)


def as_changes(documents: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Build changes for :meth:`Collection.apply` that upsert ``documents`` and delete ``removed``.

    The two inputs must have disjoint ids.
    """
    upserts = documents.withColumn(DELETED, lit(False))
    if removed is None:
        return upserts
    return upserts.unionByName(
        removed.withColumn(DELETED, lit(True)), allowMissingColumns=True
    )
