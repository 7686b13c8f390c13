"""Parse the settings file that defines a job, its source and target. See the README for keys."""

from __future__ import annotations

import configparser
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from docfill.files import Folder
from docfill.rules import PAGE_SIZE, SOURCE_ZONE
from docfill.sinks.bulk_client import BulkClient
from docfill.sinks.search_cluster import BATCH_BYTES, SearchCluster
from docfill.sinks.store import Store
from docfill.sources.jdbc import Database
from docfill.sources.tables import Source, TableFolder

_DEFAULTS = {
    "zone": SOURCE_ZONE,
    "source.text": "exact",
    "source.chunk_rows": str(PAGE_SIZE),
    "source.connections": "8",
    "store.start_from": "",
    "search.hosts": "",
    "search.user": "",
    "search.password": "",
    "search.connections": "8",
    "search.batch_size": str(PAGE_SIZE),
    "search.batch_bytes": str(BATCH_BYTES),
}
_REQUIRED = ("table", "source", "store")
_JDBC_PREFIX = "jdbc."


class SettingsError(ValueError):
    """Raised when a settings file has a missing key, an unknown key or an invalid value."""


@dataclass(frozen=True)
class Settings:
    """Validated settings used to build a run's source and sinks."""

    spark: SparkSession
    values: Mapping[str, str] = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Settings:
        """Read and validate ``key=value`` lines from a file accessible to Spark."""
        folder, filename = posixpath.split(str(path))
        parser = configparser.RawConfigParser(delimiters="=")
        parser.optionxform = str
        parser.read_string(
            "[settings]\n" + Folder(spark, folder or ".").read_text(filename)
        )
        values = {**_DEFAULTS, **parser["settings"]}
        missing = [key for key in _REQUIRED if not values.get(key)]
        known = {*_DEFAULTS, *_REQUIRED}
        unknown = [
            key
            for key in values
            if key not in known and not key.startswith(_JDBC_PREFIX)
        ]
        if missing or unknown:
            raise SettingsError(
                f"{path}: missing keys {missing}, unknown keys {unknown}"
            )
        if values["source.text"] not in ("exact", "loose"):
            raise SettingsError(f"{path}: source.text must be exact or loose")
        return cls(spark, values)

    @property
    def job(self) -> str:
        return self.values["table"]

    @property
    def zone(self) -> str:
        return self.values["zone"]

    @property
    def loose_text(self) -> bool:
        return self.values["source.text"] == "loose"

    def source(self) -> Source:
        """Return a ``Database`` if ``source`` is a JDBC URL, otherwise a ``TableFolder``."""
        location = self.values["source"]
        if not location.startswith("jdbc:"):
            return TableFolder(self.spark, location)
        options = {
            key.removeprefix(_JDBC_PREFIX): value
            for key, value in self.values.items()
            if key.startswith(_JDBC_PREFIX)
        }
        return Database(
            self.spark,
            location,
            options,
            rows_per_part=int(self.values["source.chunk_rows"]),
            max_connections=int(self.values["source.connections"]),
        )

    def store(self) -> Store:
        seed_path = self.values["store.start_from"]
        start_from = TableFolder(self.spark, seed_path) if seed_path else None
        return Store(self.spark, self.values["store"], start_from)

    def search_cluster(self) -> SearchCluster | None:
        """Return the search cluster to write documents to instead of the store, if configured."""
        hosts = [
            host.strip()
            for host in self.values["search.hosts"].split(",")
            if host.strip()
        ]
        if not hosts:
            return None
        client = BulkClient(
            [host if "://" in host else f"http://{host}" for host in hosts],
            user=self.values["search.user"] or None,
            password=self.values["search.password"],
        )
        return SearchCluster(
            client,
            self.store(),
            max_connections=int(self.values["search.connections"]),
            batch_size=int(self.values["search.batch_size"]),
            batch_bytes=int(self.values["search.batch_bytes"]),
        )
