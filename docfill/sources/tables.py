"""Read tables by name using their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill import schemas
from docfill.operators.quantiles import KeyRange

TableTransform = Callable[[DataFrame], DataFrame]


class Source(ABC):
    """Interface to the three relational tables that the backfill jobs read."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the named table with the schema declared in ``docfill.schemas``."""

    def selection(
        self,
        name: str,
        id_range: KeyRange = KeyRange(),
        pick: TableTransform | None = None,
    ) -> DataFrame:
        """Read an id range, fetching only the rows and columns selected by ``pick``."""
        df = self.table(name).filter(id_range.contains("id"))
        return pick(df) if pick else df

    def highest_id(self, name: str) -> int | None:
        return self.table(name).agg(F.max("id")).first()[0]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    @property
    def accounts(self) -> DataFrame:
        return self.table(schemas.ACCOUNTS)

    @property
    def ledger(self) -> DataFrame:
        return self.table(schemas.LEDGER)

    @property
    def payments(self) -> DataFrame:
        return self.table(schemas.PAYMENTS)


@dataclass(frozen=True)
class TableFolder(Source):
    """A directory that stores each table as ``<name>.parquet``, either a file or a subdirectory.

    Besides the source tables, it can contain copies of the collections and the write logs.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.SCHEMAS[name]).parquet(self.path(name))

    @property
    def invoices(self) -> DataFrame:
        return self.table(schemas.INVOICES)

    @property
    def wallet_lookup(self) -> DataFrame:
        return self.table(schemas.WALLET_LOOKUP)

    @property
    def requests(self) -> DataFrame:
        return self.table(schemas.REQUESTS)

    @property
    def responses(self) -> DataFrame:
        return self.table(schemas.RESPONSES)
