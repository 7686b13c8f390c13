"""Source table snapshots built by applying change data capture (CDC) logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docfill.operators.groups import latest_per_key
from docfill.operators.quantiles import KeyRange
from docfill.schemas import change_log_name
from docfill.sources.tables import Source, TableFolder


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per id to ``df``, as either a delete or a full-row upsert."""
    upserts = latest_per_key(changes, ["id"], ["change_id"]).filter(
        col("action") != "delete"
    )
    return df.join(changes.select("id").distinct(), "id", "anti").unionByName(
        upserts[df.columns]
    )


@dataclass(frozen=True)
class SourceSnapshot(Source):
    """A snapshot of the source as of change id ``upto`` (inclusive), by default the latest."""

    tables: TableFolder
    upto: int | None = None

    def table(self, name: str) -> DataFrame:
        change_log = self.tables.table(change_log_name(name))
        committed_changes = change_log.filter(
            KeyRange(upto=self.upto).contains("change_id")
        )
        return apply_changes(self.tables.table(name), committed_changes)
