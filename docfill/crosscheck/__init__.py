"""Reference SQL for cross-checking query results against DuckDB.

Each query's SQL is in a ``.sql`` file next to its code. The statements expect each table to be
registered as a view of the same name, and may reference the common CTEs in this package. Prefix a
source table or CTE with ``changed_`` to read it with the change logs applied.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from docfill.schemas import SCHEMAS, SOURCE_TABLES, change_log_name

_COMMON_CTES = (
    "parsed_amounts",
    "parsed_times",
    "postings",
    "payment_rows",
    "topup_candidates",
    "topup_documents",
    "loose_topups",
    "fee_documents",
    "fresh_documents",
    "lookup_documents",
    "rejected_rows",
    "unique_requests",
    "json_objects",
    "json_members",
)


def load_sql(name: str, package: str = "docfill") -> str:
    """Load ``<name>.sql`` from ``package`` and prepend the common CTEs it depends on."""
    return with_common_ctes(_read_sql_file(package, name))


def with_common_ctes(statement: str) -> str:
    """Prepend the definitions of the common CTEs that ``statement`` depends on."""
    ctes: dict[str, str] = {}
    for name, definition in reversed(_load_cte_definitions().items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes.values())):
            ctes[name] = definition
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{sql}\n)" for name, sql in reversed(ctes.items())
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"


@cache
def _load_cte_definitions() -> dict[str, str]:
    """Return all CTE definitions by name, in dependency order."""
    ctes = {name: _read_sql_file(__name__, name) for name in _COMMON_CTES}
    for table in SOURCE_TABLES:
        log = change_log_name(table)
        columns = ", ".join(SCHEMAS[table].names)
        latest = f"FROM {log} QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1"
        ctes[f"changed_{table}"] = (
            f"FROM {table} ANTI JOIN {log} USING (id)\n"
            f"UNION ALL SELECT {columns} FROM ({latest}) WHERE action <> 'delete'"
        )
    table_ref_pattern = re.compile(
        rf"\b(FROM|JOIN) ({'|'.join(SOURCE_TABLES + _COMMON_CTES)})\b"
    )
    for name in _COMMON_CTES:
        ctes[f"changed_{name}"] = table_ref_pattern.sub(r"\1 changed_\2", ctes[name])
    return ctes


def _read_sql_file(package: str, name: str) -> str:
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
