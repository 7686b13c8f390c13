"""Helpers for building small test tables and comparing results as multisets of rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docfill.operators.skew import MIN_ROWS_SETTING
from docfill.rules import FIRST_TOPUP_LABEL
from docfill.schemas import PAYMENTS, SCHEMAS

TIME = "2023-03-07 10:00:00"
MILLIS = 1_678_154_400_000

# Exercise large-table code paths on small data: disable broadcast joins and lower the skew threshold.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_ROWS_SETTING: "5",
}


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_posting(
    id, pay_no, wallet="W1", amount="100", time=TIME, status=2, label=FIRST_TOPUP_LABEL
):
    """Build a ledger row, defaulting to a paid first top-up."""
    return id, pay_no, wallet, amount, time, status, 1, label, None


def refund(id, pay_no, state=2, amount="100", time=TIME):
    return id, pay_no, "W1", amount, time, 2, 4, "refund", state


def fee(id, trade_no, amount="100", time=TIME, user=1, business=4, status=2):
    """Build a payment row, defaulting to a paid service fee."""
    return id, user, trade_no, amount, time, business, status


def make_cost(doc_id, amount=100, status=0, form=PAYMENTS, application=None, user="1"):
    """Build a stored cost document whose defaults correspond to a default ``fee`` row."""
    return doc_id, application, user, amount, 1, MILLIS, doc_id, status, form, "1"


def make_change(change_id, action, row):
    """Build a change log record for the source table of ``row``."""
    return change_id, action, *row, None


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    struct = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(struct, rows), struct)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return Counter(result)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {[*extra][:3]}, missing {[*missing][:3]}"


def mutate_texts(
    texts: Iterable[str], alphabet: str, rng: random.Random, count: int
) -> Iterator[str]:
    """Yield samples of ``texts`` with up to two random character insertions, substitutions or deletions."""
    originals = list(texts)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            df.select(spark_partition_id()).toArrow()[0].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator counting ``id`` values read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(lambda row_id: rows_read.add(1) or row_id, "bigint")
    return df.withColumn("id", counting_udf("id")), rows_read


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
