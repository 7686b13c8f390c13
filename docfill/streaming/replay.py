"""Replay stored tables through a streaming job to seed it with historical data or to test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from docfill.schemas import SCHEMAS
from docfill.sources.tables import TableFolder
from docfill.streaming.runner import FILES_PER_BATCH
from docfill.workspace import new_scratch_folder

_POLL_SECONDS = 0.05


def replay(
    tables: TableFolder,
    table_names: Sequence[str],
    job: Callable[..., StreamingQuery],
    *job_args: object,
    min_batches: int = 3,
) -> None:
    """Run ``job`` until all rows are processed, passing one stream per table, then ``job_args``.

    The job is stopped after its first micro-batch and restarted from its checkpoint for the rest.
    """
    streams = [_create_replay_stream(tables, name, min_batches) for name in table_names]

    # The long trigger interval makes the query run a single micro-batch and then idle.
    first_query = job(*streams, *job_args, every="365 days")
    while first_query.lastProgress is None and not first_query.awaitTermination(
        _POLL_SECONDS
    ):
        continue
    first_query.stop()

    job(*streams, *job_args).awaitTermination()


def _create_replay_stream(
    tables: TableFolder, name: str, min_batches: int
) -> DataFrame:
    """Stream a table from its existing location, including any partition directories.

    Micro-batches consist of whole files, so a table with fewer than ``min_batches`` files is first
    copied to a hash-partitioned scratch directory.
    """
    spark, df = tables.spark, tables.table(name)
    path = tables.path(name)
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        path = f"{new_scratch_folder(spark, 'replay').path}/rows"
        partition_id = pmod(xxhash64(lit(name), df.columns[0]), lit(min_batches))
        df.withColumn("part", partition_id).write.partitionBy("part").parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = min(max(num_files // min_batches, 1), FILES_PER_BATCH)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*SCHEMAS[name].names)
