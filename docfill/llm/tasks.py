"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import docfill
from docfill.llm.corpus import text_or_empty
from docfill.llm.ragged import lengths_to_offsets, runs
from docfill.workspace import new_scratch_folder

Model = TypeVar("Model")

# Intermediate arrays can use up to about 50 times as much memory as the slice itself.
SLICE_BYTES = 2 << 20

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make docfill importable on the executors by distributing a zip through the shared folder.

    Skipped if docfill was imported from an archive, since ``--py-files`` already distributed it.
    """
    context = spark.sparkContext
    root = Path(docfill.__file__).parent
    if context in _SHIPPED_CONTEXTS or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    folder = new_scratch_folder(spark, "package")
    zip_name = f"{Path(folder.path).name}.zip"
    folder.create_file(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{zip_name}")
    _SHIPPED_CONTEXTS.add(context)


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size to the executors. Workers cache it across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each within ``slice_bytes`` excluding its last text."""
    return runs(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )


def apply_text_udf(
    spark: SparkSession,
    model: Model,
    func: Callable[[Model, pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, treating null as empty."""
    broadcast_model = share(spark, model)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts, slice_bytes):
                yield func(broadcast_model.value, texts[text_slice].cast(pa.string()))

    return arrow_udf(process_batches, return_type)(text_or_empty())
