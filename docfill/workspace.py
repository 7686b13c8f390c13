"""Working directories and intermediate results on storage shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from docfill.files import Folder
from docfill.session import session_defaults

log = logging.getLogger(__name__)

# Let AQE coalesce cached results. Otherwise every shuffle partition is written as its own file.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("step", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. A cluster does not,
    because its executors could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docfill-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the shared directory."""
    path = f"{shared_folder(spark)}/docfill/{label}-{uuid.uuid4().hex}"
    log.info("this run writes to %s", path)
    return path


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch directory on shared storage that is deleted when Spark exits."""
    return _scratch_root(spark).new_scratch(label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch directory on shared storage and read it back.

    The result survives executor loss, has no lineage and gives the optimizer accurate size stats.
    """
    spark = df.sparkSession
    scope = _SCRATCH_SCOPE.get()
    root = _scratch_root(spark)
    folder = (
        scope.enter_context(root.short_lived(label))
        if scope
        else root.new_scratch(label)
    )
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block when the block ends instead of when Spark exits."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions within the block. Lost partitions are recomputed."""
    with session_defaults(df.sparkSession, _ADAPTIVE_CACHE):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _scratch_root(spark: SparkSession) -> Folder:
    return Folder(spark, f"{shared_folder(spark)}/docfill-scratch")
