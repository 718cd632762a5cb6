"""Scratch space in the shared folder that `spark.checkpoint.dir` names.

Intermediate results live there as Parquet, so they outlast any executor. They go into subfolders
that this module makes itself, and nothing but those is ever removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from casewire.workspace.folders import TemporaryFolder

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path accessible to all executors, without creating the folder.

    It is cleaned up when the enclosing `scratch_scope` ends, or otherwise on application exit.
    """
    return f"{_scoped_folder.get() or _application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit to limit storage use in long-running applications."""
    folder = TemporaryFolder(spark, _shared_folder(spark))
    token = _scoped_folder.set(folder.uri)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write `rows` to scratch space and return a DataFrame that reads the stored copy.

    Besides truncating the lineage, this mitigates skew on the other side of a join. Spark knows the
    actual size of a materialized side and broadcasts it if it is below the session's threshold.
    Otherwise Spark splits the skewed partitions, which it cannot do when joining to an
    unmaterialized aggregate.
    """
    path = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition`, or all rows if it is omitted."""
    stored = materialize(rows)
    return stored, (stored if condition is None else stored.where(condition)).count()


def _application_folder(spark: SparkSession) -> str:
    shared_root = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, shared_root).uri
    return _application_folders[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='casewire-')}")
    return sc.getCheckpointDir()
