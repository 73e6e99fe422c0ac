"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nimbostar.session import is_local_mode
from nimbostar.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Zstandard halves the size of hex hashes, which Snappy cannot compress. Small row groups let many tasks read one file.
_DENSE = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


@cache
def _local_folder() -> str:
    """Create a temporary folder that is deleted on exit. Redo copies for recovery are stored next to their tables."""
    folder = tempfile.mkdtemp(prefix="nimbostar-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique folder path under ``parent`` (the shared folder by default) without creating it."""
    path = f"{parent or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    if (scratch_paths := _scoped_scratch_folders.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block if it succeeds.

    They are kept on failure, because a restart may need them to recover a partially written table.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
    for path in scratch_paths:
        file_system, jvm_path = hadoop_path(spark, path)
        file_system.delete(jvm_path, True)


def save(rows: DataFrame, path: str, dense: bool = False) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back. Set ``dense`` for stronger compression."""
    rows.write.mode("overwrite").options(**_DENSE if dense else {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, dense: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``save``, but also return aggregate metrics observed during the write, without an extra Spark job."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
        dense,
    )
    return saved, observation.get


def materialize(rows: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which truncates lineage and gives Spark size statistics."""
    return save(rows, new_scratch_path(rows.sparkSession, label), dense)
