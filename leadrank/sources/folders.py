"""Shared file system utilities for scratch space, folder sizes and committed tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from leadrank.session import is_local, overridden

SCRATCH_SETTING = "spark.checkpoint.dir"
_SHORT_LIVED_SETTING = "leadrank.scratch.shortLived"

Stager = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    It must be configured on a cluster. A local session falls back to its own temporary folder,
    which is deleted when the session stops.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    return Path(SparkFiles.getRootDirectory()).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the application's scratch folder."""
    app_root = f"{get_scratch_root(spark)}/leadrank-{spark.sparkContext.applicationId}"
    return f"{spark.conf.get(_SHORT_LIVED_SETTING, app_root)}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and read it back.

    Later scans benefit from column pruning, and the data survives executor loss.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like ``stage``, whose tables are deleted when the ``with`` block exits."""
    with _temporary_folder(spark) as folder:
        yield lambda rows: _stored(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a ``with`` block, such as a micro-batch, and delete them on exit.

    No other thread may use the session during the block; a streaming query has its own session.
    """
    with _temporary_folder(spark) as folder, overridden(
        spark, {_SHORT_LIVED_SETTING: folder}
    ):
        yield


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique scratch folder and delete it on exit."""
    folder = new_scratch_path(spark)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
