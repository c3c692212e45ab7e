"""Temporary storage that is shared by all executors and survives executor loss."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from graftline.sources.filesystem import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to the system temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return os.path.join(tempfile.gettempdir(), "graftline")


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create an empty scratch folder that exists for the lifetime of the application."""
    return ScratchFolder(spark, shared_folder(spark))


def create_scratch_path(spark: SparkSession) -> str:
    """Create a folder with :func:`create_scratch_folder` and return its path."""
    return str(create_scratch_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage and survives executor loss. Parquet also gives downstream steps column
    pruning and accurate size statistics for join planning. The data is retained until the enclosing
    :func:`passing_copies` block exits or, outside such a block, until the application ends.
    """
    return (_current_workspace.get() or Workspace(rows.sparkSession)).materialize(rows)


@contextmanager
def passing_copies(spark: SparkSession) -> Iterator[None]:
    """Delete all data that :func:`materialize` writes within the block. Results must be written before it exits."""
    with Workspace(spark) as workspace:
        token = _current_workspace.set(workspace)
        try:
            yield
        finally:
            _current_workspace.reset(token)


class Workspace:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ScratchFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def folder(self) -> str:
        """Create an empty folder in this workspace and return its path."""
        self._folders.append(folder := create_scratch_folder(self._spark))
        return str(folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame (see :func:`materialize`) and read it back with the workspace's session."""
        path = f"{self.folder()}/rows"
        write_parquet(rows, path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def release(self, keep_last: int = 0) -> None:
        """Delete all but the latest ``keep_last`` tables, e.g. after each iteration of a loop."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).remove()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC to free the shuffle files of finished jobs, as Spark otherwise does every 30 minutes."""
    # A finished query stays referenced until the listener bus has delivered its last event.
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty(5000)
    spark._jvm.System.gc()


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back with ``spark`` and delete it on exit. Intended for long-running jobs."""
    with Workspace(spark) as workspace:
        yield workspace.materialize(rows)


def write_parquet(rows: DataFrame, path: str, **options: str) -> None:
    """Write a new Parquet folder without a ``_SUCCESS`` marker. Readers must detect completion by other means."""
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
