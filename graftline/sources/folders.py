"""Read and write folders of small files, such as charts and site deliveries, as rows of ``file_name`` and ``content``.

Spark's file source silently skips empty files and names that start with ``_`` or ``.``, fails on names with a colon,
and keeps the entire listing in driver memory. A load must account for every input file, so here a single task
streams the file names into a shuffle, and all executors fetch the contents.
"""

import os
import posixpath
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import BinaryType, StructType

from graftline.sources.filesystem import Folder

FILE_SCHEMA = "file_name STRING, content BINARY"

Batches = Iterator[pa.RecordBatch]

_FILES_PER_BATCH, _BYTES_PER_BATCH = 2000, 2**20
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def read_folder(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = False
) -> DataFrame:
    """Every file whose name ends in ``suffix``, in any case. ``file_name`` is its path within the folder."""
    return fetch_files(
        list_folder(spark, folder, suffix, recursive).select("file_name"), folder
    )


def list_folder(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = False
) -> DataFrame:
    """List the ``file_name`` and ``modified_at`` of the files that :func:`read_folder` reads."""
    source = Folder(spark, folder)
    if not source.exists():
        raise FileNotFoundError(f"There is no folder at {folder}")
    root = str(source)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for file in _walk_files(*arrow_path(root), recursive)
            if file[0].lower().endswith(suffix.lower())
        )
        while chunk := list(islice(files, _FILES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), ["file_name", "nanos"])

    listing = spark.range(0, 1, numPartitions=1).mapInArrow(
        list_files, "file_name STRING, nanos BIGINT"
    )
    return listing.select(
        "file_name", expr("timestamp_micros(nanos DIV 1000)").alias("modified_at")
    )


def fetch_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_name`` from a folder and add its bytes as a ``content`` column."""
    return map_files(
        file_names,
        folder,
        iter,
        StructType([*file_names.schema]).add("content", BinaryType()),
    )


def map_files(
    file_names: DataFrame,
    folder: str,
    transform: Callable[[Batches], Batches],
    schema: StructType,
) -> DataFrame:
    """Fetch files like :func:`fetch_files` and apply ``transform`` to the batches, in one Python process per task."""
    root = str(Folder(file_names.sparkSession, folder))
    n_cores = file_names.sparkSession.sparkContext.defaultParallelism

    def fetch_batches(batches: Batches) -> Batches:
        filesystem, base_path = arrow_path(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_processed, name in enumerate(batch["file_name"].to_pylist(), 1):
                with filesystem.open_input_file(f"{base_path}/{name}") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or n_processed == len(batch):
                    yield batch[
                        n_processed - len(contents) : n_processed
                    ].append_column("content", pa.array(contents))
                    contents, buffered_bytes = [], 0

    return file_names.repartition(n_cores, xxhash64("file_name")).mapInArrow(
        lambda batches: transform(fetch_batches(batches)), schema
    )


def write_folder(files: DataFrame, folder: str, may_exist: bool = False) -> None:
    """Write each row's ``content`` to its ``file_name`` from the executors. The folder must be new unless ``may_exist``.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = Folder(files.sparkSession, folder)
    if target.exists() and not may_exist:
        raise FileExistsError(folder)
    target.create()
    root = str(target)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = arrow_path(root)
        n_files = 0
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(f"{name!r} does not name a file within the folder")
                if "/" in name:
                    filesystem.create_dir(f"{base_path}/{posixpath.dirname(name)}")
                with filesystem.open_output_stream(
                    f"{base_path}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_py())
            n_files += batch.num_rows
        yield pa.record_batch({"n_files": [n_files]})

    files.select("file_name", col("content").cast("binary")).mapInArrow(
        write_batches, "n_files BIGINT"
    ).collect()


def arrow_path(qualified_path: str) -> tuple[pa.fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it, for use on executors."""
    scheme, location = qualified_path.split(":", 1)
    return pa.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _walk_files(
    filesystem: pa.fs.FileSystem, path: str, recursive: bool
) -> Iterator[tuple[str, int]]:
    """Yield the relative path and modification time, in nanoseconds, of each file in a folder."""
    for name, is_folder, mtime_ns in _list_entries(filesystem, path):
        if not is_folder:
            yield name, mtime_ns
        elif recursive:
            yield from (
                (f"{name}/{subpath}", mtime_ns)
                for subpath, mtime_ns in _walk_files(filesystem, f"{path}/{name}", True)
            )


def _list_entries(
    filesystem: pa.fs.FileSystem, path: str
) -> Iterator[tuple[str, bool, int]]:
    # Arrow loads the entire listing at once, so use os.scandir to list local folders lazily.
    if isinstance(filesystem, pa.fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                (entry.name, entry.is_dir(), entry.stat().st_mtime_ns)
                for entry in entries
            )
    else:
        listing = filesystem.get_file_info(pa.fs.FileSelector(path))
        yield from (
            (entry.base_name, not entry.is_file, entry.mtime_ns) for entry in listing
        )
