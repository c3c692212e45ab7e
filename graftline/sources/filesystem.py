"""Small-file I/O through the Hadoop FileSystem API, which supports any path that Spark can read."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """File count and total size in bytes."""

    n_files: int
    n_bytes: int


class Folder:
    """A folder on a local or distributed file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> FolderSize:
        """Return the file count and total size of the path, including subfolders."""
        summary = self._fs.getContentSummary(self._path)
        return FolderSize(summary.getFileCount(), summary.getLength())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Move something within the folder."""
        if not self._fs.rename(
            self._new_path(self._path, name), self._new_path(self._path, new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Returns False if the file already exists."""
        if self.has(name):
            return False
        temp_path = self._new_path(self._path, f"_{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(
            temp_path, self._new_path(self._path, name)
        )


class ScratchFolder(Folder):
    """A randomly named temporary folder owned by this run. Deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/graftline-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
