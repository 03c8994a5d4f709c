"""Path operations on any file system Spark can access, using the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores copy file by file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A local or remote file or directory. For listings and small metadata files only; use Spark for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def data_names(self) -> list[str]:
        """Return `names` without the hidden entries that Spark readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def state(self) -> str:
        """Return a fingerprint that changes when this file changes or a nested file is added, removed or resized."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at}"

    def size_bytes(self) -> int:
        """Return the total size of the file or directory tree, or 0 if it doesn't exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        self.write_bytes(text.encode(), overwrite)

    def publish_text(self, text: str) -> None:
        """Write the file atomically via a temporary file, unless another job has already created it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.ensure_moved_to(self)

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write the file. Fails if it already exists, unless `overwrite` is set."""
        stream = self._file_system.create(self._hadoop_path, overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def renames_atomically(self) -> bool:
        """Return whether directory renames are atomic on this file system, so a crash can't leave a partial move."""
        return self._file_system.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def mounted_path(self) -> str | None:
        """Return the OS path on a mounted file system, or None for a remote store."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def ensure_moved_to(self, target: "Location") -> None:
        """Move to `target` idempotently, tolerating a move already made by an earlier run or a concurrent job."""
        try:
            self.move_to(target)
        except (OSError, Py4JJavaError):
            if self.exists() and not target.exists():
                raise

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a new staging subdirectory that is deleted on success and kept for recovery on failure."""
        staging_dir = self / uuid.uuid4().hex
        self._file_system.mkdirs(staging_dir._hadoop_path)
        yield staging_dir
        self._file_system.delete(staging_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
