"""File and directory utilities for any file system accessible to Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from voltledger.session import session_settings

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


@dataclass(frozen=True)
class FolderLocation:
    """A serializable directory location that can be sent to executors."""

    scheme: str
    authority: str
    path: str

    def connect(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the directory's path within it."""
        scheme = _ARROW_SCHEMES.get(self.scheme, self.scheme)
        fs, root = FileSystem.from_uri(f"{scheme}://{self.authority}/")
        return fs, root.rstrip("/") + self.path


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._make_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> FolderLocation:
        """Return the scheme, authority and absolute path, resolved against the session defaults."""
        uri = self._fs.makeQualified(self._location).toUri()
        return FolderLocation(uri.getScheme(), uri.getAuthority() or "", uri.getPath())

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self._fs.exists(self._location)

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._location)

    def make_new(self) -> FolderLocation:
        """Create the directory, failing if it exists; return its location for tasks to write to."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        self.make()
        return self.address()

    def has(self, name: str) -> bool:
        """Check whether the directory contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def count_matches(self, pattern: str) -> int:
        """Count the entries under the directory that match a glob pattern."""
        matches = self._fs.globStatus(
            self._make_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        return len(matches or ())

    def move_to(self, destination: "Folder") -> None:
        """Move the directory to a new path on the same file system."""
        self._fs.mkdirs(destination._location.getParent())
        if destination.exists() or not self._fs.rename(
            self._location, destination._location
        ):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    @contextmanager
    def transient_subfolder(self, marker: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted on success and kept on failure.

        The ``marker`` file is deleted first, so a partially deleted directory never looks complete.
        """
        subfolder = self / uuid.uuid4().hex
        yield subfolder
        self._fs.delete(subfolder._entry(marker), False)
        self._fs.delete(subfolder._location, True)

    @contextmanager
    def working_subfolder(self) -> Iterator["Folder"]:
        """Create a temporary subdirectory that is deleted on exit, even on failure."""
        subfolder = self / f"working-{uuid.uuid4().hex}"
        subfolder.make_new()
        try:
            yield subfolder
        finally:
            self._fs.delete(subfolder._location, True)

    def _entry(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def _statuses(self):
        return self._fs.listStatus(self._location) if self.exists() else []


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List many paths per task; Spark's default of one task per path is mostly overhead."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {f"{prefix}.threshold": "512", f"{prefix}.parallelism": str(n_tasks)}
    )
