"""Hadoop file system operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.uri().rpartition("/")[0])

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, as required for catalog locations."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder. This is atomic, even on an object store."""
        file_system, path = (self / name).hadoop()
        file_system.create(path, True).close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = self / f"{name}.draft"
        file_system, path = temp_file.hadoop()
        with closing(file_system.create(path, True)) as file:
            file.write(text.encode())
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        """Read a text file written by :meth:`write_note`."""
        file_system, path = (self / name).hadoop()
        with closing(file_system.open(path)) as file:
            return bytes(file.readAllBytes()).decode()

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.hadoop()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        file_system, path = self.hadoop()
        if target.exists() or not file_system.rename(path, target.hadoop()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")
