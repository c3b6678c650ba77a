"""Folder operations via the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves identically in every Spark session."""
        return self._system.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the absolute URI with its scheme, for readers unaware of Spark's default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def count(self) -> int:
        """Count the folder's entries without fetching their names."""
        return len(self._system.listStatus(self._location)) if self.exists() else 0

    def create(self) -> None:
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def create_temporary(self) -> None:
        """Create a folder that is deleted on application exit. Raises ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    @contextmanager
    def for_a_while(self) -> Iterator[Folder]:
        """Create a temporary folder and delete it on context exit."""
        self.create_temporary()
        try:
            yield self
        finally:
            self._system.delete(self._location, True)
            self._system.cancelDeleteOnExit(self._location)

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def claim(self, target: Folder) -> bool:
        """Rename the folder unless ``target`` exists; return True on success. Exactly one concurrent caller succeeds.

        The source folder's name must be unique and start with an underscore. Requires atomic directory renames,
        which local file systems and HDFS provide.
        """
        name = self.path.rpartition("/")[2]
        marker_file = f"{name}.claim"
        if target.exists():
            return False
        if not (self / marker_file).exists():
            self.write_note(marker_file, "")
        self._system.rename(self._location, target._location)
        # If the target was created concurrently, Hadoop moves this folder inside it, so move it back.
        if (target / name).exists():
            (target / name).rename(self)
        if not target.exists():
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return (target / marker_file).exists()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the folder. Fails if the file already exists."""
        stream = self._system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        if not (self / name).exists():
            return None
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
