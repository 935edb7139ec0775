"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Embedded in folder names to identify the folders created by this run.
_RUN_ID = uuid4().hex[:16]


class Folder:
    """A folder that supports listing and adding entries, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def qualified_path(self) -> str:
        """The fully qualified URI, for non-Spark readers and writers."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def file_stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's modification time and size, or None if ``name`` isn't a file."""
        entry = self / name
        if not entry.exists():
            return None
        status = self._files.getFileStatus(entry._location)
        return (
            (status.getModificationTime(), status.getLen()) if status.isFile() else None
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._location)

    def make_child(self, prefix: str) -> OwnFolder:
        """Create a uniquely named subfolder."""
        child = OwnFolder(
            self.spark, f"{self.path}/{prefix}-{_RUN_ID}{uuid4().hex[:16]}"
        )
        child.create()
        return child

    def own_children(self, label: str) -> list[OwnFolder]:
        """Return the subfolders created by this run whose prefix ends in ``label``."""
        names = [name for name in self.names() if f"{label}-{_RUN_ID}" in name]
        return [OwnFolder(self.spark, f"{self.path}/{name}") for name in names]

    def hand_over(self, name: str, target: Folder) -> None:
        """Move an entry into ``target`` with a single rename; raise if the destination exists."""
        entry = self / name
        destination = target / entry.name
        target.create()
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self._files.rename(entry._location, destination._location):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")


class OwnFolder(Folder):
    """A folder created by this run. These are the only folders the library ever deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
        self.keep_at_exit()

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)

    def keep_at_exit(self) -> None:
        """Undo ``remove_at_exit``."""
        self._files.cancelDeleteOnExit(self._location)
