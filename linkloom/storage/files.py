"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system, with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: "str | Folder"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in the folder, excluding those that Spark treats as hidden."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def publish(self, write: Callable[[str], None]) -> "OwnFolder":
        """Write the folder atomically, raising ``FileExistsError`` if it already exists.

        ``write`` populates a hidden sibling staging folder, which is then renamed. Like Structured Streaming
        checkpoints, this requires a file system with atomic renames.
        """
        self.require_absent()
        parent = self._file_system.makeQualified(self._path).getParent().toString()
        staging = TemporaryFolder(
            Folder(self.spark, parent),
            f"_draft-{self._path.getName()}".replace("=", "-"),
        )
        try:
            write(staging.path)
            self.require_absent()
            if not self._file_system.rename(staging._path, self._path):
                raise OSError(f"could not rename {staging.path} to {self.path}")
        except Exception:
            staging.discard()
            raise
        return OwnFolder(self.spark, self.path)


class OwnFolder(Folder):
    """A folder created by the current run. The library never deletes any other kind of path."""

    def discard(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnFolder):
    """A uniquely named folder under ``parent``."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def create_until_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._path)
