"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def file_count(self) -> int:
        """Count the files in this directory recursively."""
        return self._system.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new text file to this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")

    def set_modified(self, milliseconds: int) -> None:
        self._system.setTimes(self._path, milliseconds, -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only if the caller created it in the same run."""
        self._system.delete(self._path, True)

    def make_temporary(self) -> None:
        """Create this directory, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)
