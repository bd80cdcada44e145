"""Utilities for small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._java = spark._jvm.java
        self._root = self._hadoop.fs.Path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.fs.Path(self._root, name)

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme that other libraries require."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the location is an existing directory. Globs are not expanded."""
        return self._files.isDirectory(self._root)

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is an existing file in this folder."""
        return self._files.isFile(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, sorted by name."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob pattern, or ``None``."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._java.io.BufferedInputStream(self._files.open(self._path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        if self._files.exists(self._path(name)):
            raise FileExistsError(f"{self._path(name).toString()} already exists")
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(f"could not create {self._path(name).toString()}")

    def make_subfolder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._path(name))


class OwnedFolder(Folder):
    """A uniquely named subfolder that only this run writes to, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""):
        self.name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)

    def rename(self, location: str) -> None:
        """Move the folder to its final location, which must not already exist."""
        target = self._hadoop.fs.Path(location)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise FileExistsError(f"could not create {location}")
        self._root, self.location, self.name = target, location, target.getName()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._root, True)

    def keep_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
