"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from fnmatch import fnmatchcase
from uuid import uuid4

from pyspark import SparkContext


class Folder:
    """A folder on the cluster's file system. Method arguments are paths relative to it."""

    def __init__(self, sc: SparkContext, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._system.getFileStatus(self._at(name)).isDirectory()
        )

    def children(self, name: str, pattern: str) -> list[str]:
        """Return the sorted entries of ``name`` that match a glob pattern, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(child for child in names if fnmatchcase(child, pattern))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(self.path(name))


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted by ``remove`` or on application exit.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, sc: SparkContext, parent: str):
        super().__init__(sc, f"{parent}/scratch-{uuid4().hex}")
        self._created = self._hadoop_path(self.root)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
