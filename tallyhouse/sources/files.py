"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, in an object store or on the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every application."""
        return self._files.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def nearest_folder(self) -> Folder:
        """Return this folder or, if the path is a file or a glob pattern, its nearest existing ancestor."""
        path = self._files.makeQualified(self._root)
        while not (path.isRoot() or self._files.isDirectory(path)):
            path = path.getParent()
        return Folder(self._spark, path.toString())

    def hidden(self) -> list[str]:
        """Recursively list the non-empty files and folders that Spark's readers skip because of their names."""
        hidden_paths, parent_glob = [], self.path
        while self._files.globStatus(self._hadoop_path(f"{parent_glob}/*")):
            for entry in self._files.globStatus(
                self._hadoop_path(f"{parent_glob}/[_.]*")
            ):
                path = entry.getPath()
                name = path.getName()
                if (
                    name.startswith(".") or "=" not in name
                ) and self._files.getContentSummary(path).getLength():
                    hidden_paths.append(path.toString())
            parent_glob += "/*"
        return hidden_paths

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        target_path = self._hadoop_path(self._root, name)
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._hadoop_path(self._root, f"{name}.{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
