"""Read and write small metadata files on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """A Hadoop FileSystem wrapper to list, check for, read and create files. It never deletes or overwrites them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        overwrite = False
        stream = self._hadoop.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
