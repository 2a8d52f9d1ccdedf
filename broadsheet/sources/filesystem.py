"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in directory listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_scratch(self, path: str) -> None:
        """Delete a directory immediately, but only if it was registered with ``remove_at_exit``."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Register a scratch directory that this application just created for deletion on exit."""
        self._fs.deleteOnExit(self._path(path))
