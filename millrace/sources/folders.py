"""Directory operations through the Hadoop FileSystem API, since PySpark has no file system API of its own."""

from pyspark.sql import SparkSession


class Folder:
    """A path resolved against the session's default file system and working directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the folder if the path does not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the folder. Use only for checkpoints created by the running job."""
        self._file_system.delete(self._path, True)

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the folder, overwriting it if it exists."""
        stream = self._file_system.create(self._path.suffix(f"/{name}"))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under the folder that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._path.suffix(f"/{pattern}"))
        ]
