"""Read and write small control files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including scheme and authority, as it appears in Spark's file paths."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    @property
    def absolute_path(self) -> str:
        return self._hadoop_path(self.qualified_path).toUri().getPath()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._entry(name)).getModificationTime()

    def exists(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_name, name)

    def publish_rows(self, name: str, rows: DataFrame, **writer_options) -> None:
        """Write a Parquet subdirectory that becomes visible to Spark readers atomically."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        rows.write.options(**writer_options).parquet(f"{self.path}/{temp_name}")
        self._rename(temp_name, name)

    def _rename(self, temp_name: str, name: str) -> None:
        if self.has(name) or not self._file_system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
