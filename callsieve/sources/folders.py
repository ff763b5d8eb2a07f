"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def child(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def paths_named(self, pattern: str) -> list[str]:
        """Return the full paths of entries whose name matches a glob pattern. Filtering happens in the JVM."""
        statuses = self._files.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        return [
            path.toString()
            for path in self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def rename(self, target: HadoopFolder) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in the current run."""
        self._files.delete(self._path, True)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()
