"""Manage small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roomtide.sources.workspace import unique_name


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._reserved: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries of the directory or a subdirectory. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_path = self._resolve(unique_name(f"{name}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path_of(name)} was written by another job")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. Fails if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise OSError(f"cannot move {self.path_of(name)} to {new_name}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name for the caller to write to."""
        name = unique_name(prefix)
        self._reserved.add(name)
        return name

    def discard_reserved(self, keep: set[str]) -> None:
        """Delete only the subdirectories reserved by this instance, except those in ``keep``."""
        for name in self._reserved - keep:
            self._files.delete(self._resolve(name), True)
        self._reserved &= keep

    def _resolve(self, name: str):
        return self._hadoop_path(self.path_of(name))
