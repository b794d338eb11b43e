"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import itertools
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

# Approximate limit on input bytes per micro-batch, regardless of backlog size.
MICRO_BATCH_BYTES = 2**30


class Folder:
    """A directory that may not exist yet. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def make(self, name: str) -> None:
        self._file_system.mkdirs(self._locate(name))

    def subfolders(self, name: str, depth: int) -> list[str]:
        """List the directories exactly ``depth`` levels below ``name``."""
        if depth == 0:
            return [name]
        entries = self._file_system.listStatus(self._locate(name))
        children = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [
            leaf
            for child in children
            for leaf in self.subfolders(f"{name}/{child}", depth - 1)
        ]

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a text file, failing if it exists."""
        self.write_new_bytes(name, text.encode())

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Write a binary file, failing if it exists."""
        stream = self._file_system.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a directory that the caller created earlier in this run."""
        self._file_system.delete(self._locate(name), True)

    def remove_on_exit(self) -> None:
        """Mark this directory, which the caller just created, for deletion on application exit."""
        self._file_system.deleteOnExit(self._hadoop_path(self.path))

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


def iter_file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield the size of each file in bytes."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for uri in uris:
        path = hadoop_path(java_uri(uri))
        yield path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()


def files_within_size_limit(
    spark: SparkSession, uris: Iterable[str], limit_bytes: int
) -> bool:
    """Return whether the total file size is within the limit, short-circuiting once exceeded."""
    return all(
        total <= limit_bytes
        for total in itertools.accumulate(iter_file_sizes(spark, uris))
    )
