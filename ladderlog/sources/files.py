"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from contextlib import closing
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on HDFS, an object store or a mounted disk, intended for metadata rather than data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return replace(self, uri=f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[Self]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def any_child(self) -> Self | None:
        """Return an arbitrary directory entry without iterating over the rest, or None if empty."""
        fs, path = self._resolve()
        statuses = fs.listStatusIterator(path)
        return (
            self / statuses.next().getPath().getName() if statuses.hasNext() else None
        )

    def touch(self) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def write_lines(self, lines: list[str]) -> None:
        """Create a small text file."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def read_lines(self) -> list[str]:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    def remove(self) -> None:
        """Recursively delete a file or directory. Use only on paths the caller has just created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
