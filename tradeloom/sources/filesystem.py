"""Helpers for small control files and directory moves on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last directory entry in sort order that matches the glob pattern, or None."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Create a JSON file. Dates, times and decimals are serialized as strings."""
        self.write_bytes(
            json.dumps(document, default=str, ensure_ascii=False, indent=1).encode()
            + b"\n"
        )

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
