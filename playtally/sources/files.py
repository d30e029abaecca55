"""Directory operations on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._locate(""))
        return self

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        return (
            self.exists(name) and self._files.getFileStatus(self._locate(name)).isFile()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the entries directly under this directory or ``subdir``."""
        entries = self._files.listStatus(self._locate(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, name: str, new_name: str) -> None:
        """Rename ``name`` to ``new_name``, which must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._locate(name), True)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)
