"""Directory listing and metadata file I/O on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self.file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.file_system.makeQualified(raw_path)
        self.path: str = self.location.toString()

    def __contains__(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self.file_system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self.file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder; raise `FileExistsError` if the target exists."""
        if name in self or not self.file_system.rename(
            self._child(temp_name), self._child(name)
        ):
            error_cls = FileExistsError if name in self else OSError
            raise error_cls(f"Could not publish {self.path}/{name}")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self.file_system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.publish(temp_name, name)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
