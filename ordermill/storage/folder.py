"""Hadoop file system operations that the DataFrame reader and writer do not provide."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on any file system configured for the cluster. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        if len(entries) == 0:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch all paths as "{path,path}" in one Py4J call; thousands of per-entry calls are slow.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self, name: str) -> str:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self.file_system.create((self / name).hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        target = self / name
        self.write_text(temp_name, text)
        if target.exists() or not self.file_system.rename(
            (self / temp_name).hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another job")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
