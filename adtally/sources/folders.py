"""Basic file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._resolve(relative_path))

    def subfolders(self, relative_path: str = ".") -> list[str]:
        if not self.exists(relative_path):
            return []
        entries = self._files.listStatus(self._resolve(relative_path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, subfolder: str, file_name: str, text: str) -> bool:
        """Atomically create ``subfolder`` with one complete file, unless it already exists.

        Returns whether the file contains ``text``. A rename never overwrites a non-empty
        directory, so exactly one of several concurrent writers reads back its own content.
        """
        temp_folder = f"{subfolder}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(f"{temp_folder}/{file_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.rename(self._resolve(temp_folder), self._resolve(subfolder))
        return self.read_text(f"{subfolder}/{file_name}") == text

    def _resolve(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
