"""Read and write small metadata files on any Hadoop file system (local, HDFS, object store)."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API, which PySpark only exposes through the JVM gateway."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """List the entry names directly under ``directory``, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to ``path``, overwriting any existing file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, path: str, metadata: dict[str, Any]) -> None:
        """Write ``metadata`` to ``path`` as JSON."""
        self.write_bytes(path, json.dumps(metadata).encode())

    def read_note(self, path: str) -> dict[str, Any] | None:
        """Read JSON metadata from ``path``; return ``None`` if missing or partially written."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def pin(self, path: str, **settings: object) -> None:
        """Persist ``settings`` at ``path`` on first use; raise if a later call's values differ."""
        requested = {name: repr(value) for name, value in settings.items()}
        stored = self.read_note(path)
        if stored is None:
            self.write_note(path, requested)
        elif stored != requested:
            raise ValueError(f"{path} was written with {stored}, not with {requested}")

    def remove(self, path: str) -> None:
        """Recursively delete a working directory. Callers must only pass one they just created."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)
