"""Path utilities for metadata files and directory listings on any Spark-supported file system."""

from __future__ import annotations

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_VISIBLE_FILE_GLOB = "[^_.]*"

# Directories this process created with ``new_folder``. ``remove_if_own`` deletes nothing else.
_own_folders: set[str] = set()


class StoragePath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(self._text)
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._text = f"{self}/{name}"
        child._path = self._make_path(child._text)
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str = _VISIBLE_FILE_GLOB) -> list[str]:
        """Return the sorted entry names, by default excluding those Spark treats as hidden."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def sizes(self) -> list[int]:
        """Return the size in bytes of each file listed by :meth:`names`, in no particular order."""
        return [status.getLen() for status in self._matching(_VISIBLE_FILE_GLOB)]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def new_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory."""
        directory = self / f"{prefix}-{uuid.uuid4().hex}"
        directory.make_folder()
        _own_folders.add(str(directory))
        return directory

    def remove_if_own(self) -> None:
        """Delete this path if this process created it or its parent with :meth:`new_folder`."""
        if not _own_folders.isdisjoint([self._text, self._text.rpartition("/")[0]]):
            self._system.delete(self._path, True)
            _own_folders.discard(self._text)

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_note(self) -> Any:
        """Parse this file as JSON, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, document: Any) -> None:
        """Write ``document`` to this file as JSON."""
        self.write_bytes(json.dumps(document, sort_keys=True).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = self._make_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(temp_path, self._path, options)

    def _matching(self, pattern: str) -> list:
        return self._system.globStatus(self._make_path(self._path, pattern)) or []


class AtomicJsonDocument:
    """A JSON document that is updated atomically by a single writer.

    Writes alternate between two files, so the current version is never overwritten and a crash
    leaves either the old or the new content, even on file systems without atomic rename.
    """

    def __init__(self, directory: StoragePath, name: str) -> None:
        self._files = [directory / f"_{name}-{slot}.json" for slot in (0, 1)]

    def read(self) -> Any:
        """Return the latest content, or None if nothing has been written."""
        return self._newest()["content"]

    def write(self, content: Any) -> None:
        version = self._newest()["version"] + 1
        self._files[version % 2].write_note({"version": version, "content": content})

    def _newest(self) -> dict[str, Any]:
        documents = filter(None, (file.read_note() for file in self._files))
        return max(
            documents,
            key=lambda doc: doc["version"],
            default={"version": 0, "content": None},
        )
