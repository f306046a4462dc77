"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._resolve(pattern)) or []
        prefix = self.path("")
        return sorted(
            status.getPath().toString().removeprefix(prefix) for status in statuses
        )

    def file_names(self) -> set[str]:
        """Recursively list the base names of all non-empty files in the directory."""
        names: set[str] = set()
        file_iter = self.exists(".") and self._files.listFiles(self._resolve("."), True)
        while file_iter and file_iter.hasNext():
            status = file_iter.next()
            if status.getLen():
                names.add(status.getPath().getName())
        return names

    def move(self, name: str, destination: str) -> None:
        """Move a file or directory within the same file system. The destination must not exist."""
        target = self._new_path(destination)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise OSError(f"Cannot move {self.path(name)} to {destination}")

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._new_path(self.location)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target = self._resolve(name)
        temp_path = self._new_path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a handle to a uniquely named subdirectory."""
        return OwnedFolder(self._files, self._resolve(f"{prefix}-{uuid4().hex[:16]}"))

    def _resolve(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))


class OwnedFolder:
    """A directory named and written by this process. The library deletes no other directories."""

    def __init__(self, files: JavaObject, path: JavaObject):
        self._files = files
        self._path = path
        self.location: str = path.toString()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
