"""Helpers for small metadata files on the cluster's file system.

Table data is always read and written by Spark. This module only handles the accompanying metadata files,
through the Hadoop file system that Spark is configured with.
"""

from __future__ import annotations

import os
import re
import threading
import uuid
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats an input path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that may not exist yet. Names are relative to it and may contain slashes."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = partial(getattr, spark._jvm)
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM to avoid several Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of everything under a subdirectory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._path(name))

    def move(self, name: str, destination: str) -> None:
        """Move a file or subdirectory to a full path on the same file system. The destination must not exist."""
        target = self._path_class(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(name), target):
            raise OSError(f"could not move {self.uri}/{name} to {destination}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists.

        When threads race to create the same file, exactly one succeeds. This also holds for processes if the file
        system has hard links (local disks, NFS) or an atomic rename that does not overwrite (HDFS, ABFS).
        """
        parent, _, basename = name.rpartition("/")
        temp_name = f"{parent}/.{basename}.{uuid.uuid4().hex}.draft".lstrip("/")
        create = (
            self._create_by_link
            if self.uri.startswith("file:")
            else self._create_by_rename
        )
        return create(temp_name, name, text.encode())

    def _create_by_link(self, temp_name: str, name: str, content: bytes) -> bool:
        root = Path(self.uri.removeprefix("file:"))
        (root / temp_name).parent.mkdir(parents=True, exist_ok=True)
        with open(root / temp_name, "xb") as file:
            file.write(content)
            file.flush()
            os.fsync(file.fileno())
        try:
            os.link(root / temp_name, root / name)
            return True
        except FileExistsError:
            return False
        finally:
            (root / temp_name).unlink()

    def _create_by_rename(self, temp_name: str, name: str, content: bytes) -> bool:
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        rename_error = None
        try:
            with _RENAME_LOCK:
                if not self.exists(name) and self._fs.rename(
                    self._path(temp_name), self._path(name)
                ):
                    return True
        except Py4JJavaError as error:
            rename_error = error
        already_exists = self._fs.delete(self._path(temp_name), False) and self.exists(
            name
        )
        if not already_exists:
            raise OSError(f"could not create {self.uri}/{name}") from rename_error
        return False
