"""Resolve Spark paths to PyArrow file systems for file access from Python workers."""

from __future__ import annotations

import posixpath
import re
import sys
from typing import NamedTuple

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class ArrowLocation(NamedTuple):
    """A PyArrow file system and path. Prepend ``store`` to a path on that file system to get its Spark URI."""

    file_system: fs.FileSystem
    path: str
    store: str


def resolve(location: str) -> ArrowLocation:
    """Resolve a local path or URI to a PyArrow location. Raises ``ArrowInvalid`` for an unsupported scheme."""
    remote_match = re.fullmatch(
        r"(?!file:)([A-Za-z][A-Za-z0-9+.-]*://[^/]*)(.*)", location, re.DOTALL
    )
    if not remote_match:
        return ArrowLocation(
            fs.LocalFileSystem(),
            posixpath.abspath(re.sub(r"\A(?:file:)?/+", "/", location)),
            "file:",
        )
    base_uri, path = remote_match.groups()
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", base_uri) + "/"
        )
    file_system, root = _connections[base_uri]
    bucket = root.rstrip("/")
    return ArrowLocation(
        file_system, bucket + posixpath.normpath(path), base_uri.removesuffix(bucket)
    )
