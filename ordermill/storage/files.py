"""Single-file I/O on executors, for formats and file names that Spark's sources do not support.

Locations are URIs on any file system that Arrow supports: a local mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to its file system and path. The path is not URL-decoded."""
    scheme, _, path = uri.partition(":")
    authority = ""
    if path.startswith("//"):
        authority, _, path = path[2:].partition("/")
    filesystem, root = _resolve_filesystem(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path.lstrip('/')}"


@lru_cache(maxsize=16)
def _resolve_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root_uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size in bytes.

    A failed task leaves only a hidden temporary file, and its retry rewrites the whole file.
    """
    filesystem, path = locate(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, path)
    return size
