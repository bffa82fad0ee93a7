"""Distributed file listing and reading on the executors.

Spark's built-in file sources are unsuitable for uploads: they ignore names starting with ``_`` or
``.``, skip empty files, fail on some others and hold the entire listing in one process.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermill.operators.tasks import map_rows, repartition_across_cores
from ordermill.sources.pieces import LISTING_SCHEMA
from ordermill.storage.files import locate

# Subfolders are repartitioned down to this depth. Below it, each subtree is listed by one task.
_PARALLEL_LISTING_DEPTH = 2


@dataclass(frozen=True)
class FileTree:
    """The files under a ``Folder.uri``, identified by relative path."""

    uri: str

    def listing(self, spark: SparkSession, folder: str) -> DataFrame:
        """List each file's ``path``, ``uploaded_at`` (modification time) and ``size_bytes``."""
        entries = spark.range(1, numPartitions=1).select(lit(folder).alias("path"))
        for _ in range(_PARALLEL_LISTING_DEPTH):
            entries = repartition_across_cores(
                map_rows(
                    entries, partial(self._expand, recursive=False), LISTING_SCHEMA
                )
            )
        return map_rows(entries, partial(self._expand, recursive=True), LISTING_SCHEMA)

    def read(
        self,
        files: DataFrame,
        read_fn: Callable[[BinaryIO, dict], dict],
        extra_schema: StructType,
        must_load: bool,
    ) -> DataFrame:
        """Apply ``read_fn`` to each file and add its ``extra_schema`` columns to the listing.

        If a file is unreadable or has changed since it was listed, the added columns are null.
        If ``must_load`` is set, the job fails instead.
        """

        def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                try:
                    yield row | self._read_one(row, read_fn)
                except OSError:
                    if must_load:
                        raise
                    yield row

        return map_rows(
            repartition_across_cores(files),
            read_partition,
            StructType([*files.schema, *extra_schema]),
        )

    def _read_one(self, row: dict, read_fn: Callable[[BinaryIO, dict], dict]) -> dict:
        filesystem, path = locate(f"{self.uri}/{row['path']}")
        with filesystem.open_input_file(path) as file:
            result = read_fn(io.BufferedReader(file), row)
        if (
            not _get_file_metadata(filesystem.get_file_info(path)).items()
            <= row.items()
        ):
            raise OSError(f"{row['path']} has changed since it was listed")
        return result

    def _expand(self, entries: Iterator[dict], recursive: bool) -> Iterator[dict]:
        """Replace each folder (an entry with no size) with its contents."""
        for entry in entries:
            if entry.get("size_bytes") is not None:
                yield entry
                continue
            filesystem, folder = locate(f"{self.uri}/{entry['path']}")
            selector = fs.FileSelector(
                folder, allow_not_found=True, recursive=recursive
            )
            for info in filesystem.get_file_info(selector):
                child_entry = {"path": entry["path"] + info.path.removeprefix(folder)}
                if info.is_file:
                    yield child_entry | _get_file_metadata(info)
                elif info.type == fs.FileType.Directory and not recursive:
                    yield child_entry


def _get_file_metadata(info: fs.FileInfo) -> dict:
    return {
        "uploaded_at": info.mtime and info.mtime.replace(tzinfo=None),
        "size_bytes": info.size,
    }
