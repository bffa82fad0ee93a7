"""Readers for staged uploads awaiting validation, backed by a folder or a table of files."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from typing import BinaryIO, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, octet_length, sha2
from pyspark.sql.types import BinaryType

from ordermill.datasets import TEXT, build_schema
from ordermill.functions.csv_text import first_record
from ordermill.functions.paths import STAGING, extract_dataset, is_staged_csv
from ordermill.sources.file_tree import FileTree
from ordermill.sources.large_files import read_in_chunks
from ordermill.sources.pieces import FILE_KEY, files_to_chunks
from ordermill.sources.record_ends import read_header
from ordermill.sources.tables import read_staged_files, should_read_from_lake
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace, materialize

_HEADER_COLUMNS = [*FILE_KEY, "dataset", "header_record"]
_CONTENT_SCHEMA = build_schema(content=BinaryType())


class Staging(Protocol):
    def listing(self) -> DataFrame:
        """Return the ``FILE_KEY`` of every file, whether or not it is a staged CSV."""

    def headers(self, processed_files: DataFrame | None = None) -> DataFrame:
        """Return the ``header_record`` of each unprocessed staged CSV, or null if unreadable."""

    def read(self, files: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Read the given staged CSV ``files`` as chunks, skipping files that fail to load."""

    def read_all(self) -> DataFrame:
        """Read all staged CSV files as chunks, failing the job if any file fails to load."""

    def digests(self) -> DataFrame:
        """Return the ``FILE_KEY`` and ``sha256`` hex digest of every staged CSV file."""

    def arrivals(self) -> DataFrame:
        """Return one row per file, including ``uploaded_at``, for use as streaming input."""

    def only(self, arrivals: DataFrame) -> Staging:
        """Return a staging source restricted to the given ``arrivals``."""


def open_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Open the ``staged_files`` table if it exists, otherwise the ``staging`` folder."""
    root = Folder(spark, data_dir)
    if should_read_from_lake(root, STAGING, "staged_files"):
        return StagingFolder(root)
    return StagingTable(read_staged_files(spark, data_dir))


@dataclass(frozen=True)
class StagingTable:
    """Uploads delivered as rows of ``path``, ``uploaded_at`` and ``content``."""

    files: DataFrame

    def listing(self) -> DataFrame:
        size = octet_length("content").cast("long")
        return self.files.withColumn("size_bytes", size).select(FILE_KEY)

    def headers(self, processed_files: DataFrame | None = None) -> DataFrame:
        return _exclude_processed_files(
            self.read_all().select(_HEADER_COLUMNS), processed_files
        )

    def read(self, files: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return self.read_all().join(files, FILE_KEY, "left_semi")

    def read_all(self) -> DataFrame:
        return files_to_chunks(self.files)

    def digests(self) -> DataFrame:
        return self.read_all().select(*FILE_KEY, sha2("content", 256).alias("sha256"))

    def arrivals(self) -> DataFrame:
        return self.files

    def only(self, arrivals: DataFrame) -> Staging:
        return StagingTable(arrivals)


@dataclass(frozen=True)
class StagingFolder:
    """Uploads in ``<root>/staging``, with any file name. Arrival time is the modification time.

    Files larger than ``piece_bytes`` are split across tasks, which does not affect the results.
    """

    root: Folder
    piece_bytes: int = 16 << 20
    known_files: DataFrame | None = None

    def listing(self) -> DataFrame:
        if self.known_files is not None:
            return self.known_files
        return self._tree.listing(self.root.spark, STAGING)

    def headers(self, processed_files: DataFrame | None = None) -> DataFrame:
        files = _exclude_processed_files(self._listed(), processed_files)
        header = first_record(make_valid_utf8(col("content").cast("string")))
        return (
            self._tree.read(
                files, _read_header_content, _CONTENT_SCHEMA, must_load=False
            )
            .withColumns(
                {"dataset": extract_dataset(col("path")), "header_record": header}
            )
            .select(_HEADER_COLUMNS)
        )

    def read(self, files: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return self._pieces(files.select(FILE_KEY), scratch, must_load=False)

    def read_all(self) -> DataFrame:
        scratch = ScratchSpace(self.root.spark)
        return self._pieces(scratch.keep(self._listed()), scratch, must_load=True)

    def digests(self) -> DataFrame:
        return self._tree.read(
            self._listed(), _compute_sha256, build_schema(sha256=TEXT), must_load=True
        )

    def arrivals(self) -> DataFrame:
        return materialize(self.listing())

    def only(self, arrivals: DataFrame) -> Staging:
        return replace(self, known_files=arrivals)

    @property
    def _tree(self) -> FileTree:
        return FileTree(self.root.uri)

    def _listed(self) -> DataFrame:
        return self.listing().where(is_staged_csv(col("path")))

    def _pieces(
        self, files: DataFrame, scratch: ScratchSpace, must_load: bool
    ) -> DataFrame:
        is_large = col("size_bytes") > self.piece_bytes
        small_files = self._tree.read(
            files.where(~is_large), _read_content, _CONTENT_SCHEMA, must_load
        )
        chunks = files_to_chunks(small_files.dropna(subset="content"))
        large_files = files.where(is_large)
        if large_files.isEmpty():
            return chunks
        return chunks.union(
            read_in_chunks(
                self._tree, large_files, self.piece_bytes, scratch, must_load
            )
        )


def _exclude_processed_files(
    files: DataFrame, processed_files: DataFrame | None
) -> DataFrame:
    return (
        files
        if processed_files is None
        else files.join(processed_files, FILE_KEY, "left_anti")
    )


def _read_header_content(file: BinaryIO, listed: dict) -> dict:
    return {"content": read_header(file)}


def _read_content(file: BinaryIO, listed: dict) -> dict:
    return {"content": file.read(listed["size_bytes"])}


def _compute_sha256(file: BinaryIO, listed: dict) -> dict:
    return {"sha256": hashlib.file_digest(file, "sha256").hexdigest()}
