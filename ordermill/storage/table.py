"""Versioned Parquet tables with atomic appends and upserts."""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, shiftright
from pyspark.sql.types import StructType

from ordermill.functions.times import month_start
from ordermill.operators.frames import empty_frame
from ordermill.operators.keys import null_safe_semi_join, null_safe_anti_join
from ordermill.operators.sizing import repartition_by_range
from ordermill.storage.folder import Folder

_VERSIONS_DIR = "_versions"
_SMALL_FOLDER_BYTES = 128 << 20


@dataclasses.dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. Values must be low-cardinality, non-null and path-safe.

    ``gather`` shuffles rows by partition to reduce the file count. ``sort_by`` sorts rows within
    each file, so that selective filters on that column can skip most Parquet pages.
    """

    name: str
    value: Column
    sort_by: str | None = None
    gather: bool = True

    @classmethod
    def monthly(cls, time_col: str, sort_by: str | None = None) -> Partitioning:
        return cls(
            "month",
            coalesce(month_start(time_col).cast("string"), lit("none")),
            sort_by,
        )

    @classmethod
    def monthly_by_id(
        cls, time_col: str, id_col: str, num_buckets: int = 16
    ) -> Partitioning:
        """Partition by month and ID bucket, so that a correction rewrites only one bucket.

        Ranges of 1,024 consecutive IDs are assigned to buckets round-robin.
        """
        bucket = pmod(shiftright(id_col, 10), lit(num_buckets))
        return cls(
            "month_lane", concat_ws("_", cls.monthly(time_col).value, bucket), id_col
        )


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table with a numbered manifest listing the data folders of each version.

    Overwriting Parquet in place loses data if the job fails midway. Instead, each write goes to a
    new folder and is committed by publishing its manifest, so a failure leaves the previous version
    intact. Files are never deleted. Concurrent writers are not supported.
    """

    folder: Folder
    schema: StructType
    partitioning: Partitioning | None = None
    compact_every: int = 64
    step: int | None = None

    def at_step(self, step: int) -> Table:
        """Return a view of the table as of the given run or micro-batch number.

        Reads see only earlier steps, and writes commit with ``step`` as their version. Retries
        are therefore idempotent: they replace the previous attempt instead of appending to it.
        """
        return dataclasses.replace(self, step=step)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first write."""
        manifests = self._lists()
        return _parse_version(manifests[-1]) if manifests else 0

    def partitions(self) -> set[str]:
        return {_parse_partition_value(name) for name in self._folders()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        values = df.select(self.partitioning.value.cast("string")).distinct()
        return {value for (value,) in values.collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self._folders()
        if partitions is not None:
            folders = [
                name for name in folders if _parse_partition_value(name) in partitions
            ]
        return self._scan(folders)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows added or rewritten in ``version`` or later."""
        return self._scan(
            [name for name in self._folders() if _parse_version(name) >= version]
        )

    def append(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage.

        Given an approximate ``row_count``, a sorted table range-partitions the rows to make sorting
        cheaper. This requires an extra pass over ``df``.
        """
        new_folders = self._write(df, keep=self._folders(), row_count=row_count)
        if new_folders and _parse_version(new_folders[0]) % self.compact_every == 0:
            dataclasses.replace(self, step=None)._compact()
        return self._scan(new_folders)

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, keep=[])

    def replace(
        self, keys_df: DataFrame, df: DataFrame, within: Column | None = None
    ) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, then insert ``df``.

        The key columns are scanned to find partitions with matches, and only those are rewritten.
        ``within`` is a predicate that lets the scan skip files; all of ``keys_df`` must satisfy it.
        """
        if self.partitioning is None:
            raise ValueError(
                f"{self.folder.path} has no partitions; overwrite it instead"
            )
        folders, affected_partitions = self._folders(), set()
        if folders:
            existing_df = self._scan(folders).where(
                lit(True) if within is None else within
            )
            affected_partitions = self.partitions_of(
                null_safe_semi_join(existing_df, keys_df)
            )
        if affected_partitions:
            retained_df = null_safe_anti_join(self.read(affected_partitions), keys_df)
            df = retained_df.unionByName(df.select(retained_df.columns))
        self._write(
            df,
            keep=[
                name
                for name in folders
                if _parse_partition_value(name) not in affected_partitions
            ],
        )

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and failed writes, for retention cleanup."""
        referenced = {name.partition("/")[0] for name in self._folders()}
        latest_version = self.version
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name.startswith("write=")
            and name not in referenced
            and _parse_version(name) <= latest_version
        ]

    def _compact(self) -> None:
        """Compact small folders left by frequent appends, without changing the data or version."""
        folders = self._folders()
        small_folders = {
            name
            for name in folders
            if (self.folder / name).size_bytes() < _SMALL_FOLDER_BYTES
        }
        if len(small_folders) > 1:
            df = self._scan(sorted(small_folders)).hint("rebalance")
            self.at_step(self.version)._write(
                df, keep=sorted(set(folders) - small_folders)
            )

    def _lists(self) -> list[str]:
        manifests = (self.folder / _VERSIONS_DIR).names()
        return [
            name
            for name in manifests
            if self.step is None or _parse_version(name) < self.step
        ]

    def _folders(self) -> list[str]:
        manifests = self._lists()
        return (
            json.loads((self.folder / _VERSIONS_DIR).read_text(manifests[-1]))
            if manifests
            else []
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*((self.folder / name).path for name in folders))
        return df.to(self.schema)

    def _write(
        self, df: DataFrame, keep: list[str], row_count: int | None = None
    ) -> list[str]:
        manifest_dir = self.folder / _VERSIONS_DIR
        version = self.version + 1 if self.step is None else self.step
        committed_versions = [_parse_version(name) for name in manifest_dir.names()]
        if committed_versions and committed_versions[-1] > version:
            raise ValueError(f"{self.folder.path} is already past step {version}")
        name = f"write={version:010d}-{uuid.uuid4().hex}"
        target = self.folder / name
        df = df.select(self.schema.fieldNames())
        if self.partitioning:
            partition_col = self.partitioning.name
            df = df.withColumn(partition_col, self.partitioning.value)
            if self.partitioning.sort_by and row_count:
                df = repartition_by_range(
                    df, row_count, partition_col, self.partitioning.sort_by
                )
            elif self.partitioning.gather:
                # Rebalance to write few files per partition while still splitting large partitions.
                df = df.hint("rebalance", partition_col)
            if self.partitioning.sort_by:
                df = df.sortWithinPartitions(partition_col, self.partitioning.sort_by)
            df.write.partitionBy(partition_col).parquet(target.path)
            new_folders = [f"{name}/{partition}" for partition in target.names()]
        else:
            df.write.parquet(target.path)
            new_folders = [name]
        attempt = committed_versions.count(version)
        manifest_dir.publish_text(
            f"{version:010d}-{attempt:04d}.json", json.dumps(keep + new_folders)
        )
        return new_folders


def _parse_version(name: str) -> int:
    return int(name.removeprefix("write=").partition("-")[0])


def _parse_partition_value(name: str) -> str:
    return name.rpartition("=")[2]
