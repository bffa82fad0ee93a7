"""Restore job: rebuild uploaded files byte for byte from the copies stored in the lake."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ordermill.datasets import TEXT, build_schema
from ordermill.functions.paths import ARCHIVE, RAW, REJECTED
from ordermill.operators.frames import union_all
from ordermill.operators.ranking import top_per_group
from ordermill.operators.tasks import map_rows
from ordermill.plans.lake import Lake
from ordermill.sources.staging import StagingFolder
from ordermill.storage.files import open_file, write_file_atomically
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import materialize

_VERSION_KEY = ["path", "judged_in", "uploaded_at"]


def restore(lake: Lake, target: Folder) -> DataFrame:
    """Write the latest stored version of every upload to its original path under ``target``.

    ``target`` becomes a root with a staging folder that the workflow can reprocess. The lake is not
    modified. Restoring is idempotent, but fails if a file already exists with different content.

    Returns one row per file with its source ``zone``, and the ``size_bytes`` and ``sha256``
    computed from the restored copy.
    """
    chunks_by_zone = {
        ARCHIVE: lake.archive.files.read(),
        RAW: lake.pending().batch().pieces,
        REJECTED: lake.rejected_files.read(),
    }
    chunks = union_all(
        df.withColumn("zone", lit(zone)) for zone, df in chunks_by_zone.items()
    )
    versions = chunks.where(col("bytes_before") == 0).select(
        *_VERSION_KEY, "dataset", "zone"
    )
    latest_first = [desc("judged_in"), desc("uploaded_at")]
    latest_versions = materialize(
        top_per_group(versions, ["path"], latest_first, 1, "rank")
    )
    _write_files(chunks.join(latest_versions, _VERSION_KEY, "left_semi"), target.uri)
    return latest_versions.join(
        StagingFolder(target).digests().drop("uploaded_at"), "path", "left"
    ).select("path", "dataset", "uploaded_at", "zone", "size_bytes", "sha256")


def _write_files(chunks: DataFrame, root_uri: str) -> None:
    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, file_chunks in groupby(rows, itemgetter("path")):
            if ".." in path.split("/"):
                raise ValueError(f"{path} could lead out of the target folder")
            _write_if_absent(
                f"{root_uri}/{path}", map(itemgetter("content"), file_chunks)
            )
            yield {"path": path}

    sorted_chunks = chunks.repartition("path").sortWithinPartitions(
        "path", "bytes_before"
    )
    written_paths = map_rows(
        sorted_chunks.select("path", "content"),
        write_partition,
        build_schema(path=TEXT),
    )
    written_paths.write.format("noop").mode("append").save()


def _write_if_absent(uri: str, chunks: Iterator[bytes]) -> None:
    try:
        existing = open_file(uri)
    except FileNotFoundError:
        write_file_atomically(uri, chunks)
        return
    with existing:
        if any(existing.read(len(chunk)) != chunk for chunk in chunks) or existing.read(
            1
        ):
            raise FileExistsError(f"{uri} exists with other content")
