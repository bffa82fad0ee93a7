"""Read a data lake's ``logs`` folder as numbered lines for log analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
)

from ordermill.functions.paths import relative_path
from ordermill.operators.ranking import add_running_totals
from ordermill.storage.folder import Folder


def read_log_folder(root: Folder) -> DataFrame:
    """Read logs as rows of ``log_path``, ``line_no`` and ``line_text``.

    A log is either a single file or a folder of part files.
    """
    raw_lines = root.spark.read.text((root / "logs").path, recursiveFileLookup=True)
    file_path = relative_path(col("_metadata.file_path"), root.absolute_path)
    sort_key = struct(
        file_path, "_metadata.file_block_start", monotonically_increasing_id()
    )
    lines = raw_lines.select(
        substring_index(file_path, "/", 3).alias("log_path"),
        sort_key.alias("place"),
        col("value").alias("line_text"),
        lit(1).alias("lines"),
    )
    return add_running_totals(lines, ["log_path"], ["place"], ["lines"]).select(
        "log_path", col("running_lines").alias("line_no"), "line_text"
    )
